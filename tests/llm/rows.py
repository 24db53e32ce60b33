"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    own = random.Random(seed)
    return ["".join(own.choices("aeioubdfgklmnprst", k=own.randint(2, 8))) if own.random() < 0.3 else f"w{own.randrange(vocabulary)}" for _ in range(count)]


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    sources = sources or ["a"] * len(texts)
    rows = [(i, text, "en", source, len(text or "")) for i, (text, source) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, DOCS)


#: Null, empty and blank texts, repeats, ties, a long text and one that is not ASCII.
ODD = [None, "", "  \n", "x", "x", "é ü 漢字", "one two three", "one two three", "long " * 30_000, None]
