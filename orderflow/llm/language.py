"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit, a binary classifier over
byte trigrams tells the languages that have it from those that don't; its weight
for a trigram is the log ratio of the trigram's share in either group.  A text
gets the language whose codeword is nearest: the one with the least sum of
losses, each bit weighted by how far it sets the languages apart.  A text about as near to a
second codeword is marked ambiguous.

Edge cases: a null text, or one without a letter, is ``und`` with score 0, and so
is every text if nothing was learned; a single learned language is given to all
other texts; rows without a language teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.textbytes import byte_arrays

BUCKETS = 4096
UNKNOWN = "und"
#: ASCII letters and the bytes of all other characters count; the rest is a gap.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigrams(data: np.ndarray) -> np.ndarray:
    """How often each bucket of byte trigrams occurs; gaps of any length count as one."""
    text = np.full(len(data) + 2, 32, np.uint32)
    text[1:-1] = LETTERS[data]
    gap = text == 32
    text = text[~(gap & np.append(False, gap[:-1]))]
    if text[-1] != 32:
        text = np.append(text, np.uint32(32))
    grams = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2_654_435_761)
    return np.bincount(grams >> np.uint32(20), minlength=BUCKETS)


def codewords(languages: int, most_bits: int = 63, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 for each language: all ways to split up to 7, else random splits."""
    if languages <= 7:
        splits = np.arange(1, max(1, 2 ** (languages - 1)))
        bits = splits[None, :] >> np.arange(languages)[:, None] & 1
    else:
        bits = np.random.default_rng(seed).permuted(
            np.tile(np.arange(languages)[:, None] % 2, (1, most_bits)), axis=0
        )
    return bits * 2 - 1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    strength: np.ndarray

    @classmethod
    def fit(cls, counts: dict[str, np.ndarray]) -> LanguageModel:
        """From each language's trigram counts."""
        languages = sorted(counts)
        codes = codewords(len(languages))
        if not codes.size:
            return cls(languages, codes, np.zeros((BUCKETS, 0)), np.zeros(0))
        seen = np.array([counts[x] for x in languages], float) + 0.5
        share = seen / seen.sum(axis=1, keepdims=True)
        mean = lambda side: (side.T.astype(float) @ share) / side.sum(axis=0)[:, None]
        ratio = np.log(mean(codes > 0)) - np.log(mean(codes < 0))
        strength = np.abs(share @ ratio.T).mean(axis=0) + 1e-9
        return cls(languages, codes, (ratio / strength[:, None]).T, strength / strength.sum())

    def decode(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows of trigram counts: the nearest codeword's place, and how clear it is, 0 to 1."""
        if len(self.languages) == 1:
            return np.zeros(len(counts), int), np.ones(len(counts))
        margins = np.clip(counts @ self.weights / np.maximum(1, counts.sum(axis=1, keepdims=True)), -20, 20)
        loss = np.stack([np.exp(-margins * code) @ self.strength for code in self.codes], axis=1)
        first, second = np.partition(loss, 1, axis=1)[:, :2].T
        return loss.argmin(axis=1), (second - first) / (second + first)


def learn(docs: DataFrame, sample_rows: int = 20_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``sample_rows`` labelled documents, or of all if fewer."""
    labelled = docs.where("lang is not null and text is not null")
    scale = 1 << 30
    share = min(scale, scale * sample_rows // max(1, docs.where("lang is not null").count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, data in zip(batch.column(0).to_pylist(), byte_arrays(batch.column(1)), strict=True):
                seen[lang] = seen.get(lang, 0) + trigrams(data)
        for lang, counts in seen.items():
            used = counts.nonzero()[0]
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": counts[used]})

    rows = (
        sample.select("lang", F.lower("text"))
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    counts = {row.lang: np.zeros(BUCKETS, np.int64) for row in rows}
    for row in rows:
        counts[row.lang][row.bucket] = row.n
    return LanguageModel.fit(counts)


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language_of(text: str, model: LanguageModel, ambiguous_below: float = 0.02) -> Column:
    """A struct of lang_pred, score and ambiguous for the text column named ``text``."""

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            names: list[str] = []
            scores: list[float] = []
            each = byte_arrays(texts)
            while some := [trigrams(data) for data in islice(each, 256)]:
                nearest, clear = model.decode(np.array(some))
                names += [model.languages[i] for i in nearest]
                scores += clear.tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array([s < ambiguous_below for s in scores], pa.bool_())],
                names=["lang_pred", "score", "ambiguous"],
            )

    nothing = F.struct(
        F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous")
    )
    if not model.languages:
        return nothing
    return F.when(has_letter(text), predict(F.lower(text))).otherwise(nothing)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score and ambiguous, in place of columns of these names."""
    return (
        docs.drop("lang_pred", "score", "ambiguous").withColumn("_found", language_of("text", model))
        .select("*", "_found.lang_pred", "_found.score", "_found.ambiguous")
        .drop("_found")
    )
