"""From raw documents to shards of a training corpus, stage by stage.

Each stage gets all documents that the one before kept, and returns them with the
same columns; the last adds the shard.  ``run`` stores every stage's result, so a
lost executor never repeats more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import decontaminate, language, mixing, near, shards
from orderflow.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a clear language; ``lang`` becomes the one found.

    If no document is labelled, no language can be told, and all that have a letter stay.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs.where(language.has_letter("text"))
    found = docs.withColumn("_found", language.language_of("text", model)).where("not _found.ambiguous")
    return found.withColumn("lang", F.col("_found.lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words, to the nearest document."""
    return mixing.mixed_documents(docs, whole=True)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document a shard, all of nearly equal bytes."""
    return shards.sharded_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}", batch=1000)
    return docs
