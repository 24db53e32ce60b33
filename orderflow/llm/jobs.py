"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import bpe, decontaminate, exact, language, links, mixing, near, repeats, shards


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


#: Whom to trust beforehand; the longest rule that fits decides.
HOST_RULES = (
    links.Rule("org/", "allow"),
    links.Rule("example.org/es/", "block"),
    links.Rule("example.org/en/1", "block"),
    links.Rule("com/fr/", "allow"),
    links.Rule("com/de/", "block"),
)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to use each page, by rule or else by the trust its host gets over links."""
    return links.judged_urls(_read(spark, folder, "pages"), HOST_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix(_read(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact.exact_duplicates(_read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates every document is in, and which of them stays."""
    return near.near_duplicates(_read(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in strings of 400 bytes that occur again, and a digest of the rest."""
    kept = repeats.without_repeats(_read(spark, folder, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that are labelled."""
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn(docs.where(~held_out))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, word for word or edited."""
    return decontaminate.contaminated(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot for every document, with nearly equal bytes in each shard."""
    placed = shards.balanced_shards(_read(spark, folder, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens each document has, and digests of them and of the text that they decode to.

    ``vocabulary`` is the path of a tokenizer file, by default the 50k byte-level one.
    """
    content = bpe.read_vocabulary(vocabulary)
    tokens = bpe.with_ids(_read(spark, folder, "documents").select("doc_id", "text"), content)
    return bpe.with_decoded(tokens, content).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
