"""Exact duplicates by composable polynomial fingerprints, checked chunk by chunk.

A text is hashed in chunks of ``CHUNK`` bytes.  The hash of two neighbours is the
first one's, shifted by the length of the second, plus the second's; so chunks
are hashed side by side and a text of any length has one fingerprint.  Texts that
share one are then compared: at each chunk number, the least and the greatest
chunk of all of them must be the same.  That needs two chunks per task and
fingerprint, however many copies there are.  Should different texts ever meet in
a fingerprint, those texts are grouped by their content instead.

Edge cases: a null text counts as empty; repeated rows are copies of each other;
a null doc_id comes before all others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.tables import stored
from orderflow.llm.textbytes import byte_arrays

CHUNK = 1 << 16
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 69_621_137)


def powers(base: int, count: int, prime: int) -> np.ndarray:
    """base ** (count - 1) .. base ** 0, modulo prime."""
    out = np.ones(count, np.uint64)
    done = 1
    while done < count:
        more = min(done, count - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
        done += more
    return out[::-1].copy()


def join_hashes(first: int, second: int, second_length: int, base: int, prime: int = PRIME) -> int:
    """The hash of two neighbouring pieces of text."""
    return (first * pow(base, second_length, prime) + second) % prime


def fingerprint(data: np.ndarray, tables: list[np.ndarray], bases: tuple[int, ...], prime: int = PRIME) -> int:
    """One number for the bytes of a text, from a hash for each base."""
    whole = len(data) // CHUNK * CHUNK
    out = 0
    for base, table in zip(bases, tables, strict=True):
        hashed = 0
        if whole:
            for piece in data[:whole].reshape(-1, CHUNK):
                hashed = join_hashes(hashed, int(piece @ table) % prime, CHUNK, base, prime)
        rest = data[whole:]
        if len(rest):
            hashed = join_hashes(hashed, int(rest @ table[CHUNK - len(rest) :]) % prime, len(rest), base, prime)
        out = out << 31 | hashed
    return out


def print_of(text: str, prime: int = PRIME) -> Column:
    """The fingerprint of the text column named ``text``, as a long."""

    @F.arrow_udf("long")
    def fingerprints(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = [powers(base, CHUNK, prime) for base in BASES]
        for texts in parts:
            yield pa.array([fingerprint(data, tables, BASES, prime) for data in byte_arrays(texts)], pa.int64())

    return fingerprints(text)


def exact_duplicates(docs: DataFrame, prime: int = PRIME) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts, the row with the largest doc_id stays.  ``prime`` sets how
    often different texts meet in a fingerprint; the result is the same.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = texts.withColumn("print", print_of("text", prime)).withColumn("length", F.octet_length("text"))
    rows = stored(
        printed.select("doc_id", "print", "length", F.sha2("text", 256).alias("text_sha256")), "exact-prints"
    )
    same = ["print", "length"]
    shared = stored(rows.groupBy(*same).count().where("count > 1").drop("count"), "exact-shared")
    mixed = stored(prints_of_different_texts(printed.join(shared, same, "left_semi")), "exact-mixed")
    if mixed.isEmpty():
        return _with_class(rows, same)
    apart = printed.join(mixed, same, "left_semi").withColumn("text_sha256", F.sha2("text", 256))
    return _with_class(rows.join(mixed, same, "left_anti"), same).union(_with_class(apart, ["text"]))


def prints_of_different_texts(printed: DataFrame) -> DataFrame:
    """The (print, length) pairs whose texts differ in some chunk."""
    pieces = F.sequence(F.lit(0), F.floor(F.col("length") / CHUNK).cast("int"))
    chunk = F.substring(F.col("text").cast("binary"), F.col("number") * CHUNK + 1, F.lit(CHUNK))
    return (
        printed.select("print", "length", "text", F.explode(pieces).alias("number"))
        .select("print", "length", "number", chunk.alias("chunk"))
        .groupBy("print", "length", "number")
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
        .where("least <> most")
        .select("print", "length")
        .distinct()
    )


def _with_class(rows: DataFrame, same: list[str]) -> DataFrame:
    groups = stored(
        rows.groupBy(*same).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "exact-groups"
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return rows.join(groups, same).select("doc_id", "keep_id", "group_size", kept, "text_sha256")
