"""Streaming keyed upsert (type 1): the current row per key, sequenced by event time.

The stream keeps, per key, the best row seen so far in Spark's state store:
the greatest sequence, and among equal sequences the first to arrive.  That
is one row of state per key, whatever the input volume.  In update mode each
micro-batch emits the keys whose best row changed; they are written to the
batch's own folder (``batch_id=N``, overwritten on retry), and the current
table is, per key, the row from the newest batch folder that holds it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators.changes import ARRIVAL_COLUMNS, TIE_COLUMNS
from orderflow.session import use_utc
from orderflow.sinks import keyed
from orderflow.sinks.tables import COMPRESSION
from orderflow.streaming import append


def _ranked(columns: Sequence[str], key: str, sequence: str) -> Column:
    """A row without its key; the least wins: greater sequence first, then earlier arrival, then the least row.

    A missing arrival clock counts as arriving last.
    """
    ranked = [c for c in [*ARRIVAL_COLUMNS, *TIE_COLUMNS, "file_modified_time"] if c not in (key, sequence)]
    fields = [(-F.unix_micros(sequence)).alias("_sequence")]
    for c in ranked:
        if c in ARRIVAL_COLUMNS and c != "source_file":
            fields.append(F.col(c).isNull().alias(f"_no_{c}"))
        fields.append(F.col(c))
    return F.struct(*fields, *(c for c in columns if c not in (key, sequence, *ranked)))


def best_per_key(rows: DataFrame, key: str = "order_id", sequence: str = "order_timestamp") -> DataFrame:
    """Per key, the row that wins the upsert; works on a stream (update mode) or a batch.

    Rank and row are one struct, so that each value is shuffled and kept in the state once.
    """
    valid = rows.filter(F.col(key).isNotNull() & F.col(sequence).isNotNull())
    best = valid.groupBy(key).agg(F.min(_ranked(rows.columns, key, sequence)).alias("b"))
    own = {key: F.col(key), sequence: F.timestamp_micros(-F.col("b._sequence"))}
    return best.select(*(own.get(c, F.col(f"b.{c}")).alias(c) for c in rows.columns))


def run_upsert(changes: DataFrame, target: str, checkpoint: str, key: str = "order_id",
               sequence: str = "order_timestamp", continuous: str | None = None):
    spark = changes.sparkSession
    use_utc(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "compression", COMPRESSION).parquet(os.path.join(target, f"batch_id={batch_id}"))

    writer = (best_per_key(changes, key, sequence).writeStream.outputMode("update")
              .foreachBatch(each_batch))
    return append.run(writer, checkpoint, continuous)


def read_current(spark: SparkSession, target: str, schema: str, key: str = "order_id") -> DataFrame:
    """The current table: per key, the row of the newest batch that changed it."""
    rows = spark.read.schema(schema + ", _batch bigint").option("recursiveFileLookup", "true").parquet(target)
    if keyed.from_one_batch(rows):
        return rows.drop("_batch")
    w = Window.partitionBy(key).orderBy(F.col("_batch").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "_batch")


def compact(spark: SparkSession, target: str, schema: str, out: str, key: str = "order_id") -> None:
    """Write the current table as one table (readers can then skip the batch folders)."""
    read_current(spark, target, schema, key).write.mode("overwrite").parquet(out)
