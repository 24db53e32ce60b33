"""Validation streams: bronze into silver and quarantine, with per-rule violation counts.

Each output is a stream of its own with its own checkpoint, and the three run side
by side.  Silver and quarantine are tables that later streams follow
(``orderflow.streaming.append``).  Rule counts are only ever added up: a micro-batch
owns the folder ``batch_id=N`` of the counts, and a retry replaces it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import quality
from orderflow.session import use_utc
from orderflow.sinks.tables import exists, make_folder
from orderflow.streaming import append

SILVER_SCHEMA = (
    "order_id string, user_id string, product_id string, amount double, status string, "
    "order_timestamp timestamp, created_at string, ingestion_time timestamp, source_file string, "
    "file_modified_time timestamp, operation_type string, processed_time timestamp"
)
QUARANTINE_SCHEMA = (
    "order_id string, user_id string, product_id string, amount double, status string, "
    "order_timestamp string, ingestion_time timestamp, source_file string, quarantine_reason string, "
    "quarantine_time timestamp"
)
RULE_COUNT_SCHEMA = "rule_name string, violations bigint, rows_checked bigint, violation_pct double, batch bigint"


def run_validation(bronze_stream: DataFrame, landing: DataFrame | None, silver_dir: str, quarantine_dir: str,
                   rule_counts_dir: str, checkpoint: str, continuous: str | None = None):
    """Validate a bronze stream into silver and quarantine folders.

    ``landing`` supplies the per-file validation clock (``processed_time``);
    without it rows are stamped with the wall clock.  Runs what is available
    and stops, unless ``continuous`` gives a trigger interval; it then takes no
    ``landing``, which is read once, when the streams start.
    """
    if continuous and landing is not None:
        raise ValueError("continuous streams stamp rows with the wall clock, not from a landing log")
    spark = bronze_stream.sparkSession
    use_utc(spark)

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = quality.rule_violation_counts(batch).withColumn("batch", F.lit(batch_id).cast("bigint"))
        counts.write.mode("overwrite").parquet(os.path.join(rule_counts_dir, f"batch_id={batch_id}"))

    writers = {
        "silver": append.to_table(quality.silver_orders(bronze_stream, landing), silver_dir),
        "quarantine": append.to_table(quality.quarantine_orders(bronze_stream, landing), quarantine_dir),
        "rules": bronze_stream.writeStream.foreachBatch(count),
    }
    queries = [append.start(writer, os.path.join(checkpoint, name), continuous) for name, writer in writers.items()]
    if not continuous:
        for query in queries:
            query.awaitTermination()
    return queries


def replay_parts(silver_dir: str) -> dict[str, str]:
    """Where silver keeps the rows that came back from quarantine, by the reason they were there.

    A table's log has one writer, so each replay appends to a part of its own.
    """
    return {reason: os.path.join(silver_dir, "replayed", reason) for reason, _ in quality.quarantine_conditions()}


def run_replay(bronze_stream: DataFrame, silver_dir: str, checkpoint: str, reason: str = "INVALID_AMOUNT",
               relaxed: Sequence[quality.Rule] | None = None, replay_time=None, continuous: str | None = None):
    """Append rows quarantined for ``reason`` to silver if they pass the relaxed rules, while validation runs on.

    The stream's checkpoint is its own, and a reason has one checkpoint for good: then every row
    comes back once at most.  Quarantine rows stay, and are read from bronze, which has all columns.
    """
    rows = quality.replay_quarantine(bronze_stream, None, reason, relaxed, replay_time)
    writer = append.to_table(rows, replay_parts(silver_dir)[reason])
    return append.run(writer, os.path.join(checkpoint, reason), continuous)


def follow_silver(spark: SparkSession, silver_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted orders as a stream, each once, also those that come back from quarantine."""
    rows = append.follow(spark, silver_dir, SILVER_SCHEMA, max_files_per_trigger)
    for part in replay_parts(silver_dir).values():
        make_folder(spark, part)
        rows = rows.unionByName(append.follow(spark, part, SILVER_SCHEMA, max_files_per_trigger))
    return rows


def read_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """All accepted orders, also those that came back from quarantine."""
    rows = append.read(spark, silver_dir, SILVER_SCHEMA)
    for part in replay_parts(silver_dir).values():
        if exists(spark, part):
            rows = rows.unionByName(append.read(spark, part, SILVER_SCHEMA))
    return rows


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return append.read(spark, quarantine_dir, QUARANTINE_SCHEMA)


def rule_count_totals(spark: SparkSession, rule_counts_dir: str) -> DataFrame:
    """Per-rule totals over all micro-batches."""
    per_batch = append.read(spark, rule_counts_dir, RULE_COUNT_SCHEMA)
    return per_batch.groupBy("rule_name").agg(
        F.sum("violations").alias("violations"), F.sum("rows_checked").alias("rows_checked"))

