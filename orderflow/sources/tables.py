"""Batch readers for the stored order tables.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of files).  Reads
are plain Parquet scans, so later filters and projections push down into them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderflow.session import use_utc

# Files older than this (relative to the newest seen) would otherwise be skipped by the source.
MAX_FILE_AGE = "36500d"
# Stream options for a stored table: all its files, whatever their folder or age.
EVERY_FILE = {"recursiveFileLookup": "true", "maxFileAge": MAX_FILE_AGE}

BRONZE_COLUMNS = [
    "order_id", "user_id", "product_id", "amount", "status", "order_timestamp",
    "created_at", "_rescued_data", "ingestion_time", "source_file",
    "file_modified_time", "operation_type",
]

BRONZE_SCHEMA = (
    "order_id string, user_id string, product_id string, amount double, "
    "status string, order_timestamp string, created_at string, _rescued_data string, "
    "ingestion_time timestamp, source_file string, file_modified_time timestamp, "
    "operation_type string"
)

LANDING_SCHEMA = (
    "file_id bigint, path string, modified_at timestamp, ingested_at timestamp, "
    "processed_at timestamp"
)

JSON_LINES_SCHEMA = "line_id bigint, file_id bigint, line_no int, body string"


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(base, name))


def order_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw orders as read from the landed files (the bronze layer)."""
    return read_table(spark, base, "order_rows")


def landing_files(spark: SparkSession, base: str) -> DataFrame:
    """Log of landed files with their landing, reading and validation clocks."""
    return read_table(spark, base, "landing_files")


def order_json(spark: SparkSession, base: str) -> DataFrame:
    """Raw JSON Lines of files not yet read into bronze."""
    return read_table(spark, base, "order_json")


def table_stream(spark: SparkSession, base: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream: each new Parquet file is picked up once."""
    use_utc(spark)
    path = table_path(base, name)
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isdir(path) or "://" in path:
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
