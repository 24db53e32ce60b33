"""Stored tables as Parquet folders.

* ``materialize`` replaces a table's content (optionally partitioned).
* ``overwrite_partitions`` replaces only the partitions present in the new
  rows (dynamic partition overwrite), so a rerun for the same date never
  doubles it and other dates stay untouched.
* ``publish_version`` writes a new version of a table beside the old ones and
  ``read_current`` reads the newest complete one, so a rewrite (retention, a
  full rebuild) never removes rows from under a reader and is switched in only
  when it is complete.
"""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Order ids are random text, which this codec stores in about half of the space that Spark's default takes.
COMPRESSION = "zstd"


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table's content."""
    writer = _grouped(df, partition_by).write.mode("overwrite").option("compression", COMPRESSION)
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for."""
    (_grouped(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _grouped(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring each partition's rows together, so that a small one is one file; Spark splits a large one over several tasks."""
    return df.hint("rebalance", *(F.col(name) for name in partition_by)) if partition_by else df


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table back with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


VERSION_COLUMN = "version"


def publish_version(df: DataFrame, table_root: str) -> int:
    """Write ``df`` as a new version of the table and return the version number.

    Versions are numbered by the write's start time in milliseconds; readers
    only see a version once Spark's commit has put all of its files in place.
    """
    version = int(time.time() * 1000)
    df.write.mode("errorifexists").parquet(version_path(table_root, version))
    return version


def version_path(table_root: str, version: int) -> str:
    return os.path.join(table_root, f"{VERSION_COLUMN}={version}")


def read_current(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    """The newest published version of a table."""
    published = versions(spark, table_root)
    if not published:
        raise FileNotFoundError(f"no published version in {table_root}")
    return read_stored(spark, version_path(table_root, published[-1]), schema)


def _located(spark: SparkSession, path: str):
    """A path and its file system, whichever of those that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, files = _located(spark, path)
    return files.exists(found)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder unless it exists, so that a stream can wait for its first file."""
    found, files = _located(spark, path)
    files.mkdirs(found)


def versions(spark: SparkSession, table_root: str) -> list[int]:
    """The table's published versions, oldest first, on any file system that Spark reads.

    A version counts once its write is committed, also if it holds no row.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(table_root)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    names = [status.getPath().getName() for status in files.listStatus(root)]
    return sorted(
        int(name.partition("=")[2])
        for name in names
        if name.startswith(f"{VERSION_COLUMN}=") and files.exists(hadoop.Path(f"{table_root}/{name}/_SUCCESS"))
    )
