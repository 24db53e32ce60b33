"""Tables of current rows by key, kept as the changes of each batch.

A batch writes the rows that it changed to the folder ``batch=N``, and a retry replaces
that folder.  The current row of a key is that of the newest batch which holds
the key.  Now and then a batch writes all current rows to ``upto=N`` instead, and readers
then start from there.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.sinks.tables import COMPRESSION

BATCH = "_batch"


def folders(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """The complete folders that hold the table as it was before a batch; all of them without ``before``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(table)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, list[int]] = {"batch": [], "upto": []}
    for status in files.listStatus(root) if files.exists(root) else []:
        kind, _, number = status.getPath().getName().partition("=")
        complete = kind in found and files.exists(hadoop.Path(status.getPath(), "_SUCCESS"))
        if complete and (before is None or int(number) < before):
            found[kind].append(int(number))
    start = max(found["upto"], default=None)
    later = [f"batch={n}" for n in sorted(found["batch"]) if start is None or n > start]
    return [os.path.join(table, name) for name in ([] if start is None else [f"upto={start}"]) + later]


def write(rows: DataFrame, table: str, batch: int, everything: bool = False) -> None:
    """Write a batch's changed rows, or all current rows after it."""
    numbered = rows if everything else rows.withColumn(BATCH, F.lit(batch).cast("long"))
    numbered.write.mode("overwrite").option("compression", COMPRESSION).parquet(os.path.join(table, f"{'upto' if everything else 'batch'}={batch}"))


def changes(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all batches, each with its ``_batch``."""
    paths = folders(spark, table, before)
    full = f"{schema}, {BATCH} long"
    return spark.read.schema(full).parquet(*paths) if paths else spark.createDataFrame([], full)


def from_one_batch(rows: DataFrame) -> bool:
    """Whether all files of a table are in one batch's folder, so that its rows are the newest of their keys."""
    return len({os.path.dirname(path) for path in rows.inputFiles()}) < 2


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of each key, the row of the newest batch.  Null is a key like others."""
    order = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return rows.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")
