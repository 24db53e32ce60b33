"""Helpers shared by the corpus operators: stored intermediate tables and running totals."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import new_work_dir


#: Whether Spark deletes an action's shuffle files as soon as it is over.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How many rows Spark hands to Python at once.
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, label: str, batch: int | None = None) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    This cuts the lineage, so a lost executor costs no more than the stage that
    was running, and gives Spark the table's true size to plan joins with.  The
    shuffle files behind the table are no longer needed and go at once.  Python gets
    at most ``batch`` rows at once, if given: every task holds a batch of whole texts twice.
    """
    path = os.path.join(new_work_dir(df.sparkSession, label), "table")
    conf = df.sparkSession.conf
    during = {CLEAN_UP: "true"} | ({BATCH: str(batch)} if batch else {})
    before = {key: conf.get(key) for key in during}
    try:
        for key, value in during.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def order_key(ties: list[str], seed: int) -> Column:
    """A hash that puts rows in random but repeatable order."""
    return F.xxhash64(F.lit(seed), *ties)


def running_total(
    rows: DataFrame, group: str, value: str, ties: list[str], seed: int = 0, rows_per_range: int = 50_000
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows that come earlier in the group.

    Rows of a group are in random but repeatable order: by a hash of ``ties`` and
    ``seed``, then by ``ties`` themselves.  Hashes are spread evenly, so cutting
    their range into equal parts gives parts of about ``rows_per_range`` rows at
    most, each sorted by its own task; a group of any size is split.  ``rows``
    is read several times and should be a stored table.  ``group`` has no nulls.
    """
    ranges = max(1, -(-rows.count() // rows_per_range))
    keyed = rows.withColumn("_key", order_key(ties, seed)).withColumn(
        "_range", F.least(F.lit(ranges - 1), F.floor((F.col("_key").cast("double") / 2.0**64 + 0.5) * ranges))
    )
    sums = keyed.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = (
        Window.partitionBy(group, "_range").orderBy("_key", *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, [group, "_range"])
        .withColumn("before", F.col("_start") + F.col("_inside"))
        .drop("_range", "_inside", "_start", "_key")
    )
