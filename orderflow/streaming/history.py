"""Version history (type 2) maintained from the silver stream.

Each micro-batch names the orders it touches; their whole history is
recomputed from the stored silver rows of those orders (so a newer version
closes the previous current one, and a stale one is dropped) and written to
the batch's own folder with the batch number.  The history table is, per
order, the rows of the newest batch that touched it.  A retried batch
rewrites its own folder, so it never duplicates versions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators.changes import history_drop_stale
from orderflow.session import use_utc
from orderflow.sinks import keyed
from orderflow.sinks.tables import COMPRESSION
from orderflow.streaming import append
from orderflow.streaming.validate import SILVER_SCHEMA, follow_silver, read_silver

HISTORY_SCHEMA = SILVER_SCHEMA + ", __START_AT timestamp, __END_AT timestamp, __IS_CURRENT boolean"


def run_history(spark: SparkSession, silver_dir: str, target: str, checkpoint: str, key: str = "order_id",
                max_files_per_trigger: int | None = None, continuous: str | None = None):
    use_utc(spark)
    changes = follow_silver(spark, silver_dir, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        keys = batch.select(key).filter(F.col(key).isNotNull()).distinct()
        rows = read_silver(spark, silver_dir).join(keys, key, "left_semi")
        (history_drop_stale(rows, key).withColumn("_batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("compression", COMPRESSION).parquet(os.path.join(target, f"batch_id={batch_id}")))

    writer = changes.writeStream.foreachBatch(each_batch)
    return append.run(writer, checkpoint, continuous)


def read_history(spark: SparkSession, target: str, key: str = "order_id") -> DataFrame:
    """Per order, the versions written by the newest batch that touched it."""
    rows = spark.read.schema(HISTORY_SCHEMA + ", _batch bigint").option("recursiveFileLookup", "true").parquet(target)
    if keyed.from_one_batch(rows):
        return rows.drop("_batch")
    newest = F.max("_batch").over(Window.partitionBy(key))
    return rows.withColumn("_newest", newest).filter(F.col("_batch") == F.col("_newest")).drop("_batch", "_newest")
