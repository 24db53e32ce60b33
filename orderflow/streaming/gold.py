"""Gold tables kept current from the silver stream.

Each micro-batch names the groups it touches (order dates, products); only
those groups are recomputed, from the stored silver table, and written over
their previous rows.  Recomputing whole groups (instead of adding the batch's
sums to the stored ones) makes a retried or repeated batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import gold
from orderflow.sinks import tables as sink
from orderflow.streaming import append
from orderflow.streaming.validate import follow_silver, read_silver

DAILY_SCHEMA = (
    "order_date date, user_id string, total_orders bigint, total_sales double, avg_order_value double, "
    "min_order_value double, max_order_value double, unique_products bigint, order_statuses array<string>, "
    "last_updated timestamp"
)
PRODUCT_SCHEMA = (
    "product_id string, total_orders bigint, total_revenue double, avg_price double, unique_customers bigint, "
    "last_updated timestamp"
)


def refresh_daily_sales(silver: DataFrame, touched_rows: DataFrame, daily_dir: str) -> None:
    """Recompute daily sales for the dates in ``touched_rows`` and overwrite those date partitions."""
    sink.overwrite_partitions(gold.restate_daily_sales(silver, touched_rows), daily_dir, ["order_date"])


def refresh_products(spark: SparkSession, silver: DataFrame, touched_rows: DataFrame, product_dir: str) -> None:
    """Recompute the touched products and publish a new version of the product table."""
    keys = touched_rows.select(F.col("product_id").alias("_pid")).distinct()
    affected = silver.join(keys, silver["product_id"].eqNullSafe(keys["_pid"]), "left_semi")
    fresh = gold.product_performance(affected)
    schema = fresh.schema
    if sink.versions(spark, product_dir):
        current = sink.read_current(spark, product_dir, schema)
        kept = current.join(keys, current["product_id"].eqNullSafe(keys["_pid"]), "left_anti")
        fresh = kept.unionByName(fresh)
    sink.publish_version(fresh, product_dir)


def run_gold_stream(spark: SparkSession, silver_dir: str, daily_dir: str, product_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, continuous: str | None = None):
    changes = follow_silver(spark, silver_dir, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        silver = read_silver(spark, silver_dir)
        touched = batch.select("order_timestamp", "product_id").persist()
        try:
            refresh_daily_sales(silver, touched, daily_dir)
            refresh_products(spark, silver, touched, product_dir)
        finally:
            touched.unpersist()

    writer = changes.writeStream.foreachBatch(each_batch)
    return append.run(writer, checkpoint, continuous)


def read_daily(spark: SparkSession, daily_dir: str) -> DataFrame:
    return sink.read_stored(spark, daily_dir, spark.createDataFrame([], DAILY_SCHEMA).schema)


def read_products(spark: SparkSession, product_dir: str) -> DataFrame:
    return sink.read_current(spark, product_dir, spark.createDataFrame([], PRODUCT_SCHEMA).schema)
