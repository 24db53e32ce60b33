"""Five-minute window metrics as a stream under a watermark.

A window is appended to the table once the greatest event time seen is past its end by
more than the delay, and is then final: Spark drops it from the state, so the state holds
open windows only.  Rows that arrive later for it are dropped, and ``dropped_rows`` counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.gold import realtime_metrics
from orderflow.streaming import append

METRICS_SCHEMA = (
    "window_start timestamp, window_end timestamp, orders_in_window long, revenue_in_window double, "
    "avg_order_value double, active_users long, products_sold long, late_data_count long"
)


def run_window_metrics(
    silver: DataFrame, table: str, checkpoint: str, delay: str = "10 minutes", size: str = "5 minutes",
    continuous: str | None = None,
) -> StreamingQuery:
    """Append the metrics of closed windows of a silver stream to a table."""
    metrics = realtime_metrics(silver.withWatermark("order_timestamp", delay), size)
    return append.run(append.to_table(metrics, table), checkpoint, continuous)


def read_metrics(spark: SparkSession, table: str) -> DataFrame:
    return append.read(spark, table, METRICS_SCHEMA)


def dropped_rows(silver: DataFrame, metrics: DataFrame, delay: str = "10 minutes", size: str = "5 minutes") -> DataFrame:
    """Per closed window, how many rows came too late for it, where any did.

    ``silver`` has all rows that the stream has read.  A window whose rows all came late
    has no metrics.  (Spark's own count of dropped rows is taken after rows are combined.)
    """
    timed = silver.where("order_timestamp is not null")
    last = timed.agg(F.max("order_timestamp").alias("last"))
    seen = timed.groupBy(F.window("order_timestamp", size).alias("w")).agg(F.count("*").alias("seen"))
    closed = seen.join(F.broadcast(last), F.col("w.end") <= F.col("last") - F.expr(f"INTERVAL {delay}"))
    counted = metrics.select(F.col("window_start").alias("start"), "orders_in_window")
    late = F.col("seen") - F.coalesce("orders_in_window", F.lit(0))
    found = closed.join(counted, F.col("w.start") == F.col("start"), "left")
    return found.select(F.col("w.start").alias("window_start"), late.alias("dropped_rows")).where("dropped_rows > 0")
