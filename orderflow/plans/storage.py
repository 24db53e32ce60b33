"""Jobs that store derived tables: partitioned refresh, dated backups, retention rewrites.

Each takes the folder of stored tables, writes under a fresh folder below the
session's shared root (``spark.checkpoint.dir``) unless ``out`` is given, and
returns what it stored, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.clock import DEFAULT_NOW, as_instant, instant_minus
from orderflow.operators import gold
from orderflow.plans.flow import OrderFlow
from orderflow.session import new_work_dir
from orderflow.sinks import tables as sink


def daily_sales_partitioned_write(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store daily user sales partitioned by order date (full replace), and read it back."""
    out = out or os.path.join(new_work_dir(spark, "daily-sales"), "gold_daily_user_sales")
    daily = OrderFlow(spark, base).daily_sales
    sink.materialize(daily, out, partition_by=["order_date"])
    return sink.read_stored(spark, out, daily.schema)


def dated_snapshot(spark: SparkSession, base: str, as_of: str | dt.date = "2026-01-01",
                   out: str | None = None) -> DataFrame:
    """Back up the customer dimension under ``backup_date = as_of``, replacing only that date."""
    out = out or os.path.join(new_work_dir(spark, "snapshots"), "gold_user_dimension_backup")
    users = OrderFlow(spark, base).users
    snap = users.withColumn("backup_date", F.to_date(F.lit(str(as_of))))
    sink.overwrite_partitions(snap, out, ["backup_date"])
    return sink.read_stored(spark, out, snap.schema).filter(F.col("backup_date") == F.to_date(F.lit(str(as_of))))


def apply_retention(df: DataFrame, ts_col: str, days: int, now=DEFAULT_NOW) -> DataFrame:
    """Rows whose ``ts_col`` is at or after ``now - days`` (an exact instant)."""
    return df.filter(F.col(ts_col) >= instant_minus(as_instant(now), f"{days} days"))


def _retained(spark: SparkSession, df: DataFrame, ts_col: str, days: int, now, label: str,
              out: str | None) -> DataFrame:
    root = out or os.path.join(new_work_dir(spark, label), label)
    stored = sink.publish_version(df, root)
    current = spark.read.schema(df.schema).parquet(sink.version_path(root, stored))
    sink.publish_version(apply_retention(current, ts_col, days, now), root)
    return sink.read_current(spark, root, df.schema)


def quarantine_retention(spark: SparkSession, base: str, now=DEFAULT_NOW, days: int = 90,
                         out: str | None = None) -> DataFrame:
    """Store quarantine, then publish a version holding only the last ``days`` days."""
    return _retained(spark, OrderFlow(spark, base).quarantine, "quarantine_time", days, now,
                     "quarantine_orders", out)


def audit_retention(spark: SparkSession, base: str, now=DEFAULT_NOW, days: int = 365,
                    out: str | None = None) -> DataFrame:
    """Store the audit log, then publish a version holding only the last ``days`` days."""
    return _retained(spark, OrderFlow(spark, base).audit, "processed_time", days, now, "cdc_audit_log", out)


def restate_late_days_stored(spark: SparkSession, base: str, cutoff: str = "2025-12-01 00:00:00",
                             out: str | None = None) -> DataFrame:
    """Build daily sales from old rows, then overwrite only the dates new rows touch.

    Returns the rewritten dates' rows read back from the stored table; the
    stored table then equals daily sales over all rows.
    """
    out = out or os.path.join(new_work_dir(spark, "restate"), "gold_daily_user_sales")
    silver = OrderFlow(spark, base).silver
    is_new = ~F.coalesce(F.col("processed_time") < as_instant(cutoff), F.lit(False))
    old_daily = gold.daily_user_sales(silver.filter(~is_new))
    sink.materialize(old_daily, out, partition_by=["order_date"])
    restated = gold.restate_daily_sales(silver, silver.filter(is_new))
    sink.overwrite_partitions(restated, out, ["order_date"])
    stored = sink.read_stored(spark, out, old_daily.schema)
    dates = gold.touched_dates(silver.filter(is_new))
    return stored.join(dates, stored["order_date"].eqNullSafe(dates["order_date"]), "left_semi")
