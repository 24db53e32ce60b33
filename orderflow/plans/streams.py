"""Streaming jobs over the stored raw orders, run to completion (``availableNow``).

Each writes under a fresh folder below the session's shared root unless
``out`` is given; rerunning with the same ``out`` resumes from the
checkpoints there and processes only new input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderflow.functions.clock import DEFAULT_NOW
from orderflow.operators import monitoring
from orderflow.operators.changes import upsert_latest
from orderflow.plans.flow import OrderFlow, StoredOrderFlow
from orderflow.plans.update import stream_into_bronze
from orderflow.session import new_work_dir
from orderflow.sinks import tables as sink
from orderflow.sources import tables
from orderflow.sources.tables import BRONZE_SCHEMA
from orderflow.streaming import gold as gold_stream
from orderflow.streaming import append, corrections, history, redelivered, upsert, validate


def _validated(spark: SparkSession, base: str, out: str, max_files_per_trigger: int | None = None) -> None:
    stream_into_bronze(spark, base, out)
    validate.run_validation(
        append.follow(spark, os.path.join(out, "bronze_orders"), BRONZE_SCHEMA, max_files_per_trigger), tables.landing_files(spark, base),
        os.path.join(out, "silver_orders"), os.path.join(out, "quarantine_orders"),
        os.path.join(out, "_rule_counts"), os.path.join(out, "_checkpoints", "validate"))


def bronze_to_silver_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate the raw orders as a stream; returns the silver table as written.

    Quarantine and the per-batch rule counts are written beside it.
    """
    out = out or new_work_dir(spark, "validate")
    _validated(spark, base, out)
    return validate.read_silver(spark, os.path.join(out, "silver_orders"))


def quarantine_replay_stream(spark: SparkSession, base: str, reason: str = "INVALID_AMOUNT",
                             replay_time: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Bring rows quarantined for ``reason`` back into the live silver table; returns that table."""
    out = out or new_work_dir(spark, "replay")
    _validated(spark, base, out)
    silver = os.path.join(out, "silver_orders")
    validate.run_replay(append.follow(spark, os.path.join(out, "bronze_orders"), BRONZE_SCHEMA), silver,
                        os.path.join(out, "_checkpoints", "replay"), reason, replay_time=replay_time)
    return validate.read_silver(spark, silver)


def silver_to_gold_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Keep daily user sales and product performance current from the silver stream.

    Returns the daily user sales table as stored; the product table is stored beside it.
    """
    out = out or new_work_dir(spark, "gold")
    _validated(spark, base, out)
    gold_stream.run_gold_stream(
        spark, os.path.join(out, "silver_orders"), os.path.join(out, "gold_daily_user_sales"),
        os.path.join(out, "gold_product_performance"), os.path.join(out, "_checkpoints", "gold"))
    return gold_stream.read_daily(spark, os.path.join(out, "gold_daily_user_sales"))


def order_upsert_stream(spark: SparkSession, base: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keyed upsert of the silver stream by order id, sequenced by event time; returns the current table."""
    out = out or new_work_dir(spark, "upsert")
    _validated(spark, base, out)
    silver = validate.follow_silver(spark, os.path.join(out, "silver_orders"), max_files_per_trigger)
    upsert.run_upsert(silver, os.path.join(out, "orders_current"),
                      os.path.join(out, "_checkpoints", "upsert"))
    return upsert.read_current(spark, os.path.join(out, "orders_current"), validate.SILVER_SCHEMA)


def order_history_stream(spark: SparkSession, base: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Version history of orders maintained from the silver stream; returns the history table."""
    out = out or new_work_dir(spark, "history")
    _validated(spark, base, out)
    history.run_history(spark, os.path.join(out, "silver_orders"), os.path.join(out, "order_history"),
                        os.path.join(out, "_checkpoints", "history"), max_files_per_trigger=max_files_per_trigger)
    return history.read_history(spark, os.path.join(out, "order_history"))


def _corrected(spark: SparkSession, base: str, out: str, max_files_per_trigger: int | None) -> None:
    changes = tables.table_stream(spark, base, "order_changes", corrections.CHANGES_SCHEMA, max_files_per_trigger)
    orders = upsert_latest(OrderFlow(spark, base).silver)
    corrections.run_corrections(spark, orders, changes, out, os.path.join(out, "_checkpoints", "corrections"))


def order_changes_to_gold(spark: SparkSession, base: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the log of inserts, updates and deletes to the current orders and to the gold sales tables.

    Returns daily user sales; the current orders and the product table are stored beside it.
    """
    out = out or new_work_dir(spark, "corrections")
    _corrected(spark, base, out, max_files_per_trigger)
    return corrections.read_daily(spark, out)


def order_upsert_with_deletes(spark: SparkSession, base: str, out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The current orders after the log of inserts, updates and deletes."""
    out = out or new_work_dir(spark, "corrections")
    _corrected(spark, base, out, max_files_per_trigger)
    return corrections.read_orders(spark, out)


def dashboard_history(spark: SparkSession, base: str, first_day: str = "2025-07-01", last_day: str = "2025-12-31",
                      out: str | None = None) -> DataFrame:
    """Bring the stored orders up to date, then write the dashboard's figures for each day to a history table.

    Running days again replaces their rows.  Returns the whole history.
    """
    out = out or new_work_dir(spark, "dashboard")
    _validated(spark, base, out)
    flow = StoredOrderFlow(spark, out)
    figures = monitoring.dashboard_history(flow.bronze, flow.silver, flow.quarantine, first_day, last_day)
    history = os.path.join(out, "dashboard_history")
    sink.overwrite_partitions(figures, history, ["snapshot_date"])
    return sink.read_stored(spark, history, figures.schema)


def reingest_corrected_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Bring the stored orders up to date, then replace the rows of files that were delivered again, corrected.

    Returns the raw orders as readers see them afterwards; accepted and quarantined orders
    and daily user sales follow (``orderflow.streaming.redelivered``).
    """
    out = out or new_work_dir(spark, "redelivered")
    _validated(spark, base, out)
    redelivered.replace_corrected_files(spark, tables.order_json(spark, base), tables.landing_files(spark, base), out)
    return redelivered.read_bronze(spark, out)
