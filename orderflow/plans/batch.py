"""Batch queries over a folder of stored order tables.

Every function takes ``(spark, base)`` — ``base`` being the folder that holds
``order_rows``, ``landing_files`` and ``order_json`` as Parquet, or the tables that
``orderflow.plans.update`` wrote, which are then read instead of derived — plus keyword
parameters whose defaults are the pipeline's standard settings, and returns a
DataFrame without running it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.clock import DEFAULT_NOW, as_instant
from orderflow.functions.numeric import pct_half_up
from orderflow.operators import alerts, changes, gold, monitoring, quality, reports, windows
from orderflow.plans.flow import OrderFlow, open_flow
from orderflow.sources import json_lines, tables


def _flow(spark: SparkSession, base: str, now=DEFAULT_NOW) -> OrderFlow:
    return open_flow(spark, base, now)


# Validation -----------------------------------------------------------------

def silver_orders(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).silver


def quarantine_orders(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).quarantine


def validation_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    return quality.rule_violation_counts(_flow(spark, base).bronze)


def strict_validation(spark: SparkSession, base: str) -> DataFrame:
    return quality.expect_or_fail(_flow(spark, base).bronze)


def quarantine_replay(spark: SparkSession, base: str, reason: str = "INVALID_AMOUNT",
                      replay_time=DEFAULT_NOW) -> DataFrame:
    flow = _flow(spark, base)
    return quality.replay_quarantine(flow.bronze, flow.landing, reason=reason, replay_time=replay_time)


def daily_quality_scorecard(spark: SparkSession, base: str, rules=None) -> DataFrame:
    """Per ingestion day: raw, accepted and quarantined rows by reason, rows in neither, rejection rate."""
    bronze = _flow(spark, base).bronze
    reason = quality.quarantine_reason()
    agg = bronze.groupBy(F.to_date("ingestion_time").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(quality.all_pass(rules or quality.order_rules())).alias("silver_rows"),
        F.count_if(reason == "NULL_USER_ID").alias("null_user_id"),
        F.count_if(reason == "INVALID_AMOUNT").alias("invalid_amount"),
        F.count_if(reason == "NULL_ORDER_ID").alias("null_order_id"),
        F.count_distinct("source_file").alias("files"),
    )
    return agg.select(
        "ingest_date", "bronze_rows", "silver_rows", "null_user_id", "invalid_amount", "null_order_id",
        (F.col("bronze_rows") - F.col("silver_rows") - F.col("null_user_id") - F.col("invalid_amount")
         - F.col("null_order_id")).alias("neither"),
        "files",
        pct_half_up(F.col("bronze_rows") - F.col("silver_rows"), F.col("bronze_rows")).alias("rejection_pct"),
    )


# Dedup and change capture -----------------------------------------------------

def orders_deduped(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).deduped


def order_upsert_scd1(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).upserted


def order_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    return changes.history_drop_stale(_flow(spark, base).silver)


def order_history_scd2_backfilled(spark: SparkSession, base: str) -> DataFrame:
    return changes.history_backfilled(_flow(spark, base).silver)


def cdc_audit_log(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).audit


def cdc_metrics_summary(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).cdc_summary


def cdc_metrics_hourly(spark: SparkSession, base: str) -> DataFrame:
    return gold.cdc_metrics_summary(_flow(spark, base).audit, hourly=True)


def order_trace(spark: SparkSession, base: str, order_ids: Iterable[str] | None = None) -> DataFrame:
    return changes.trace_orders(_flow(spark, base).audit, order_ids)


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    return changes.duplicate_keys(_flow(spark, base).silver)


def dedup_impact(spark: SparkSession, base: str) -> DataFrame:
    flow = _flow(spark, base)
    return changes.dedup_impact(flow.silver, flow.deduped)


def late_row_flags(spark: SparkSession, base: str) -> DataFrame:
    return changes.late_row_flags(_flow(spark, base).silver)


def dedup_latest_vs_upsert(spark: SparkSession, base: str) -> DataFrame:
    flow = _flow(spark, base)
    return changes.compare_dedup_rules(flow.deduped, flow.upserted)


# Gold -------------------------------------------------------------------------

def daily_user_sales(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).daily_sales


def product_performance(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).products


def hourly_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).hourly


def hourly_metrics_approx(spark: SparkSession, base: str) -> DataFrame:
    return gold.hourly_metrics(_flow(spark, base).deduped, approximate=True)


def user_dimension(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    return gold.user_dimension(_flow(spark, base).silver, now)


def user_segments_documented(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    return gold.user_segments_documented(_flow(spark, base).silver, now)


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).quarantine_summary


def data_quality_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _flow(spark, base).quality_metrics


def realtime_metrics(spark: SparkSession, base: str) -> DataFrame:
    return gold.realtime_metrics(_flow(spark, base).silver)


def watermarked_metrics(spark: SparkSession, base: str, delay: str = "10 minutes") -> DataFrame:
    """Five-minute windows as a watermarked stream emits them when fed one micro-batch per processing hour."""
    silver = _flow(spark, base).silver
    return windows.watermarked_windows(silver, F.date_trunc("hour", "processed_time"), delay=delay)


def restate_late_days(spark: SparkSession, base: str, cutoff: str = "2025-12-01 00:00:00") -> DataFrame:
    silver = _flow(spark, base).silver
    new_rows = silver.filter(~F.coalesce(F.col("processed_time") < as_instant(cutoff), F.lit(False)))
    return gold.restate_daily_sales(silver, new_rows)


# Monitoring -------------------------------------------------------------------

def recent_throughput(spark: SparkSession, base: str, now=DEFAULT_NOW, lookback="5 minutes") -> DataFrame:
    flow = _flow(spark, base)
    return monitoring.recent_throughput(flow.bronze, flow.silver, now, lookback)


def layer_counts(spark: SparkSession, base: str) -> DataFrame:
    flow = _flow(spark, base)
    return monitoring.layer_counts({
        "bronze_orders": flow.bronze,
        "silver_orders": flow.silver,
        "quarantine_orders": flow.quarantine,
        "silver_orders_deduped": flow.deduped,
        "gold_daily_user_sales": flow.daily_sales,
        "gold_user_dimension": flow.users,
    })


def avg_latency(spark: SparkSession, base: str, now=DEFAULT_NOW, lookback="10 minutes") -> DataFrame:
    flow = _flow(spark, base)
    return monitoring.avg_latency(flow.silver, flow.bronze, now, lookback)


def latency_stats(spark: SparkSession, base: str, now=DEFAULT_NOW, lookback="10 minutes") -> DataFrame:
    flow = _flow(spark, base)
    return monitoring.latency_stats(flow.silver, flow.bronze, now, lookback)


def latency_p95_approx(spark: SparkSession, base: str, now=DEFAULT_NOW, lookback="10 minutes") -> DataFrame:
    flow = _flow(spark, base)
    return monitoring.latency_p95_approx(flow.silver, flow.bronze, now, lookback)


def row_latency(spark: SparkSession, base: str, now=DEFAULT_NOW, lookback="1 hour") -> DataFrame:
    return monitoring.row_latency(_flow(spark, base).silver, now, lookback)


def rejection_rate(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.rejection_rate(_flow(spark, base).bronze)


def quarantine_rate(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.quarantine_rate(_flow(spark, base).bronze)


def ingestion_rate(spark: SparkSession, base: str, now=DEFAULT_NOW, lookback="1 hour") -> DataFrame:
    return monitoring.ingestion_rate(_flow(spark, base).bronze, now, lookback)


def layer_freshness(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    flow = _flow(spark, base)
    return monitoring.layer_freshness({
        "bronze": (flow.bronze, "ingestion_time"),
        "silver": (flow.silver, "processed_time"),
        "gold_daily_user_sales": (flow.daily_sales, "last_updated"),
    }, now)


def check_freshness(spark: SparkSession, base: str, now=DEFAULT_NOW, max_lag_minutes: int = 30) -> DataFrame:
    flow = _flow(spark, base)
    parts = [
        monitoring.check_freshness(flow.bronze, "bronze_orders", "ingestion_time", now, max_lag_minutes),
        monitoring.check_freshness(flow.silver, "silver_orders", "processed_time", now, max_lag_minutes),
        monitoring.check_freshness(flow.quarantine, "quarantine_orders", "quarantine_time", now, max_lag_minutes),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def flow_health_report(spark: SparkSession, base: str, now=DEFAULT_NOW, max_lag_minutes: int = 30) -> DataFrame:
    flow = _flow(spark, base)
    return monitoring.flow_health_report(flow.bronze, flow.silver, flow.daily_sales, now, max_lag_minutes)


def quarantine_trend(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return reports.quarantine_trend(_flow(spark, base).quarantine_summary, n)


def latest_late_pct(spark: SparkSession, base: str) -> DataFrame:
    return reports.latest_late_pct(_flow(spark, base).hourly)


def recent_hours(spark: SparkSession, base: str, n: int = 24) -> DataFrame:
    return reports.recent_hours(_flow(spark, base).hourly, n)


def last_ingested(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.last_ingested(_flow(spark, base).bronze)


def quarantine_files(spark: SparkSession, base: str, day=None) -> DataFrame:
    return monitoring.quarantine_files(_flow(spark, base).quarantine, day)


# Alerts -----------------------------------------------------------------------

def sla_alerts(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    flow = _flow(spark, base, now)
    return alerts.sla_alerts(flow.bronze, flow.silver, flow.hourly, now)


def ingestion_gaps(spark: SparkSession, base: str, now=DEFAULT_NOW, min_hours: int = 2) -> DataFrame:
    return alerts.ingestion_gaps(_flow(spark, base).bronze, now, min_hours)


def quarantine_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return alerts.quarantine_anomalies(_flow(spark, base).quarantine_summary)


# Reports ----------------------------------------------------------------------

def bronze_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.bronze_stats(_flow(spark, base).bronze)


def quarantine_reason_share(spark: SparkSession, base: str) -> DataFrame:
    return reports.quarantine_reason_share(_flow(spark, base).quarantine)


def late_data_share(spark: SparkSession, base: str) -> DataFrame:
    return reports.late_data_share(_flow(spark, base).deduped)


def tier_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.tier_distribution(_flow(spark, base).users)


def top_customers(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return reports.top_customers(_flow(spark, base).users, n)


def status_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.status_distribution(_flow(spark, base).users)


def top_products_by_revenue(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return reports.top_products_by_revenue(_flow(spark, base).products, n)


def top_products_by_orders(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return reports.top_products_by_orders(_flow(spark, base).products, n)


def hourly_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.hourly_report(gold.hourly_metrics(_flow(spark, base).deduped, keep_exact=True))


def top_user_days(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return reports.top_user_days(_flow(spark, base).daily_sales, n)


def daily_sales_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_sales_trend(_flow(spark, base).daily_sales)


def operation_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.operation_counts(_flow(spark, base).audit)


def ingestion_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.ingestion_report(_flow(spark, base).quality_metrics)


def quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.quarantine_report(_flow(spark, base).quarantine_summary)


def sales_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_summary(_flow(spark, base).daily_sales)


def top_users_by_sales(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return reports.top_users_by_sales(_flow(spark, base).daily_sales, n)


def product_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.product_summary(_flow(spark, base).products)


def latest_orders(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return reports.latest_orders(_flow(spark, base).silver, n)


def bronze_preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return reports.bronze_preview(_flow(spark, base).bronze, n)


# Raw JSON lines ---------------------------------------------------------------

def malformed_line_audit(spark: SparkSession, base: str) -> DataFrame:
    return json_lines.malformed_lines(tables.order_json(spark, base))
