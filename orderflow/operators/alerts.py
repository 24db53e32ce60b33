"""Alert rules computed as tables: service levels, ingestion gaps, quarantine anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.clock import as_instant, instant_minus
from orderflow.functions.numeric import pct_half_up
from orderflow.operators.monitoring import layer_tally, one_row


def _graded(rule: str, value: Column, grade: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), value.cast("double").alias("value"), grade.alias("grade"))


def sla_alerts(bronze: DataFrame, silver: DataFrame, hourly: DataFrame, now=None,
               min_rows_5m: int = 10, max_quarantine_pct: float = 10.0) -> DataFrame:
    """Five graded rules: throughput, quarantine share, silver over bronze, latency, late data.

    * ``low_throughput``: bronze rows read in the last 5 minutes; ALERT under 10.
    * ``quarantine_share``: quarantined percent of bronze; ALERT over 10.
    * ``silver_over_bronze``: silver minus bronze rows; ALERT when positive.
    * ``latency``: mean read-to-validation seconds over the last hour:
      REALTIME < 10, NEAR_REALTIME < 60, BATCH < 300, else BREACH.
    * ``late_data``: late percent of the latest hour: GREEN < 5, YELLOW <= 10, else RED.

    A missing input gives a NULL value and, for the last two, NO_DATA.
    """
    clock = as_instant(now)
    since_5m = instant_minus(clock, "5 minutes")
    since_1h = instant_minus(clock, "1 hour")
    tally = layer_tally(bronze).select(
        "bronze_count", "silver_count",
        pct_half_up(F.col("quarantine_count"), F.col("bronze_count")).alias("q_pct"))
    recent = bronze.filter(F.col("ingestion_time") >= since_5m).agg(
        F.count(F.lit(1)).alias("recent_rows"))
    lat = silver.filter(F.col("processed_time") >= since_1h).agg(
        F.avg(F.timestamp_diff("SECOND", F.col("ingestion_time"), F.col("processed_time"))).alias("latency"))
    late = hourly.agg(F.max(F.struct("metric_date", "metric_hour", "late_data_pct")).alias("_last")).select(
        F.col("_last.late_data_pct").alias("late_pct"))
    m = one_row(tally, recent, lat, late)
    latency, late_pct = F.col("latency"), F.col("late_pct")
    rows = F.array(
        _graded("low_throughput", F.col("recent_rows"),
                F.when(F.col("recent_rows") < min_rows_5m, "ALERT").otherwise("OK")),
        _graded("quarantine_share", F.col("q_pct"),
                F.when(F.col("q_pct") > max_quarantine_pct, "ALERT").otherwise("OK")),
        _graded("silver_over_bronze", F.col("silver_count") - F.col("bronze_count"),
                F.when(F.col("silver_count") - F.col("bronze_count") > 0, "ALERT").otherwise("OK")),
        _graded("latency", latency,
                F.when(latency.isNull(), "NO_DATA").when(latency < 10, "REALTIME")
                .when(latency < 60, "NEAR_REALTIME").when(latency < 300, "BATCH").otherwise("BREACH")),
        _graded("late_data", late_pct,
                F.when(late_pct.isNull(), "NO_DATA").when(late_pct < 5, "GREEN")
                .when(late_pct <= 10, "YELLOW").otherwise("RED")),
    )
    return m.select(F.explode(rows).alias("r")).select("r.rule", "r.value", "r.grade")


def ingestion_gaps(bronze: DataFrame, now=None, min_hours: int = 2) -> DataFrame:
    """Runs of at least ``min_hours`` whole hours with no file read, up to ``now``.

    Only the distinct active hours are ordered (one row per hour of history,
    independent of the row count), so the ordering window stays small.
    """
    clock = F.date_trunc("hour", as_instant(now))
    hours = bronze.select(F.date_trunc("hour", "ingestion_time").alias("h")).distinct()
    nxt = F.coalesce(F.lead("h").over(Window.orderBy("h")), clock)
    gaps = hours.select(
        (F.col("h") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        nxt.alias("gap_end"),
        (F.timestamp_diff("HOUR", F.col("h"), nxt) - 1).alias("empty_hours"),
    )
    return gaps.filter(F.col("empty_hours") >= min_hours).select(
        "gap_start", "gap_end", F.col("empty_hours").cast("bigint").alias("empty_hours"))


def quarantine_anomalies(summary: DataFrame, factor: float = 2.0, days: int = 7) -> DataFrame:
    """Reason-days whose count exceeds ``factor`` times the mean of the reason's prior ``days`` days,
    or that are the reason's first day.  The summary has one row per reason-day, so
    the per-reason windows are small.
    """
    day_no = F.unix_date(F.col("quarantine_date"))
    by_reason = Window.partitionBy("quarantine_reason")
    prior = by_reason.orderBy(day_no).rangeBetween(-days, -1)
    out = summary.select(
        "quarantine_date", "quarantine_reason", "quarantine_count",
        F.avg("quarantine_count").over(prior).alias("baseline_avg"),
        (F.col("quarantine_date") == F.min("quarantine_date").over(by_reason)).alias("is_first_seen"),
    ).withColumn(
        "is_spike",
        F.coalesce(F.col("quarantine_count") > F.lit(factor) * F.col("baseline_avg"), F.lit(False)),
    )
    return out.filter(F.col("is_spike") | F.col("is_first_seen")).select(
        "quarantine_date", "quarantine_reason", "quarantine_count", "baseline_avg", "is_spike", "is_first_seen")
