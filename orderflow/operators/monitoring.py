"""Monitoring queries over the order layers: throughput, latency, rates, freshness.

Each returns a small DataFrame and never collects: global figures are one-row
aggregates (partial per task, merged once), and several layers are combined
with ``unionByName`` of such rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.clock import as_instant, instant_minus, whole_minutes_between, whole_seconds_between
from orderflow.functions.numeric import money_sum_exact, pct_half_up
from orderflow.operators.gold import BOTTOM_TIER, TIERS_CODED


def _count_since(df: DataFrame, ts_col: str, since: Column, label: str) -> DataFrame:
    return df.agg(F.count_if(F.col(ts_col) >= since).alias("record_count")).select(
        F.lit(label).alias("layer"), F.col("record_count").cast("bigint").alias("record_count"))


def recent_throughput(bronze: DataFrame, silver: DataFrame, now=None, lookback="5 minutes") -> DataFrame:
    """Rows that entered bronze (by read time) and silver (by validation time) since ``now - lookback``.

    One row per layer, zero included; the lower bound is inclusive and there is
    no upper bound.
    """
    since = instant_minus(as_instant(now), lookback)
    b = bronze.filter(F.col("ingestion_time") >= since)
    s = silver.filter(F.col("processed_time") >= since)
    return _count_since(b, "ingestion_time", since, "bronze").unionByName(
        _count_since(s, "processed_time", since, "silver"))


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per named layer, largest first (ties by name)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("record_count")).select(F.lit(name).alias("layer"), "record_count")
        for name, df in layers.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.col("record_count").desc(), F.col("layer").asc())


def latency_pairs(silver: DataFrame, bronze: DataFrame, now=None, lookback="10 minutes") -> DataFrame:
    """Distribution of whole-second latency over (recent silver row, bronze row) pairs sharing an order id.

    Returns (latency_s, pairs): how many pairs have that latency.  Copies of an
    order read from the same file share their clocks, so both sides are first
    counted per (order id, clock); the join then meets one row per distinct
    clock instead of every copy, and a heavily resent order cannot multiply
    into all pairs of its copies.  The lookback filter applies to silver, and
    bronze is cut down to the orders it leaves before it is counted, so a few
    minutes of silver don't shuffle all of bronze.  A latency may be negative.
    """
    since = instant_minus(as_instant(now), lookback)
    s = (silver.filter(F.col("processed_time") >= since)
         .groupBy("order_id", "processed_time").agg(F.count(F.lit(1)).alias("_ns")))
    b = (bronze.join(s.select("order_id"), "order_id", "left_semi")
         .groupBy("order_id", "ingestion_time").agg(F.count(F.lit(1)).alias("_nb")))
    pairs = s.join(b, "order_id", "inner").select(
        whole_seconds_between(F.col("ingestion_time"), F.col("processed_time")).alias("latency_s"),
        (F.col("_ns") * F.col("_nb")).alias("pairs"))
    return pairs.groupBy("latency_s").agg(F.sum("pairs").alias("pairs"))


def avg_latency(silver: DataFrame, bronze: DataFrame, now=None, lookback="10 minutes") -> DataFrame:
    dist = latency_pairs(silver, bronze, now, lookback)
    return dist.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        (F.sum(F.col("latency_s") * F.col("pairs")) / F.sum("pairs")).cast("double").alias("avg_latency_seconds"),
    )


def latency_stats(silver: DataFrame, bronze: DataFrame, now=None, lookback="10 minutes") -> DataFrame:
    """Mean, min, max and exact interpolated 95th percentile of pair latency.

    The percentile takes each distinct latency with its pair count as
    frequency, so it holds one entry per distinct whole-second value.
    """
    dist = latency_pairs(silver, bronze, now, lookback)
    return dist.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        (F.sum(F.col("latency_s") * F.col("pairs")) / F.sum("pairs")).cast("double").alias("avg_latency_s"),
        F.min("latency_s").cast("bigint").alias("min_latency_s"),
        F.max("latency_s").cast("bigint").alias("max_latency_s"),
        F.percentile(F.col("latency_s"), 0.95, F.col("pairs")).alias("p95_latency_s"),
    )


def latency_p95_approx(silver: DataFrame, bronze: DataFrame, now=None, lookback="10 minutes") -> DataFrame:
    """Exact pair count and a 95th percentile that is one of the observed latencies.

    The value is the nearest-rank percentile (the smallest latency whose
    cumulative pair count reaches 95% of all pairs), found by ordering the
    distinct latency values only.
    """
    dist = latency_pairs(silver, bronze, now, lookback)
    total = F.sum("pairs").over(Window.partitionBy())
    running = F.sum("pairs").over(Window.orderBy("latency_s").rowsBetween(Window.unboundedPreceding, 0))
    pick = dist.select("latency_s", total.alias("_n"), running.alias("_cum")).filter(
        F.col("_cum") >= F.ceil(F.col("_n") * F.lit(0.95))).agg(F.min("latency_s").alias("p95_latency_s"))
    count = dist.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("pairs"))
    return one_row(count, pick).select("pairs", F.col("p95_latency_s").cast("bigint").alias("p95_latency_s"))


def row_latency(silver: DataFrame, now=None, lookback="1 hour") -> DataFrame:
    """Mean whole seconds from each recent silver row's read time to its validation time."""
    since = instant_minus(as_instant(now), lookback)
    rows = silver.filter(F.col("processed_time") >= since)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(whole_seconds_between(F.col("ingestion_time"), F.col("processed_time"))).alias("avg_latency_seconds"),
    )


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates that have different columns into a single row.

    The rows are stacked (each missing the others' columns) and merged by a
    global aggregate, so no join is needed.
    """
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in out.columns])


def layer_tally(bronze: DataFrame, rules=None) -> DataFrame:
    """Bronze, silver and quarantine row counts in one pass over bronze.

    A bronze row reaches silver when it passes every rule and quarantine when
    it has a quarantine reason; rows with only a NULL amount are in neither.
    """
    from orderflow.operators.quality import all_pass, order_rules, quarantine_reason

    return bronze.agg(
        F.count(F.lit(1)).alias("bronze_count"),
        F.count_if(all_pass(rules or order_rules())).alias("silver_count"),
        F.count_if(quarantine_reason().isNotNull()).alias("quarantine_count"),
    )


def rejection_rate(bronze: DataFrame, rules=None) -> DataFrame:
    """Share of bronze rows that did not reach silver, in percent (NULL for empty bronze)."""
    return layer_tally(bronze, rules).select(
        "bronze_count", "silver_count",
        pct_half_up(F.col("bronze_count") - F.col("silver_count"), F.col("bronze_count")).alias("rejection_pct"),
    )


def quarantine_rate(bronze: DataFrame) -> DataFrame:
    """Quarantined rows as a percentage of bronze rows (NULL for empty bronze)."""
    return layer_tally(bronze).select(
        "bronze_count", "quarantine_count",
        pct_half_up(F.col("quarantine_count"), F.col("bronze_count")).alias("quarantine_pct"),
    )


def ingestion_rate(bronze: DataFrame, now=None, lookback="1 hour") -> DataFrame:
    """Per minute of read time since ``now - lookback``: rows, distinct files, mean amount; newest first."""
    since = instant_minus(as_instant(now), lookback)
    return (
        bronze.filter(F.col("ingestion_time") >= since)
        .groupBy(F.date_trunc("minute", "ingestion_time").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("source_file").alias("files"),
            F.avg("amount").alias("avg_amount"),
        )
        .orderBy(F.col("minute").desc())
    )


def _freshness_row(df: DataFrame, ts_col: str, clock: Column, label: str, name_col: str) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("record_count"), F.max(ts_col).alias("latest_time"))
    return agg.select(
        F.lit(label).alias(name_col), "record_count", "latest_time",
        whole_minutes_between(F.col("latest_time"), clock).alias("minutes_since"),
    )


def layer_freshness(layers: Mapping[str, tuple[DataFrame, str]], now=None) -> DataFrame:
    """Per layer: rows, latest timestamp and whole minutes since then (NULL when empty)."""
    clock = as_instant(now)
    parts = [_freshness_row(df, ts, clock, name, "layer") for name, (df, ts) in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_freshness(df: DataFrame, table_name: str, ts_col: str, now=None, max_lag_minutes: int = 30) -> DataFrame:
    """One table's freshness verdict: latest time, lag, rows, ``is_fresh`` and a message.

    An empty table has no lag and is not fresh.
    """
    clock = as_instant(now)
    base = _freshness_row(df, ts_col, clock, table_name, "table_name").withColumnRenamed(
        "minutes_since", "lag_minutes").withColumnRenamed("record_count", "row_count")
    fresh = F.coalesce(F.col("lag_minutes") <= F.lit(max_lag_minutes), F.lit(False))
    message = (
        F.when(F.col("lag_minutes").isNull(), F.concat(F.col("table_name"), F.lit(" is empty: not fresh")))
        .when(fresh, F.format_string("%s is fresh: last row %d minutes ago (limit %d)",
                                     F.col("table_name"), F.col("lag_minutes"), F.lit(max_lag_minutes)))
        .otherwise(F.format_string("%s is stale: last row %d minutes ago (limit %d)",
                                   F.col("table_name"), F.col("lag_minutes"), F.lit(max_lag_minutes)))
    )
    return base.select("table_name", "latest_time", "lag_minutes", "row_count",
                       fresh.alias("is_fresh"), message.alias("message"))


def flow_health_report(bronze: DataFrame, silver: DataFrame, daily_sales: DataFrame,
                       now=None, max_lag_minutes: int = 30) -> DataFrame:
    """One row: layer counts, rejection rate and silver freshness against a limit."""
    clock = as_instant(now)
    merged = one_row(
        layer_tally(bronze),
        silver.agg(F.max("processed_time").alias("silver_latest")),
        daily_sales.agg(F.count(F.lit(1)).alias("gold_user_days")),
    )
    lag = whole_minutes_between(F.col("silver_latest"), clock)
    return merged.select(
        "bronze_count", "silver_count", "quarantine_count", "gold_user_days",
        pct_half_up(F.col("bronze_count") - F.col("silver_count"), F.col("bronze_count")).alias("rejection_pct"),
        "silver_latest",
        lag.alias("silver_lag_minutes"),
        F.coalesce(lag <= F.lit(max_lag_minutes), F.lit(False)).alias("silver_is_fresh"),
    )


def last_ingested(bronze: DataFrame) -> DataFrame:
    """Greatest file path, latest read time, and the path of the file read last."""
    return bronze.agg(
        F.max("source_file").alias("max_source_file"),
        F.max("ingestion_time").alias("last_ingestion_time"),
        F.max(F.struct("ingestion_time", "source_file")).alias("_last"),
    ).select("max_source_file", "last_ingestion_time", F.col("_last.source_file").alias("last_file"))


def quarantine_files(quarantine: DataFrame, day=None) -> DataFrame:
    """For one UTC day (default: the latest quarantine day), per reason: rows and their files.

    The file list of a reason is built from per-file counts, so rows are
    combined per (reason, file) before anything is gathered.
    """
    rows = quarantine.withColumn("_day", F.to_date("quarantine_time"))
    if day is None:
        latest = quarantine.agg(F.to_date(F.max("quarantine_time")).alias("_pick"))
        rows = rows.join(latest, rows["_day"] == latest["_pick"], "left_semi")
    else:
        rows = rows.filter(F.col("_day") == F.to_date(F.lit(str(day))))
    per_file = rows.groupBy("quarantine_reason", "source_file").agg(F.count(F.lit(1)).alias("n"))
    out = per_file.groupBy("quarantine_reason").agg(
        F.sum("n").alias("quarantine_count"),
        F.sort_array(F.collect_list(F.struct("source_file", "n"))).alias("_f"),
    )
    files = F.flatten(F.transform(
        F.filter(F.col("_f"), lambda x: x["source_file"].isNotNull()),
        lambda x: F.array_repeat(x["source_file"], x["n"].cast("int"))))
    return out.select("quarantine_reason", F.col("quarantine_count").cast("bigint").alias("quarantine_count"),
                      files.alias("source_files"))


def dashboard_history(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame,
                      first_day: str, last_day: str) -> DataFrame:
    """The dashboard's figures at the end of every day from ``first_day`` to ``last_day``, one row each.

    Rows of each layer and customers per value tier so far, the share of quarantined
    rows, and the mean latency of the day's last hour.  Every row is counted once, on
    the day it arrived, and every customer on the days on which the running total of
    their accepted orders reached a tier; totals are then added up over the days, so
    the cost doesn't grow with their number.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")

    def arrived(rows: DataFrame, clock: str, figure: str) -> DataFrame:
        return rows.groupBy(F.to_date(clock).alias("day")).agg(F.count(F.lit(1)).alias("n")).withColumn("figure", F.lit(figure))

    spent = silver.where("processed_time is not null").groupBy("user_id", F.to_date("processed_time").alias("day")).agg(
        money_sum_exact("amount").alias("spent"))
    so_far = F.sum("spent").over(Window.partitionBy("user_id").orderBy("day"))
    reached = [F.min(F.when(F.col("so_far") >= bound, F.col("day"))).alias(tier) for tier, bound in TIERS_CODED]
    tiers = [tier for tier, _ in TIERS_CODED] + [BOTTOM_TIER]
    crossings = spent.withColumn("so_far", so_far).groupBy("user_id").agg(*reached, F.min("day").alias(BOTTOM_TIER)).unpivot(
        "user_id", tiers, "figure", "day").groupBy("day", "figure").agg(F.count(F.lit(1)).alias("n"))

    layers = {"bronze_count": (bronze, "ingestion_time"), "silver_count": (silver, "processed_time"),
              "quarantine_count": (quarantine, "quarantine_time")}
    events = crossings
    for figure, (rows, clock) in layers.items():
        events = events.unionByName(arrived(rows, clock, figure))
    per_day = events.where(F.col("day") <= last).groupBy(F.greatest("day", first).alias("snapshot_date")).pivot(
        "figure", [*layers, *tiers]).agg(F.sum("n"))

    seconds = whole_seconds_between(F.col("ingestion_time"), F.col("processed_time"))
    latency = silver.where(F.hour("processed_time") == 23).groupBy(F.to_date("processed_time").alias("snapshot_date")).agg(
        F.avg(seconds).alias("avg_latency_seconds"))

    days = bronze.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("snapshot_date"))
    until = Window.orderBy("snapshot_date")
    totals = days.join(per_day, "snapshot_date", "left").join(latency, "snapshot_date", "left").withColumns(
        {name: F.coalesce(F.sum(name).over(until), F.lit(0)) for name in [*layers, *tiers]})
    # A customer who reached a tier has left the one below it.
    in_tier = [(F.col(tier) - (F.col(above) if above else 0)).alias(f"{tier.lower()}_customers")
               for above, tier in zip([None, *tiers], tiers)]
    return totals.select(
        "snapshot_date", *layers, pct_half_up(F.col("quarantine_count"), F.col("bronze_count")).alias("quarantine_pct"),
        "avg_latency_seconds", *in_tier)
