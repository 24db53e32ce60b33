"""Business (gold) and monitoring roll-ups.

Every roll-up is a ``groupBy().agg()`` whose aggregates combine map-side
before the shuffle, so a customer holding a large share of all orders costs
no more than any other key.  Money is summed exactly (see
``orderflow.functions.numeric``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.clock import as_instant, instant_minus
from orderflow.functions.numeric import money_sum, money_sum_exact, pct_half_up
from orderflow.operators.changes import flag_file_lag


def _avg_from(sum_col: Column, count_col: Column) -> Column:
    return sum_col.cast("double") / count_col.cast("double")


def daily_user_sales(silver: DataFrame) -> DataFrame:
    """Per event date and user: orders, sales, mean, min, max, distinct products, statuses, last update.

    Two aggregation steps keep every shuffle small whatever the skew: rows are
    first combined per (date, user, product, status), then per (date, user).
    The status list is rebuilt from per-status counts, so no step ever gathers
    one row per order; it comes out sorted by code point with repeats kept.
    """
    step1 = (
        silver.groupBy(
            F.to_date("order_timestamp").alias("order_date"), "user_id", "product_id", "status")
        .agg(
            F.count(F.lit(1)).alias("n"),
            money_sum_exact("amount").alias("s"),
            F.min("amount").alias("mn"),
            F.max("amount").alias("mx"),
            F.max("processed_time").alias("lu"),
        )
    )
    step2 = step1.groupBy("order_date", "user_id").agg(
        F.sum("n").alias("total_orders"),
        F.sum("s").alias("s"),
        F.min("mn").alias("min_order_value"),
        F.max("mx").alias("max_order_value"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("unique_products"),
        F.sort_array(F.collect_list(F.struct(F.col("status"), F.col("n")))).alias("_st"),
        F.max("lu").alias("last_updated"),
    )
    statuses = F.flatten(F.transform(
        F.filter(F.col("_st"), lambda x: x["status"].isNotNull()),
        lambda x: F.array_repeat(x["status"], x["n"].cast("int")),
    ))
    return step2.select(
        "order_date", "user_id",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("s").cast("double").alias("total_sales"),
        _avg_from(F.col("s"), F.col("total_orders")).alias("avg_order_value"),
        "min_order_value", "max_order_value", "unique_products",
        statuses.alias("order_statuses"),
        "last_updated",
    )


def daily_sales_by_currency(silver: DataFrame) -> DataFrame:
    """Per event date, currency and channel: orders and sales, so that currencies are never added up."""
    return silver.groupBy(F.to_date("order_timestamp").alias("order_date"), "currency", "channel").agg(
        F.count(F.lit(1)).alias("total_orders"), money_sum_exact("amount").alias("_s"),
    ).select(
        "order_date", "currency", "channel", "total_orders", F.col("_s").cast("double").alias("total_sales"),
        _avg_from(F.col("_s"), F.col("total_orders")).alias("avg_order_value"),
    )


def product_performance(silver: DataFrame) -> DataFrame:
    """Per product: orders, revenue, mean price, distinct customers and last update."""
    return silver.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum_exact("amount").alias("_s"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.max("processed_time").alias("last_updated"),
    ).select(
        "product_id", "total_orders",
        F.col("_s").cast("double").alias("total_revenue"),
        _avg_from(F.col("_s"), F.col("total_orders")).alias("avg_price"),
        "unique_customers", "last_updated",
    )


def hourly_metrics(deduped: DataFrame, approximate: bool = False, rsd: float = 0.02,
                   keep_exact: bool = False) -> DataFrame:
    """Per processing date and hour: counts, money, distinct users and products, late share.

    With ``approximate`` the two distinct counts are HyperLogLog++ estimates
    (relative standard deviation ``rsd``), which avoids expanding every row once
    per distinct aggregate at large volume.  ``keep_exact`` adds the exact
    decimal revenue as ``_revenue_exact`` for reports that round it.
    """
    if approximate:
        users = F.approx_count_distinct("user_id", rsd)
        products = F.approx_count_distinct("product_id", rsd)
    else:
        users = F.count_distinct("user_id")
        products = F.count_distinct("product_id")
    agg = deduped.groupBy(
        F.to_date("processed_time").alias("metric_date"),
        F.hour("processed_time").cast("int").alias("metric_hour"),
    ).agg(
        F.count(F.lit(1)).alias("orders_count"),
        money_sum_exact("amount").alias("_s"),
        F.min("amount").alias("min_order_value"),
        F.max("amount").alias("max_order_value"),
        users.alias("active_users"),
        products.alias("products_sold"),
        F.count_if(F.col("is_late_data")).alias("late_data_count"),
    )
    return agg.select(
        "metric_date", "metric_hour", "orders_count",
        F.col("_s").cast("double").alias("total_revenue"),
        _avg_from(F.col("_s"), F.col("orders_count")).alias("avg_order_value"),
        "min_order_value", "max_order_value",
        F.col("active_users").cast("bigint").alias("active_users"),
        F.col("products_sold").cast("bigint").alias("products_sold"),
        F.col("late_data_count").cast("bigint").alias("late_data_count"),
        pct_half_up(F.col("late_data_count"), F.col("orders_count")).alias("late_data_pct"),
        *([F.col("_s").alias("_revenue_exact")] if keep_exact else []),
    )


# Value tiers of the coded preset, highest first: (label, inclusive lower bound).
TIERS_CODED = [("PLATINUM", 1000.0), ("GOLD", 500.0), ("SILVER", 250.0)]
# Value tiers of the documented preset, highest first: (label, exclusive lower bound).
TIERS_DOCUMENTED = [("VIP", 10000.0), ("GOLD", 5000.0), ("SILVER", 1000.0)]
BOTTOM_TIER = "BRONZE"


def tier_rank(preset: str = "coded") -> Column:
    """Sort rank of ``customer_tier`` under a preset: 1 for the highest tier."""
    tiers = TIERS_CODED if preset == "coded" else TIERS_DOCUMENTED
    labels = [t for t, _ in tiers] + [BOTTOM_TIER]
    rank = F.lit(None).cast("int")
    for i, label in reversed(list(enumerate(labels, start=1))):
        rank = F.when(F.col("customer_tier") == label, F.lit(i)).otherwise(rank)
    return rank


def _customer_lifetime(silver: DataFrame) -> DataFrame:
    return silver.groupBy("user_id").agg(
        F.min("order_timestamp").alias("first_order_date"),
        F.max("order_timestamp").alias("last_order_date"),
        F.count(F.lit(1)).alias("lifetime_orders"),
        money_sum_exact("amount").alias("_ltv"),
        F.max("processed_time").alias("last_updated"),
    )


def _tier(value: Column, tiers: Sequence[tuple[str, float]], inclusive: bool) -> Column:
    out = F.lit(BOTTOM_TIER)
    for label, bound in reversed(list(tiers)):
        cond = value >= F.lit(bound) if inclusive else value > F.lit(bound)
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def user_dimension(silver: DataFrame, now=None, active_days: int = 30, at_risk_days: int = 90) -> DataFrame:
    """Per customer: lifetime figures, value tier and activity status against ``now``.

    Tier: PLATINUM >= 1000, GOLD >= 500, SILVER >= 250, else BRONZE.  Status:
    Active when the last order is at or after ``now - 30 days``, At Risk at or
    after ``now - 90 days``, else Inactive (also without any order time).
    """
    clock = as_instant(now)
    base = _customer_lifetime(silver)
    ltv = F.col("_ltv")
    status = (
        F.when(F.col("last_order_date") >= instant_minus(clock, f"{active_days} days"), "Active")
        .when(F.col("last_order_date") >= instant_minus(clock, f"{at_risk_days} days"), "At Risk")
        .otherwise("Inactive")
    )
    return base.select(
        "user_id", "first_order_date", "last_order_date", "lifetime_orders",
        ltv.cast("double").alias("lifetime_value"),
        _avg_from(ltv, F.col("lifetime_orders")).alias("avg_order_value"),
        _tier(ltv, TIERS_CODED, inclusive=True).alias("customer_tier"),
        status.alias("customer_status"),
        "last_updated",
    )


def user_segments_documented(silver: DataFrame, now=None) -> DataFrame:
    """Customer dimension under the documented preset.

    Tier: VIP > 10000, GOLD > 5000, SILVER > 1000, else BRONZE.  Status by
    calendar days from the last order's date to ``now``'s date: <= 30 Active,
    <= 90 At Risk, else Churned (also without any order time).
    """
    clock = as_instant(now)
    base = _customer_lifetime(silver)
    ltv = F.col("_ltv")
    days = F.datediff(F.to_date(clock), F.to_date("last_order_date"))
    status = F.when(days <= 30, "Active").when(days <= 90, "At Risk").otherwise("Churned")
    return base.select(
        "user_id", "first_order_date", "last_order_date", "lifetime_orders",
        ltv.cast("double").alias("lifetime_value"),
        _avg_from(ltv, F.col("lifetime_orders")).alias("avg_order_value"),
        _tier(ltv, TIERS_DOCUMENTED, inclusive=False).alias("customer_tier"),
        status.alias("customer_status"),
        "last_updated",
        days.cast("int").alias("days_since_last_order"),
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Per quarantine date and reason: rows, distinct files, latest quarantine time."""
    return quarantine.groupBy(
        F.to_date("quarantine_time").alias("quarantine_date"), "quarantine_reason"
    ).agg(
        F.count(F.lit(1)).alias("quarantine_count"),
        F.count_distinct("source_file").alias("affected_files"),
        F.max("quarantine_time").alias("last_quarantine_time"),
    )


def data_quality_metrics(bronze: DataFrame) -> DataFrame:
    """Per ingestion date and hour: rows read, distinct files, first and last ingestion time."""
    return bronze.groupBy(
        F.to_date("ingestion_time").alias("metric_date"),
        F.hour("ingestion_time").cast("int").alias("metric_hour"),
    ).agg(
        F.count(F.lit(1)).alias("total_records_ingested"),
        F.count_distinct("source_file").alias("files_processed"),
        F.min("ingestion_time").alias("first_record_time"),
        F.max("ingestion_time").alias("last_record_time"),
    )


def cdc_metrics_summary(audit: DataFrame, hourly: bool = False) -> DataFrame:
    """Per processing date (and hour) and operation: count, distinct users, total amount."""
    keys = ["processing_date"] + (["processing_hour"] if hourly else []) + ["operation_type"]
    return audit.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("operation_count"),
        F.count_distinct("user_id").alias("affected_users"),
        money_sum("amount").alias("total_amount"),
    )


def realtime_metrics(silver: DataFrame, size: str = "5 minutes", late_after_seconds: float = 600,
                     rsd: float = 0.05, carry: Sequence[str] = ()) -> DataFrame:
    """Tumbling event-time windows: orders, revenue, mean, estimated distinct users and products.

    ``late_data_count`` counts rows whose file was read more than ten minutes
    after it landed.  The same body serves batch input and, under a
    watermark, a stream.  ``carry`` names columns, constant within a window,
    passed through to the output.
    """
    rows = silver.filter(F.col("order_timestamp").isNotNull())
    agg = rows.groupBy(F.window("order_timestamp", size).alias("w")).agg(
        F.count(F.lit(1)).alias("orders_in_window"),
        money_sum_exact("amount").alias("_s"),
        F.approx_count_distinct("user_id", rsd).alias("active_users"),
        F.approx_count_distinct("product_id", rsd).alias("products_sold"),
        F.count_if(flag_file_lag(F.col("ingestion_time"), F.col("file_modified_time"),
                                 late_after_seconds)).alias("late_data_count"),
        *[F.max(c).alias(c) for c in carry],
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "orders_in_window",
        F.col("_s").cast("double").alias("revenue_in_window"),
        _avg_from(F.col("_s"), F.col("orders_in_window")).alias("avg_order_value"),
        F.col("active_users").cast("bigint").alias("active_users"),
        F.col("products_sold").cast("bigint").alias("products_sold"),
        F.col("late_data_count").cast("bigint").alias("late_data_count"),
        *carry,
    )


def touched_dates(new_rows: DataFrame) -> DataFrame:
    """Distinct event dates of newly arrived rows (a NULL date included)."""
    return new_rows.select(F.to_date("order_timestamp").alias("order_date")).distinct()


def restate_daily_sales(silver: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Daily user sales recomputed only for the dates the new rows touch.

    The touched dates are a small distinct set; they are semi-joined to the
    rows (a null-safe match so the NULL date is recomputed too) before the roll-up.
    """
    dates = touched_dates(new_rows)
    rows = silver.withColumn("_d", F.to_date("order_timestamp"))
    affected = rows.join(dates, rows["_d"].eqNullSafe(dates["order_date"]), "left_semi").drop("_d")
    return daily_user_sales(affected)
