"""Analysis reports: sorted listings, top-k tables and one-row summaries.

Top-k reports sort directly before ``limit`` so Spark plans a per-task top-k
(``TakeOrderedAndProject``); each sort ends with a unique key so ties are
stable.  Ranks are numbered over the k kept rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.numeric import exact_mean, mean_of_doubles, money_sum, pct_half_up, round_money_half_up, round_ratio_half_up
from orderflow.operators.gold import tier_rank


def top_n_ranked(df: DataFrame, order: Sequence[Column], n: int, cols: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows under ``order``, numbered 1..n as ``rank``."""
    top = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *cols)


def share_of_total(counts: DataFrame, count_col: str, pct_col: str) -> DataFrame:
    """Add each row's percentage of the column total (the input is one row per group, so small)."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(pct_col, pct_half_up(F.col(count_col), total))


def bronze_stats(bronze: DataFrame) -> DataFrame:
    return bronze.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("source_file").alias("unique_files"),
        F.min("ingestion_time").alias("first_ingestion"),
        F.max("ingestion_time").alias("last_ingestion"),
    )


def quarantine_reason_share(quarantine: DataFrame) -> DataFrame:
    counts = quarantine.groupBy("quarantine_reason").agg(F.count(F.lit(1)).alias("failure_count"))
    return share_of_total(counts, "failure_count", "failure_pct").orderBy(
        F.col("failure_count").desc(), F.col("quarantine_reason").asc())


def late_data_share(deduped: DataFrame) -> DataFrame:
    counts = deduped.groupBy("is_late_data").agg(F.count(F.lit(1)).alias("record_count"))
    return share_of_total(counts, "record_count", "pct")


def tier_distribution(users: DataFrame, preset: str = "coded") -> DataFrame:
    """Customers per tier with mean, min and max lifetime value, in tier order."""
    return (
        users.groupBy("customer_tier").agg(
            F.count(F.lit(1)).alias("customers"),
            exact_mean("lifetime_value").alias("avg_lifetime_value"),
            F.min("lifetime_value").alias("min_lifetime_value"),
            F.max("lifetime_value").alias("max_lifetime_value"),
        )
        .select("customer_tier", tier_rank(preset).alias("tier_rank"), "customers",
                "avg_lifetime_value", "min_lifetime_value", "max_lifetime_value")
        .orderBy("tier_rank")
    )


def top_customers(users: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("lifetime_value").desc(), F.col("user_id").asc()]
    return top_n_ranked(users, order, n, [
        "user_id", "customer_tier", "customer_status", "lifetime_orders", "lifetime_value",
        "avg_order_value", F.to_date("first_order_date").alias("first_order_day"),
        F.to_date("last_order_date").alias("last_order_day"),
    ])


def status_distribution(users: DataFrame) -> DataFrame:
    return users.groupBy("customer_status").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_mean("lifetime_value").alias("avg_lifetime_value"),
    ).orderBy(F.col("customers").desc(), F.col("customer_status").asc())


def top_products_by_revenue(products: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("total_revenue").desc(), F.col("product_id").asc_nulls_last()]
    per_customer = F.when(F.col("unique_customers") > 0,
                          F.col("total_revenue") / F.col("unique_customers").cast("double"))
    return top_n_ranked(products, order, n, [
        "product_id", "total_orders", "total_revenue", "avg_price", "unique_customers",
        per_customer.alias("revenue_per_customer"),
    ])


def top_products_by_orders(products: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("total_orders").desc(), F.col("total_revenue").desc(), F.col("product_id").asc_nulls_last()]
    return top_n_ranked(products, order, n, [
        "product_id", "total_orders", "total_revenue", "avg_price", "unique_customers"])


def hourly_report(hourly_exact: DataFrame) -> DataFrame:
    """All hourly rows, newest first, money rounded half up to cents from the exact sums.

    Takes ``hourly_metrics(..., keep_exact=True)``, whose hidden exact revenue
    sum makes the rounding exact.
    """
    return hourly_exact.select(
        "metric_date", "metric_hour", "orders_count",
        round_money_half_up(F.col("_revenue_exact")).alias("total_revenue"),
        round_ratio_half_up(F.col("_revenue_exact"), F.col("orders_count")).alias("avg_order_value"),
        "active_users", "products_sold", "late_data_count", "late_data_pct",
    ).orderBy(F.col("metric_date").desc(), F.col("metric_hour").desc())


def top_user_days(daily: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("total_sales").desc(), F.col("order_date").desc_nulls_last(), F.col("user_id").asc()]
    return top_n_ranked(daily, order, n, [
        "order_date", "user_id", "total_orders", "total_sales", "avg_order_value", "unique_products"])


def daily_sales_trend(daily: DataFrame) -> DataFrame:
    """Per order date, newest first: users, orders, sales, unweighted mean of the users' means."""
    return daily.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("unique_users"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        money_sum("total_sales").alias("total_sales"),
        mean_of_doubles("avg_order_value").alias("avg_order_value"),
    ).orderBy(F.col("order_date").desc_nulls_last())


def operation_counts(audit: DataFrame) -> DataFrame:
    return audit.groupBy("operation_type").agg(F.count(F.lit(1)).alias("event_count")).orderBy(
        F.col("event_count").desc(), F.col("operation_type").asc())


def ingestion_report(quality: DataFrame) -> DataFrame:
    return quality.orderBy(F.col("metric_date").desc(), F.col("metric_hour").desc())


def quarantine_report(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.col("quarantine_count").desc(), F.col("quarantine_date").desc(),
                           F.col("quarantine_reason").asc())


def sales_summary(daily: DataFrame) -> DataFrame:
    return daily.agg(
        F.count_distinct("order_date").alias("total_days"),
        F.count_distinct("user_id").alias("total_users"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        money_sum("total_sales").alias("total_revenue"),
        mean_of_doubles("avg_order_value").alias("avg_order_value"),
    )


def top_users_by_sales(daily: DataFrame, n: int = 10) -> DataFrame:
    per_user = daily.groupBy("user_id").agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        money_sum("total_sales").alias("total_sales"),
        mean_of_doubles("avg_order_value").alias("avg_order_value"),
        F.count(F.lit(1)).alias("active_days"),
    )
    order = [F.col("total_sales").desc(), F.col("user_id").asc()]
    return top_n_ranked(per_user, order, n, [
        "user_id", "total_orders", "total_sales", "avg_order_value", "active_days"])


def product_summary(products: DataFrame) -> DataFrame:
    return products.agg(
        F.count_distinct("product_id").alias("total_products"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        money_sum("total_revenue").alias("total_revenue"),
        mean_of_doubles("avg_price").alias("avg_price"),
    )


def latest_orders(silver: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("order_timestamp").desc(), F.col("processed_time").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("order_id", "user_id", "product_id", "amount", "status")]
    rows = silver.filter(F.col("order_timestamp").isNotNull())
    return top_n_ranked(rows, order, n, [
        "order_id", "user_id", "product_id", "amount", "status", "order_timestamp", "processed_time"])


def bronze_preview(bronze: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("ingestion_time").desc_nulls_last(), F.col("source_file").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in ("order_id", "user_id", "product_id", "amount", "status", "order_timestamp")]
    return top_n_ranked(bronze, order, n, [
        "order_id", "user_id", "product_id", "amount", "status", "order_timestamp",
        "source_file", "ingestion_time"])


def quarantine_trend(summary: DataFrame, n: int = 100) -> DataFrame:
    return summary.orderBy(
        F.col("quarantine_date").desc(), F.col("quarantine_count").desc(), F.col("quarantine_reason").asc()
    ).limit(n).select("quarantine_date", "quarantine_reason", "quarantine_count")


def recent_hours(hourly: DataFrame, n: int = 24) -> DataFrame:
    return hourly.orderBy(F.col("metric_date").desc(), F.col("metric_hour").desc()).limit(n)


def latest_late_pct(hourly: DataFrame) -> DataFrame:
    return hourly.orderBy(F.col("metric_date").desc(), F.col("metric_hour").desc()).limit(1).select(
        "metric_date", "metric_hour", "orders_count", "late_data_count", "late_data_pct")
