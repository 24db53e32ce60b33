"""Every batch query that has an SQL statement returns the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

from orderflow.plans import batch, batch_sql
from tests.compare import assert_same_bag


@pytest.mark.parametrize("name", sorted(n for n in batch_sql.BY_QUERY if hasattr(batch, n)))
def test_query_matches_sql(spark, sf_mid, name):
    df = getattr(batch, name)(spark, sf_mid)
    assert_same_bag(df, sf_mid, batch_sql.BY_QUERY[name])


@pytest.mark.parametrize("name", ["silver_orders", "orders_deduped", "daily_user_sales", "quarantine_orders",
                                  "order_history_scd2", "order_upsert_scd1", "hourly_metrics",
                                  "latency_stats", "ingestion_gaps", "quarantine_anomalies"])
def test_query_matches_sql_on_odd_rows(spark, data_dir, name):
    base = f"{data_dir}/odd"
    df = getattr(batch, name)(spark, base)
    assert_same_bag(df, base, batch_sql.BY_QUERY[name])


# Exact columns of the window queries; the two distinct counts are estimates.
WINDOW_EXACT = """
SELECT time_bucket(INTERVAL 5 MINUTE, order_timestamp) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, order_timestamp) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS orders_in_window, CAST(sum(CAST(amount AS DECIMAL(24,6))) AS DOUBLE) AS revenue_in_window,
       CAST(sum(CAST(amount AS DECIMAL(24,6))) AS DOUBLE) / count(*) AS avg_order_value,
       count(*) FILTER (WHERE ingestion_time > file_modified_time + INTERVAL 10 MINUTE) AS late_data_count
FROM {rows} WHERE order_timestamp IS NOT NULL GROUP BY 1, 2"""

WATERMARK_ROWS = """
, b AS (SELECT date_trunc('hour', processed_time) AS batch, max(order_timestamp) AS bmax
        FROM silver WHERE order_timestamp IS NOT NULL AND processed_time IS NOT NULL GROUP BY 1),
r AS (SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
        FROM b),
m AS (SELECT batch, lag(run, 2) OVER (ORDER BY batch) - INTERVAL 10 MINUTE AS drop_before FROM r),
kept AS (SELECT s.* FROM silver s JOIN m ON date_trunc('hour', s.processed_time) = m.batch
         WHERE s.order_timestamp IS NOT NULL AND (m.drop_before IS NULL OR time_bucket(INTERVAL 5 MINUTE, s.order_timestamp) + INTERVAL 5 MINUTE > m.drop_before))
"""


def _exact_part(df):
    return df.drop("active_users", "products_sold")


def test_realtime_metrics_exact_columns(spark, sf_mid):
    df = _exact_part(batch.realtime_metrics(spark, sf_mid))
    sql = batch_sql._with(*batch_sql._S) + WINDOW_EXACT.format(rows="silver")
    assert_same_bag(df, sf_mid, sql)


def test_watermarked_metrics_exact_columns(spark, sf_mid):
    df = _exact_part(batch.watermarked_metrics(spark, sf_mid))
    sql = (batch_sql._with(*batch_sql._S) + WATERMARK_ROWS
           + "SELECT * FROM (" + WINDOW_EXACT.format(rows="kept") + ") WHERE window_end <= "
           "(SELECT max(bmax) FROM b) - INTERVAL 10 MINUTE")
    assert_same_bag(df, sf_mid, sql)


def test_distinct_estimates_within_bounds(spark, sf_mid):
    from pyspark.sql import functions as F
    from orderflow.plans.flow import OrderFlow
    silver = OrderFlow(spark, sf_mid).silver.filter(F.col("order_timestamp").isNotNull())
    exact = silver.groupBy(F.window("order_timestamp", "5 minutes").start.alias("window_start")).agg(
        F.count_distinct("user_id").alias("u"), F.count_distinct("product_id").alias("p"))
    est = batch.realtime_metrics(spark, sf_mid).join(exact, "window_start")
    bad = est.filter(
        ((F.abs(F.col("active_users") - F.col("u")) > F.greatest(F.lit(2), F.col("u") * 0.2)))
        | ((F.abs(F.col("products_sold") - F.col("p")) > F.greatest(F.lit(2), F.col("p") * 0.2)))).count()
    assert bad == 0


def test_latency_p95_is_an_observed_nearest_rank(spark, sf_mid):
    from orderflow.plans.batch import latency_p95_approx
    from tests.compare import duckdb_rows
    got = latency_p95_approx(spark, sf_mid, lookback="400 days").collect()[0]
    sql = batch_sql._with(*batch_sql._S) + """
    , pairs AS (SELECT date_sub('second', b.ingestion_time, s.processed_time) AS l
                FROM silver s JOIN order_rows b ON s.order_id = b.order_id)
    SELECT count(*), list_sort(list(l)) FROM pairs"""
    n, values = duckdb_rows(sf_mid, sql)[1][0]
    assert got["pairs"] == n
    ranks = [i + 1 for i, v in enumerate(values) if v == got["p95_latency_s"]]
    assert ranks and min(abs(r - 0.95 * n) for r in ranks) <= 0.01 * n
