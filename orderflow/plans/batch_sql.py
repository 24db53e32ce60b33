"""Plain-SQL statements of the batch queries, for DuckDB over the same stored tables.

Each constant states, in plain SQL over the views ``order_rows``,
``landing_files`` and ``order_json``, what the query of the same name in
``orderflow.plans.batch`` returns.  The test suite runs both and compares them.
They restate the definitions independently of the Spark code: the shared
pieces below are the accepted, quarantined and deduplicated layers.
"""

from __future__ import annotations

from orderflow.functions.parse import EVENT_TIME_PATTERN

# Earliest validation clock of each landed file version.
FILE_CLOCK = """file_clock AS (
  SELECT path, modified_at, min(processed_at) AS clock FROM landing_files GROUP BY path, modified_at)"""

# Accepted orders with parsed event time and validation clock.
SILVER = f"""silver AS (
  SELECT b.order_id, b.user_id, b.product_id, b.amount, b.status,
         CASE WHEN regexp_matches(b.order_timestamp, '{EVENT_TIME_PATTERN}')
              THEN CAST(try_cast(replace(b.order_timestamp, 'T', ' ') AS TIMESTAMP) AS TIMESTAMPTZ) END
           AS order_timestamp,
         b.created_at, b.ingestion_time, b.source_file, b.file_modified_time, b.operation_type,
         fc.clock AS processed_time
  FROM order_rows b
  LEFT JOIN file_clock fc ON b.source_file = fc.path AND b.file_modified_time = fc.modified_at
  WHERE b.user_id IS NOT NULL AND b.amount > 0 AND b.order_id IS NOT NULL)"""

# Rows failing validation with their first failed rule.
QUARANTINE = """quarantine AS (
  SELECT b.order_id, b.user_id, b.product_id, b.amount, b.status, b.order_timestamp, b.ingestion_time,
         b.source_file,
         CASE WHEN b.user_id IS NULL THEN 'NULL_USER_ID' WHEN b.amount <= 0 THEN 'INVALID_AMOUNT'
              WHEN b.order_id IS NULL THEN 'NULL_ORDER_ID' END AS quarantine_reason,
         fc.clock AS quarantine_time
  FROM order_rows b
  LEFT JOIN file_clock fc ON b.source_file = fc.path AND b.file_modified_time = fc.modified_at
  WHERE b.user_id IS NULL OR b.amount <= 0 OR b.order_id IS NULL)"""

# Latest processed copy per order, with the one-hour file-lag flag.
DEDUPED = """deduped AS (
  SELECT order_id, user_id, product_id, amount, status, order_timestamp, created_at, ingestion_time,
         source_file, file_modified_time, operation_type, processed_time,
         coalesce(ingestion_time > file_modified_time + INTERVAL 1 HOUR, false) AS is_late_data
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
          processed_time DESC NULLS LAST, order_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
          amount DESC NULLS LAST, status DESC NULLS LAST, user_id DESC NULLS LAST,
          product_id DESC NULLS LAST, created_at DESC NULLS LAST, file_modified_time DESC NULLS LAST,
          ingestion_time DESC NULLS LAST) AS rn
        FROM silver) WHERE rn = 1)"""

# Arrival order of silver rows, ties inside a file broken by the least row.
ARRIVAL = """processed_time ASC NULLS LAST, ingestion_time ASC NULLS LAST, source_file ASC NULLS LAST,
  amount ASC NULLS FIRST, status ASC NULLS FIRST, user_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
  created_at ASC NULLS FIRST, file_modified_time ASC NULLS FIRST"""

UPSERTED = f"""upserted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp DESC, {ARRIVAL}) AS rn
    FROM silver WHERE order_timestamp IS NOT NULL) WHERE rn = 1)"""

AUDIT = """audit AS (
  SELECT order_id, user_id, product_id, amount, status, operation_type, ingestion_time, processed_time,
         source_file, CAST(processed_time AS DATE) AS processing_date,
         CAST(hour(processed_time) AS INTEGER) AS processing_hour
  FROM silver)"""

MONEY = "CAST(sum(CAST({x} AS DECIMAL(24,6))) AS DOUBLE)"


def _money(x: str) -> str:
    return MONEY.format(x=x)


def _pct(num: str, den: str) -> str:
    return (f"CASE WHEN ({den}) > 0 THEN CAST((2 * CAST({num} AS HUGEINT) * 10000 + ({den})) "
            f"// (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / 100 END")


DAILY_SALES = f"""daily AS (
  SELECT CAST(order_timestamp AS DATE) AS order_date, user_id,
         count(*) AS total_orders, {_money('amount')} AS total_sales,
         {_money('amount')} / count(*) AS avg_order_value,
         min(amount) AS min_order_value, max(amount) AS max_order_value,
         count(DISTINCT product_id) AS unique_products,
         coalesce(list_sort(list(status) FILTER (WHERE status IS NOT NULL)), []) AS order_statuses,
         max(processed_time) AS last_updated
  FROM silver GROUP BY 1, 2)"""

PRODUCTS = f"""products AS (
  SELECT product_id, count(*) AS total_orders, {_money('amount')} AS total_revenue,
         {_money('amount')} / count(*) AS avg_price, count(DISTINCT user_id) AS unique_customers,
         max(processed_time) AS last_updated
  FROM silver GROUP BY 1)"""

HOURLY = f"""hourly AS (
  SELECT CAST(processed_time AS DATE) AS metric_date, CAST(hour(processed_time) AS INTEGER) AS metric_hour,
         count(*) AS orders_count, {_money('amount')} AS total_revenue,
         {_money('amount')} / count(*) AS avg_order_value,
         min(amount) AS min_order_value, max(amount) AS max_order_value,
         count(DISTINCT user_id) AS active_users, count(DISTINCT product_id) AS products_sold,
         count(*) FILTER (WHERE is_late_data) AS late_data_count,
         {_pct('count(*) FILTER (WHERE is_late_data)', 'count(*)')} AS late_data_pct,
         sum(CAST(amount AS DECIMAL(24,6))) AS revenue_exact
  FROM deduped GROUP BY 1, 2)"""

NOW = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

USERS = f"""users AS (
  SELECT user_id, min(order_timestamp) AS first_order_date, max(order_timestamp) AS last_order_date,
         count(*) AS lifetime_orders, {_money('amount')} AS lifetime_value,
         {_money('amount')} / count(*) AS avg_order_value,
         CASE WHEN {_money('amount')} >= 1000 THEN 'PLATINUM' WHEN {_money('amount')} >= 500 THEN 'GOLD'
              WHEN {_money('amount')} >= 250 THEN 'SILVER' ELSE 'BRONZE' END AS customer_tier,
         CASE WHEN max(order_timestamp) >= {NOW} - INTERVAL 30 DAY THEN 'Active'
              WHEN max(order_timestamp) >= {NOW} - INTERVAL 90 DAY THEN 'At Risk'
              ELSE 'Inactive' END AS customer_status,
         max(processed_time) AS last_updated
  FROM silver GROUP BY 1)"""

QSUMMARY = """qsummary AS (
  SELECT CAST(quarantine_time AS DATE) AS quarantine_date, quarantine_reason, count(*) AS quarantine_count,
         count(DISTINCT source_file) AS affected_files, max(quarantine_time) AS last_quarantine_time
  FROM quarantine GROUP BY 1, 2)"""

QUALITY = """quality AS (
  SELECT CAST(ingestion_time AS DATE) AS metric_date, CAST(hour(ingestion_time) AS INTEGER) AS metric_hour,
         count(*) AS total_records_ingested, count(DISTINCT source_file) AS files_processed,
         min(ingestion_time) AS first_record_time, max(ingestion_time) AS last_record_time
  FROM order_rows GROUP BY 1, 2)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_S = (FILE_CLOCK, SILVER)
_Q = (FILE_CLOCK, QUARANTINE)

SILVER_ORDERS = _with(*_S) + "SELECT * FROM silver"
QUARANTINE_ORDERS = _with(*_Q) + "SELECT * FROM quarantine"

VALIDATION_RULE_COUNTS = f"""
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE user_id IS NULL) AS u,
  count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) AS a,
  count(*) FILTER (WHERE order_id IS NULL) AS o FROM order_rows)
SELECT 'valid_user_id' AS rule_name, u AS violations, n AS rows_checked, {_pct('u', 'n')} AS violation_pct FROM t
UNION ALL SELECT 'valid_amount', a, n, {_pct('a', 'n')} FROM t
UNION ALL SELECT 'valid_order_id', o, n, {_pct('o', 'n')} FROM t"""

QUARANTINE_REPLAY = _with(*_Q) + f"""
SELECT b.order_id, b.user_id, b.product_id, b.amount, b.status,
       CASE WHEN regexp_matches(b.order_timestamp, '{EVENT_TIME_PATTERN}')
            THEN CAST(try_cast(replace(b.order_timestamp, 'T', ' ') AS TIMESTAMP) AS TIMESTAMPTZ) END
         AS order_timestamp,
       b.created_at, b.ingestion_time, b.source_file, b.file_modified_time, b.operation_type,
       {NOW} AS processed_time
FROM order_rows b
WHERE b.user_id IS NOT NULL AND b.amount <= 0 AND b.amount IS NOT NULL AND b.amount <> 0
  AND b.order_id IS NOT NULL"""

DAILY_QUALITY_SCORECARD = f"""
WITH r AS (SELECT CAST(ingestion_time AS DATE) AS ingest_date, source_file,
  (user_id IS NOT NULL AND coalesce(amount > 0, false) AND order_id IS NOT NULL) AS ok,
  CASE WHEN user_id IS NULL THEN 'NULL_USER_ID' WHEN amount <= 0 THEN 'INVALID_AMOUNT'
       WHEN order_id IS NULL THEN 'NULL_ORDER_ID' END AS reason FROM order_rows),
a AS (SELECT ingest_date, count(*) AS bronze_rows, count(*) FILTER (WHERE ok) AS silver_rows,
  count(*) FILTER (WHERE reason = 'NULL_USER_ID') AS null_user_id,
  count(*) FILTER (WHERE reason = 'INVALID_AMOUNT') AS invalid_amount,
  count(*) FILTER (WHERE reason = 'NULL_ORDER_ID') AS null_order_id,
  count(DISTINCT source_file) AS files FROM r GROUP BY 1)
SELECT ingest_date, bronze_rows, silver_rows, null_user_id, invalid_amount, null_order_id,
  bronze_rows - silver_rows - null_user_id - invalid_amount - null_order_id AS neither, files,
  {_pct('bronze_rows - silver_rows', 'bronze_rows')} AS rejection_pct FROM a"""

ORDERS_DEDUPED = _with(*_S, DEDUPED) + "SELECT * FROM deduped"
ORDER_UPSERT_SCD1 = _with(*_S, UPSERTED) + "SELECT * FROM upserted"

ORDER_HISTORY_SCD2 = _with(*_S) + f"""
, kept AS (SELECT * EXCLUDE (seen) FROM (
    SELECT *, max(order_timestamp) OVER (PARTITION BY order_id ORDER BY {ARRIVAL}
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM silver WHERE order_timestamp IS NOT NULL) WHERE seen IS NULL OR order_timestamp > seen)
SELECT *, order_timestamp AS __START_AT,
  lead(order_timestamp) OVER (PARTITION BY order_id ORDER BY order_timestamp) AS __END_AT,
  lead(order_timestamp) OVER (PARTITION BY order_id ORDER BY order_timestamp) IS NULL AS __IS_CURRENT
FROM kept"""

ORDER_HISTORY_SCD2_BACKFILLED = _with(*_S) + f"""
, kept AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_timestamp ORDER BY {ARRIVAL}) AS rn
    FROM silver WHERE order_timestamp IS NOT NULL) WHERE rn = 1)
SELECT *, order_timestamp AS __START_AT,
  lead(order_timestamp) OVER (PARTITION BY order_id ORDER BY order_timestamp) AS __END_AT,
  lead(order_timestamp) OVER (PARTITION BY order_id ORDER BY order_timestamp) IS NULL AS __IS_CURRENT
FROM kept"""

CDC_AUDIT_LOG = _with(*_S, AUDIT) + "SELECT * FROM audit"

CDC_METRICS_SUMMARY = _with(*_S, AUDIT) + f"""
SELECT processing_date, operation_type, count(*) AS operation_count, count(DISTINCT user_id) AS affected_users,
       {_money('amount')} AS total_amount FROM audit GROUP BY 1, 2"""

CDC_METRICS_HOURLY = _with(*_S, AUDIT) + f"""
SELECT processing_date, processing_hour, operation_type, count(*) AS operation_count,
       count(DISTINCT user_id) AS affected_users, {_money('amount')} AS total_amount FROM audit GROUP BY 1, 2, 3"""

ORDER_TRACE = _with(*_S, AUDIT) + """
, multi AS (SELECT order_id FROM audit GROUP BY 1 HAVING count(*) > 1)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY processed_time ASC NULLS FIRST,
         source_file ASC NULLS FIRST, status ASC NULLS FIRST, amount ASC NULLS FIRST) AS INTEGER) AS copy_no,
       source_file, ingestion_time, processed_time, processing_date, status, amount
FROM audit WHERE order_id IN (SELECT order_id FROM multi)"""

DUPLICATE_KEYS = _with(*_S) + """
SELECT order_id, count(*) AS occurrences FROM silver GROUP BY 1 HAVING count(*) > 1"""

DEDUP_IMPACT = _with(*_S, DEDUPED) + """
SELECT 'before' AS stage, count(*) AS total_rows, count(DISTINCT order_id) AS distinct_orders,
       count(*) - count(DISTINCT order_id) AS duplicate_rows FROM silver
UNION ALL
SELECT 'after', count(*), count(DISTINCT order_id), count(*) - count(DISTINCT order_id) FROM deduped"""

LATE_ROW_FLAGS = _with(*_S) + """
SELECT order_id, source_file, order_timestamp, ingestion_time, processed_time,
  coalesce(ingestion_time > file_modified_time + INTERVAL 1 HOUR, false) AS late_file_1h,
  coalesce(ingestion_time > file_modified_time + INTERVAL 10 MINUTE, false) AS late_file_10m,
  coalesce(date_sub('hour', order_timestamp, processed_time) > 24, false) AS late_event_24h
FROM silver"""

DEDUP_LATEST_VS_UPSERT = _with(*_S, DEDUPED, UPSERTED) + """
SELECT d.order_id, d.status AS dedup_status, d.amount AS dedup_amount, d.order_timestamp AS dedup_ts,
       u.status AS upsert_status, u.amount AS upsert_amount, u.order_timestamp AS upsert_ts
FROM deduped d JOIN upserted u ON d.order_id = u.order_id
WHERE d.status IS DISTINCT FROM u.status OR d.amount IS DISTINCT FROM u.amount
   OR d.order_timestamp IS DISTINCT FROM u.order_timestamp"""

DAILY_USER_SALES = _with(*_S, DAILY_SALES) + "SELECT * FROM daily"
PRODUCT_PERFORMANCE = _with(*_S, PRODUCTS) + "SELECT * FROM products"
HOURLY_METRICS = _with(*_S, DEDUPED, HOURLY) + "SELECT * EXCLUDE (revenue_exact) FROM hourly"
USER_DIMENSION = _with(*_S, USERS) + "SELECT * FROM users"

USER_SEGMENTS_DOCUMENTED = _with(*_S) + f"""
SELECT user_id, min(order_timestamp) AS first_order_date, max(order_timestamp) AS last_order_date,
  count(*) AS lifetime_orders, {_money('amount')} AS lifetime_value,
  {_money('amount')} / count(*) AS avg_order_value,
  CASE WHEN {_money('amount')} > 10000 THEN 'VIP' WHEN {_money('amount')} > 5000 THEN 'GOLD'
       WHEN {_money('amount')} > 1000 THEN 'SILVER' ELSE 'BRONZE' END AS customer_tier,
  CASE WHEN DATE '2026-01-01' - CAST(max(order_timestamp) AS DATE) <= 30 THEN 'Active'
       WHEN DATE '2026-01-01' - CAST(max(order_timestamp) AS DATE) <= 90 THEN 'At Risk'
       ELSE 'Churned' END AS customer_status,
  max(processed_time) AS last_updated,
  CAST(DATE '2026-01-01' - CAST(max(order_timestamp) AS DATE) AS INTEGER) AS days_since_last_order
FROM silver GROUP BY 1"""

QUARANTINE_SUMMARY = _with(*_Q, QSUMMARY) + "SELECT * FROM qsummary"
DATA_QUALITY_METRICS = _with(QUALITY) + "SELECT * FROM quality"

RESTATE_LATE_DAYS = _with(*_S, DAILY_SALES) + """
, touched AS (SELECT DISTINCT CAST(order_timestamp AS DATE) AS d FROM silver
   WHERE NOT coalesce(processed_time < TIMESTAMPTZ '2025-12-01 00:00:00+00', false))
SELECT * FROM daily WHERE order_date IN (SELECT d FROM touched WHERE d IS NOT NULL)
   OR (order_date IS NULL AND EXISTS (SELECT 1 FROM touched WHERE d IS NULL))"""

RECENT_THROUGHPUT = _with(*_S) + f"""
SELECT 'bronze' AS layer, count(*) AS record_count FROM order_rows
  WHERE ingestion_time >= {NOW} - INTERVAL 5 MINUTE
UNION ALL
SELECT 'silver', count(*) FROM silver WHERE processed_time >= {NOW} - INTERVAL 5 MINUTE"""

LAYER_COUNTS = _with(*_S, *_Q[1:], DEDUPED, DAILY_SALES, USERS) + """
SELECT * FROM (
  SELECT 'bronze_orders' AS layer, count(*) AS record_count FROM order_rows
  UNION ALL SELECT 'silver_orders', count(*) FROM silver
  UNION ALL SELECT 'quarantine_orders', count(*) FROM quarantine
  UNION ALL SELECT 'silver_orders_deduped', count(*) FROM deduped
  UNION ALL SELECT 'gold_daily_user_sales', count(*) FROM daily
  UNION ALL SELECT 'gold_user_dimension', count(*) FROM users)
ORDER BY record_count DESC, layer"""

PAIRS = f"""pairs AS (
  SELECT date_sub('second', b.ingestion_time, s.processed_time) AS latency_s
  FROM silver s JOIN order_rows b ON s.order_id = b.order_id
  WHERE s.processed_time >= {NOW} - INTERVAL 10 MINUTE)"""

AVG_LATENCY = _with(*_S, PAIRS) + "SELECT count(*) AS pairs, avg(latency_s) AS avg_latency_seconds FROM pairs"

LATENCY_STATS = _with(*_S, PAIRS) + """
SELECT count(*) AS pairs, avg(latency_s) AS avg_latency_s, min(latency_s) AS min_latency_s,
       max(latency_s) AS max_latency_s, quantile_cont(latency_s, 0.95) AS p95_latency_s FROM pairs"""

ROW_LATENCY = _with(*_S) + f"""
SELECT count(*) AS rows, avg(date_sub('second', ingestion_time, processed_time)) AS avg_latency_seconds
FROM silver WHERE processed_time >= {NOW} - INTERVAL 1 HOUR"""

REJECTION_RATE = f"""
WITH t AS (SELECT count(*) AS b, count(*) FILTER (WHERE user_id IS NOT NULL AND amount > 0
  AND order_id IS NOT NULL) AS s FROM order_rows)
SELECT b AS bronze_count, s AS silver_count, {_pct('b - s', 'b')} AS rejection_pct FROM t"""

QUARANTINE_RATE = f"""
WITH t AS (SELECT count(*) AS b, count(*) FILTER (WHERE user_id IS NULL OR amount <= 0
  OR order_id IS NULL) AS q FROM order_rows)
SELECT b AS bronze_count, q AS quarantine_count, {_pct('q', 'b')} AS quarantine_pct FROM t"""

INGESTION_RATE = f"""
SELECT date_trunc('minute', ingestion_time) AS minute, count(*) AS records,
       count(DISTINCT source_file) AS files, avg(amount) AS avg_amount
FROM order_rows WHERE ingestion_time >= {NOW} - INTERVAL 1 HOUR GROUP BY 1 ORDER BY 1 DESC"""

LAYER_FRESHNESS = _with(*_S, DAILY_SALES) + f"""
SELECT 'bronze' AS layer, count(*) AS record_count, max(ingestion_time) AS latest_time,
       date_sub('minute', max(ingestion_time), {NOW}) AS minutes_since FROM order_rows
UNION ALL SELECT 'silver', count(*), max(processed_time), date_sub('minute', max(processed_time), {NOW}) FROM silver
UNION ALL SELECT 'gold_daily_user_sales', count(*), max(last_updated),
       date_sub('minute', max(last_updated), {NOW}) FROM daily"""

FLOW_HEALTH_REPORT = _with(*_S, DAILY_SALES) + f"""
, t AS (SELECT count(*) AS b,
   count(*) FILTER (WHERE user_id IS NOT NULL AND amount > 0 AND order_id IS NOT NULL) AS s,
   count(*) FILTER (WHERE user_id IS NULL OR amount <= 0 OR order_id IS NULL) AS q FROM order_rows),
l AS (SELECT max(processed_time) AS latest FROM silver)
SELECT b AS bronze_count, s AS silver_count, q AS quarantine_count, (SELECT count(*) FROM daily) AS gold_user_days,
  {_pct('b - s', 'b')} AS rejection_pct, latest AS silver_latest,
  date_sub('minute', latest, {NOW}) AS silver_lag_minutes,
  coalesce(date_sub('minute', latest, {NOW}) <= 30, false) AS silver_is_fresh
FROM t, l"""

QUARANTINE_TREND = _with(*_Q, QSUMMARY) + """
SELECT quarantine_date, quarantine_reason, quarantine_count FROM qsummary
ORDER BY quarantine_date DESC, quarantine_count DESC, quarantine_reason LIMIT 100"""

LATEST_LATE_PCT = _with(*_S, DEDUPED, HOURLY) + """
SELECT metric_date, metric_hour, orders_count, late_data_count, late_data_pct FROM hourly
ORDER BY metric_date DESC, metric_hour DESC LIMIT 1"""

RECENT_HOURS = _with(*_S, DEDUPED, HOURLY) + """
SELECT * EXCLUDE (revenue_exact) FROM hourly ORDER BY metric_date DESC, metric_hour DESC LIMIT 24"""

LAST_INGESTED = """
SELECT max(source_file) AS max_source_file, max(ingestion_time) AS last_ingestion_time,
  (SELECT max(source_file) FROM order_rows WHERE ingestion_time = (SELECT max(ingestion_time) FROM order_rows))
    AS last_file
FROM order_rows"""

QUARANTINE_FILES = _with(*_Q) + """
, d AS (SELECT * FROM quarantine
   WHERE CAST(quarantine_time AS DATE) = (SELECT CAST(max(quarantine_time) AS DATE) FROM quarantine))
SELECT quarantine_reason, count(*) AS quarantine_count, list_sort(list(source_file)) AS source_files
FROM d GROUP BY 1"""

INGESTION_GAPS = f"""
WITH h AS (SELECT DISTINCT date_trunc('hour', ingestion_time) AS h FROM order_rows),
n AS (SELECT h, coalesce(lead(h) OVER (ORDER BY h), date_trunc('hour', {NOW})) AS nxt FROM h)
SELECT h + INTERVAL 1 HOUR AS gap_start, nxt AS gap_end, date_sub('hour', h, nxt) - 1 AS empty_hours
FROM n WHERE date_sub('hour', h, nxt) - 1 >= 2"""

QUARANTINE_ANOMALIES = _with(*_Q, QSUMMARY) + """
, x AS (SELECT q.*,
   (SELECT avg(p.quarantine_count) FROM qsummary p WHERE p.quarantine_reason = q.quarantine_reason
      AND p.quarantine_date BETWEEN q.quarantine_date - 7 AND q.quarantine_date - 1) AS baseline_avg,
   q.quarantine_date = (SELECT min(p.quarantine_date) FROM qsummary p
      WHERE p.quarantine_reason = q.quarantine_reason) AS is_first_seen
 FROM qsummary q)
SELECT quarantine_date, quarantine_reason, quarantine_count, baseline_avg,
  coalesce(quarantine_count > 2 * baseline_avg, false) AS is_spike, is_first_seen
FROM x WHERE coalesce(quarantine_count > 2 * baseline_avg, false) OR is_first_seen"""

BRONZE_STATS = """
SELECT count(*) AS total_records, count(DISTINCT source_file) AS unique_files,
       min(ingestion_time) AS first_ingestion, max(ingestion_time) AS last_ingestion FROM order_rows"""

QUARANTINE_REASON_SHARE = _with(*_Q) + f"""
, c AS (SELECT quarantine_reason, count(*) AS failure_count FROM quarantine GROUP BY 1)
SELECT quarantine_reason, failure_count,
  {_pct('failure_count', '(SELECT sum(failure_count) FROM c)')} AS failure_pct
FROM c ORDER BY failure_count DESC, quarantine_reason"""

LATE_DATA_SHARE = _with(*_S, DEDUPED) + f"""
, c AS (SELECT is_late_data, count(*) AS record_count FROM deduped GROUP BY 1)
SELECT is_late_data, record_count, {_pct('record_count', '(SELECT sum(record_count) FROM c)')} AS pct FROM c"""

TIER_DISTRIBUTION = _with(*_S, USERS) + f"""
SELECT customer_tier,
  CASE customer_tier WHEN 'PLATINUM' THEN 1 WHEN 'GOLD' THEN 2 WHEN 'SILVER' THEN 3 WHEN 'BRONZE' THEN 4 END
    AS tier_rank,
  count(*) AS customers, {_money('lifetime_value')} / count(*) AS avg_lifetime_value,
  min(lifetime_value) AS min_lifetime_value, max(lifetime_value) AS max_lifetime_value
FROM users GROUP BY 1 ORDER BY 2"""

TOP_CUSTOMERS = _with(*_S, USERS) + """
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, user_id) AS INTEGER) AS rank, user_id,
  customer_tier, customer_status, lifetime_orders, lifetime_value, avg_order_value,
  CAST(first_order_date AS DATE) AS first_order_day, CAST(last_order_date AS DATE) AS last_order_day
FROM users QUALIFY rank <= 10"""

STATUS_DISTRIBUTION = _with(*_S, USERS) + f"""
SELECT customer_status, count(*) AS customers, {_money('lifetime_value')} / count(*) AS avg_lifetime_value
FROM users GROUP BY 1 ORDER BY 2 DESC, 1"""

TOP_PRODUCTS_BY_REVENUE = _with(*_S, PRODUCTS) + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank,
  product_id, total_orders, total_revenue, avg_price, unique_customers,
  CASE WHEN unique_customers > 0 THEN total_revenue / unique_customers END AS revenue_per_customer
FROM products QUALIFY rank <= 10"""

TOP_PRODUCTS_BY_ORDERS = _with(*_S, PRODUCTS) + """
SELECT CAST(row_number() OVER (ORDER BY total_orders DESC, total_revenue DESC, product_id ASC NULLS LAST)
  AS INTEGER) AS rank, product_id, total_orders, total_revenue, avg_price, unique_customers
FROM products QUALIFY rank <= 10"""

HOURLY_REPORT = _with(*_S, DEDUPED, HOURLY) + """
SELECT metric_date, metric_hour, orders_count, CAST(round(revenue_exact, 2) AS DOUBLE) AS total_revenue,
  CAST((2 * CAST(revenue_exact * 1000000 AS HUGEINT) * 100 + orders_count * 1000000)
       // (2 * orders_count * 1000000) AS DOUBLE) / 100 AS avg_order_value,
  active_users, products_sold, late_data_count, late_data_pct
FROM hourly ORDER BY metric_date DESC, metric_hour DESC"""

TOP_USER_DAYS = _with(*_S, DAILY_SALES) + """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, order_date DESC NULLS LAST, user_id) AS INTEGER)
  AS rank, order_date, user_id, total_orders, total_sales, avg_order_value, unique_products
FROM daily QUALIFY rank <= 10"""

DAILY_SALES_TREND = _with(*_S, DAILY_SALES) + f"""
SELECT order_date, count(*) AS unique_users, CAST(sum(total_orders) AS BIGINT) AS total_orders,
  {_money('total_sales')} AS total_sales, CAST(sum(CAST(CAST(avg_order_value AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(avg_order_value) AS avg_order_value
FROM daily GROUP BY 1 ORDER BY 1 DESC NULLS LAST"""

OPERATION_COUNTS = _with(*_S, AUDIT) + """
SELECT operation_type, count(*) AS event_count FROM audit GROUP BY 1 ORDER BY 2 DESC, 1"""

INGESTION_REPORT = _with(QUALITY) + "SELECT * FROM quality ORDER BY metric_date DESC, metric_hour DESC"

QUARANTINE_REPORT = _with(*_Q, QSUMMARY) + """
SELECT * FROM qsummary ORDER BY quarantine_count DESC, quarantine_date DESC, quarantine_reason"""

SALES_SUMMARY = _with(*_S, DAILY_SALES) + f"""
SELECT count(DISTINCT order_date) AS total_days, count(DISTINCT user_id) AS total_users,
  CAST(sum(total_orders) AS BIGINT) AS total_orders, {_money('total_sales')} AS total_revenue,
  CAST(sum(CAST(CAST(avg_order_value AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(avg_order_value) AS avg_order_value FROM daily"""

TOP_USERS_BY_SALES = _with(*_S, DAILY_SALES) + f"""
, u AS (SELECT user_id, CAST(sum(total_orders) AS BIGINT) AS total_orders, {_money('total_sales')} AS total_sales,
   CAST(sum(CAST(CAST(avg_order_value AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(avg_order_value) AS avg_order_value, count(*) AS active_days FROM daily GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, user_id) AS INTEGER) AS rank, user_id,
  total_orders, total_sales, avg_order_value, active_days FROM u QUALIFY rank <= 10"""

PRODUCT_SUMMARY = _with(*_S, PRODUCTS) + f"""
SELECT count(DISTINCT product_id) AS total_products, CAST(sum(total_orders) AS BIGINT) AS total_orders,
  {_money('total_revenue')} AS total_revenue, CAST(sum(CAST(CAST(avg_price AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(avg_price) AS avg_price FROM products"""

LATEST_ORDERS = _with(*_S) + """
SELECT CAST(row_number() OVER (ORDER BY order_timestamp DESC, processed_time DESC NULLS LAST,
  order_id ASC NULLS LAST, user_id ASC NULLS LAST, product_id ASC NULLS LAST, amount ASC NULLS LAST,
  status ASC NULLS LAST) AS INTEGER) AS rank,
  order_id, user_id, product_id, amount, status, order_timestamp, processed_time
FROM silver WHERE order_timestamp IS NOT NULL QUALIFY rank <= 10"""

BRONZE_PREVIEW = """
SELECT CAST(row_number() OVER (ORDER BY ingestion_time DESC NULLS LAST, source_file DESC NULLS LAST,
  order_id ASC NULLS LAST, user_id ASC NULLS LAST, product_id ASC NULLS LAST, amount ASC NULLS LAST,
  status ASC NULLS LAST, order_timestamp ASC NULLS LAST) AS INTEGER) AS rank,
  order_id, user_id, product_id, amount, status, order_timestamp, source_file, ingestion_time
FROM order_rows QUALIFY rank <= 10"""

# Query name -> its SQL statement.
BY_QUERY = {
    "silver_orders": SILVER_ORDERS,
    "quarantine_orders": QUARANTINE_ORDERS,
    "validation_rule_counts": VALIDATION_RULE_COUNTS,
    "quarantine_replay": QUARANTINE_REPLAY,
    "daily_quality_scorecard": DAILY_QUALITY_SCORECARD,
    "orders_deduped": ORDERS_DEDUPED,
    "order_upsert_scd1": ORDER_UPSERT_SCD1,
    "order_history_scd2": ORDER_HISTORY_SCD2,
    "order_history_scd2_backfilled": ORDER_HISTORY_SCD2_BACKFILLED,
    "cdc_audit_log": CDC_AUDIT_LOG,
    "cdc_metrics_summary": CDC_METRICS_SUMMARY,
    "cdc_metrics_hourly": CDC_METRICS_HOURLY,
    "order_trace": ORDER_TRACE,
    "duplicate_keys": DUPLICATE_KEYS,
    "dedup_impact": DEDUP_IMPACT,
    "late_row_flags": LATE_ROW_FLAGS,
    "dedup_latest_vs_upsert": DEDUP_LATEST_VS_UPSERT,
    "daily_user_sales": DAILY_USER_SALES,
    "product_performance": PRODUCT_PERFORMANCE,
    "hourly_metrics": HOURLY_METRICS,
    "user_dimension": USER_DIMENSION,
    "user_segments_documented": USER_SEGMENTS_DOCUMENTED,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "data_quality_metrics": DATA_QUALITY_METRICS,
    "restate_late_days": RESTATE_LATE_DAYS,
    "recent_throughput": RECENT_THROUGHPUT,
    "layer_counts": LAYER_COUNTS,
    "avg_latency": AVG_LATENCY,
    "latency_stats": LATENCY_STATS,
    "row_latency": ROW_LATENCY,
    "rejection_rate": REJECTION_RATE,
    "quarantine_rate": QUARANTINE_RATE,
    "ingestion_rate": INGESTION_RATE,
    "layer_freshness": LAYER_FRESHNESS,
    "flow_health_report": FLOW_HEALTH_REPORT,
    "quarantine_trend": QUARANTINE_TREND,
    "latest_late_pct": LATEST_LATE_PCT,
    "recent_hours": RECENT_HOURS,
    "last_ingested": LAST_INGESTED,
    "quarantine_files": QUARANTINE_FILES,
    "ingestion_gaps": INGESTION_GAPS,
    "quarantine_anomalies": QUARANTINE_ANOMALIES,
    "bronze_stats": BRONZE_STATS,
    "quarantine_reason_share": QUARANTINE_REASON_SHARE,
    "late_data_share": LATE_DATA_SHARE,
    "tier_distribution": TIER_DISTRIBUTION,
    "top_customers": TOP_CUSTOMERS,
    "status_distribution": STATUS_DISTRIBUTION,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE,
    "top_products_by_orders": TOP_PRODUCTS_BY_ORDERS,
    "hourly_report": HOURLY_REPORT,
    "top_user_days": TOP_USER_DAYS,
    "daily_sales_trend": DAILY_SALES_TREND,
    "operation_counts": OPERATION_COUNTS,
    "ingestion_report": INGESTION_REPORT,
    "quarantine_report": QUARANTINE_REPORT,
    "sales_summary": SALES_SUMMARY,
    "top_users_by_sales": TOP_USERS_BY_SALES,
    "product_summary": PRODUCT_SUMMARY,
    "latest_orders": LATEST_ORDERS,
    "bronze_preview": BRONZE_PREVIEW,
}

DAILY_SALES_PARTITIONED_WRITE = DAILY_USER_SALES

DATED_SNAPSHOT = _with(*_S, USERS) + "SELECT *, DATE '2026-01-01' AS backup_date FROM users"

QUARANTINE_RETENTION = _with(*_Q) + f"""
SELECT * FROM quarantine WHERE quarantine_time >= {NOW} - INTERVAL 90 DAY"""

AUDIT_RETENTION = _with(*_S, AUDIT) + f"""
SELECT * FROM audit WHERE processed_time >= {NOW} - INTERVAL 365 DAY"""

BY_QUERY.update({
    "daily_sales_partitioned_write": DAILY_SALES_PARTITIONED_WRITE,
    "dated_snapshot": DATED_SNAPSHOT,
    "quarantine_retention": QUARANTINE_RETENTION,
    "audit_retention": AUDIT_RETENTION,
})

# Watermark replay: rows of micro-batch k (one per processing hour) kept when their event
# time is not earlier than the running maximum of batch k-2 minus ten minutes.
WATERMARK_KEPT = """wm_batches AS (
  SELECT date_trunc('hour', processed_time) AS batch, max(order_timestamp) AS bmax
  FROM silver WHERE order_timestamp IS NOT NULL AND processed_time IS NOT NULL GROUP BY 1),
wm_running AS (SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  AS run FROM wm_batches),
wm_drop AS (SELECT batch, lag(run, 2) OVER (ORDER BY batch) - INTERVAL 10 MINUTE AS drop_before FROM wm_running),
wm_kept AS (SELECT s.* FROM silver s JOIN wm_drop m ON date_trunc('hour', s.processed_time) = m.batch
  WHERE s.order_timestamp IS NOT NULL AND (m.drop_before IS NULL OR time_bucket(INTERVAL 5 MINUTE, s.order_timestamp) + INTERVAL 5 MINUTE > m.drop_before)),
wm_windows AS (SELECT time_bucket(INTERVAL 5 MINUTE, order_timestamp) AS window_start FROM wm_kept GROUP BY 1
  HAVING time_bucket(INTERVAL 5 MINUTE, order_timestamp) + INTERVAL 5 MINUTE
         <= (SELECT max(bmax) FROM wm_batches) - INTERVAL 10 MINUTE)"""

ORDER_TABLES_UPDATE = _with(*_S, QUARANTINE, DEDUPED, AUDIT, DAILY_SALES, PRODUCTS, HOURLY, USERS, QSUMMARY,
                            QUALITY, WATERMARK_KEPT) + """
SELECT 'bronze_orders' AS table_name, count(*) AS row_count FROM order_rows
UNION ALL SELECT 'quarantine_orders', count(*) FROM quarantine
UNION ALL SELECT 'silver_orders', count(*) FROM silver
UNION ALL SELECT 'cdc_audit_log', count(*) FROM audit
UNION ALL SELECT 'silver_orders_deduped', count(*) FROM deduped
UNION ALL SELECT 'gold_daily_user_sales', count(*) FROM daily
UNION ALL SELECT 'gold_product_performance', count(*) FROM products
UNION ALL SELECT 'gold_hourly_metrics', count(*) FROM hourly
UNION ALL SELECT 'gold_user_dimension', count(*) FROM users
UNION ALL SELECT 'gold_realtime_metrics', count(*) FROM wm_windows
UNION ALL SELECT 'quarantine_summary', count(*) FROM qsummary
UNION ALL SELECT 'data_quality_metrics', count(*) FROM quality
UNION ALL SELECT 'cdc_metrics_summary', count(*) FROM (SELECT DISTINCT processing_date, operation_type FROM audit)"""

BY_QUERY.update({
    "order_tables_update": ORDER_TABLES_UPDATE,
    "bronze_to_silver_stream": SILVER_ORDERS,
    "silver_to_gold_stream": DAILY_USER_SALES,
})

# Orders after the log of changes: the latest change of each counts, the first of equal times.
CORRECTED = """corrected AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, arrival) AS rn FROM (
      SELECT order_id, user_id, product_id, amount, status, order_timestamp, order_timestamp AS changed_at,
             -1 AS arrival, 'INSERT' AS operation_type FROM upserted
      UNION ALL
      SELECT order_id, user_id, product_id, amount, status, order_timestamp, changed_at, change_id, operation_type
      FROM order_changes
      WHERE order_id IS NOT NULL AND (operation_type = 'DELETE' OR (user_id IS NOT NULL AND amount > 0))))
  WHERE rn = 1 AND operation_type <> 'DELETE')"""

ORDER_UPSERT_WITH_DELETES = _with(*_S, UPSERTED, CORRECTED) + (
    "SELECT order_id, user_id, product_id, amount, status, order_timestamp, changed_at FROM corrected")
BY_QUERY["order_upsert_with_deletes"] = ORDER_UPSERT_WITH_DELETES

ORDER_CHANGES_TO_GOLD = _with(*_S, UPSERTED, CORRECTED) + f"""
SELECT CAST(order_timestamp AS DATE) AS order_date, user_id, count(*) AS total_orders,
       {_money('amount')} AS total_sales, {_money('amount')} / count(*) AS avg_order_value,
       min(amount) AS min_order_value, max(amount) AS max_order_value,
       count(DISTINCT product_id) AS unique_products,
       coalesce(list(status ORDER BY status) FILTER (WHERE status IS NOT NULL), []) AS order_statuses
FROM corrected GROUP BY ALL"""
BY_QUERY["order_changes_to_gold"] = ORDER_CHANGES_TO_GOLD

CORRECTED_PRODUCTS = _with(*_S, UPSERTED, CORRECTED) + f"""
SELECT product_id, count(*) AS total_orders, {_money('amount')} AS total_revenue,
       {_money('amount')} / count(*) AS avg_price, count(DISTINCT user_id) AS unique_customers
FROM corrected GROUP BY product_id"""

SLA_ALERTS = _with(*_S, DEDUPED, HOURLY) + f"""
, t AS (SELECT count(*) AS b,
   count(*) FILTER (WHERE user_id IS NOT NULL AND amount > 0 AND order_id IS NOT NULL) AS s,
   count(*) FILTER (WHERE user_id IS NULL OR amount <= 0 OR order_id IS NULL) AS q,
   count(*) FILTER (WHERE ingestion_time >= {NOW} - INTERVAL 5 MINUTE) AS r FROM order_rows),
p AS (SELECT {_pct('q', 'b')} AS q_pct, s - b AS over, r FROM t),
l AS (SELECT avg(date_sub('second', ingestion_time, processed_time)) AS lat FROM silver
      WHERE processed_time >= {NOW} - INTERVAL 1 HOUR),
h AS (SELECT (SELECT late_data_pct FROM hourly ORDER BY metric_date DESC, metric_hour DESC LIMIT 1) AS late)
SELECT 'low_throughput' AS rule, CAST(r AS DOUBLE) AS value,
       CASE WHEN r < 10 THEN 'ALERT' ELSE 'OK' END AS grade FROM p
UNION ALL SELECT 'quarantine_share', q_pct, CASE WHEN q_pct > 10 THEN 'ALERT' ELSE 'OK' END FROM p
UNION ALL SELECT 'silver_over_bronze', CAST(over AS DOUBLE), CASE WHEN over > 0 THEN 'ALERT' ELSE 'OK' END FROM p
UNION ALL SELECT 'latency', lat, CASE WHEN lat IS NULL THEN 'NO_DATA' WHEN lat < 10 THEN 'REALTIME'
       WHEN lat < 60 THEN 'NEAR_REALTIME' WHEN lat < 300 THEN 'BATCH' ELSE 'BREACH' END FROM l
UNION ALL SELECT 'late_data', late, CASE WHEN late IS NULL THEN 'NO_DATA' WHEN late < 5 THEN 'GREEN'
       WHEN late <= 10 THEN 'YELLOW' ELSE 'RED' END FROM h"""
BY_QUERY["sla_alerts"] = SLA_ALERTS

# Every figure is counted anew for each day.
DASHBOARD_HISTORY = _with(*_S, QUARANTINE) + f"""
, days AS (SELECT CAST(d AS DATE) AS snapshot_date, CAST(d + INTERVAL 1 DAY AS TIMESTAMPTZ) AS t
           FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d)),
b AS (SELECT t, count(ingestion_time) AS n FROM days LEFT JOIN order_rows ON ingestion_time < t GROUP BY t),
s AS (SELECT t, count(processed_time) AS n,
        avg(date_sub('second', ingestion_time, processed_time)) FILTER (processed_time >= t - INTERVAL 1 HOUR) AS latency
      FROM days LEFT JOIN silver ON processed_time < t GROUP BY t),
q AS (SELECT t, count(quarantine_time) AS n FROM days LEFT JOIN quarantine ON quarantine_time < t GROUP BY t),
u AS (SELECT t, user_id, {_money('amount')} AS spent FROM days JOIN silver ON processed_time < t GROUP BY t, user_id),
c AS (SELECT t, count(*) FILTER (spent >= 1000) AS platinum, count(*) FILTER (spent >= 500 AND spent < 1000) AS gold,
        count(*) FILTER (spent >= 250 AND spent < 500) AS silver, count(*) FILTER (spent < 250) AS bronze FROM u GROUP BY t)
SELECT snapshot_date, b.n AS bronze_count, s.n AS silver_count, q.n AS quarantine_count,
       {_pct('q.n', 'b.n')} AS quarantine_pct, latency AS avg_latency_seconds,
       coalesce(platinum, 0) AS platinum_customers, coalesce(gold, 0) AS gold_customers,
       coalesce(c.silver, 0) AS silver_customers, coalesce(c.bronze, 0) AS bronze_customers
FROM days JOIN b USING (t) JOIN s USING (t) JOIN q USING (t) LEFT JOIN c USING (t)"""
BY_QUERY["dashboard_history"] = DASHBOARD_HISTORY

BY_QUERY["quarantine_replay_stream"] = f"""
SELECT * FROM ({SILVER_ORDERS}) UNION ALL SELECT * FROM ({BY_QUERY["quarantine_replay"]})"""
