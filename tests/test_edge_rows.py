"""Hand-made rows at each boundary of the rules, flags, bands and clocks.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderflow.functions.parse import parse_event_time
from orderflow.functions.numeric import pct_half_up
from orderflow.operators import changes, gold, monitoring, quality
from orderflow.sources.tables import BRONZE_SCHEMA

T0 = dt.datetime(2025, 12, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
NOW = "2026-01-01 00:00:00"


def bronze(spark, rows):
    """Rows of (order_id, user_id, amount, order_timestamp) with fixed lineage."""
    full = [(o, u, "product_00001", a, "pending", ts, None, None, T0, "/f.json", T0, "INSERT")
            for o, u, a, ts in rows]
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def test_validation_boundaries(spark):
    df = bronze(spark, [
        ("o1", "u", 0.01, "2025-12-01 10:00:00"),
        ("o2", "u", 0.0, None), ("o3", "u", -5.0, None),
        ("o4", None, -5.0, None), ("o5", "u", None, None),
        (None, "u", -5.0, None), (None, "u", None, None),
    ])
    silver = {r["order_id"] for r in quality.silver_orders(df).collect()}
    assert silver == {"o1"}
    reasons = {(r["order_id"], r["quarantine_reason"]) for r in quality.quarantine_orders(df).collect()}
    assert reasons == {("o2", "INVALID_AMOUNT"), ("o3", "INVALID_AMOUNT"), ("o4", "NULL_USER_ID"),
                       (None, "INVALID_AMOUNT"), (None, "NULL_ORDER_ID")}
    catch_all = {(r["order_id"], r["quarantine_reason"]) for r in quality.quarantine_orders(df, catch_all=True).collect()}
    assert ("o5", "UNKNOWN") in catch_all
    counts = {r["rule_name"]: r["violations"] for r in quality.rule_violation_counts(df).collect()}
    assert counts == {"valid_user_id": 1, "valid_amount": 6, "valid_order_id": 2}


def test_event_time_parsing(spark):
    texts = ["2025-07-02 23:14:26", "2025-07-02T23:14:26.257671", "2025-02-30 10:00:00", "N/A", "",
             "1735689600", "12/24/2025 09:15", "2025-07-02 24:00:00", None]
    df = bronze(spark, [(f"o{i}", "u", 1.0, t) for i, t in enumerate(texts)])
    got = {r["order_id"]: r["order_timestamp"] for r in quality.silver_orders(df).collect()}
    assert got["o0"] == dt.datetime(2025, 7, 2, 23, 14, 26)
    assert got["o1"] == dt.datetime(2025, 7, 2, 23, 14, 26, 257671)
    assert all(got[f"o{i}"] is None for i in range(2, 9))


def test_strict_mode_names_the_rule(spark):
    clean = bronze(spark, [("o1", "u", 1.0, None)])
    assert quality.expect_or_fail(clean).count() == 1
    dirty = bronze(spark, [("o1", "u", 1.0, None), ("o2", "u", -1.0, None)])
    for read in (dirty, dirty.coalesce(1)):
        with pytest.raises(Exception, match="expectation violated: valid_amount"):
            quality.expect_or_fail(read).limit(1).collect()


def test_lateness_boundaries(spark):
    base = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    rows = [(base, base + dt.timedelta(seconds=s)) for s in (600, 601, 3600, 3601)]
    df = spark.createDataFrame(rows, "file_modified_time timestamp, ingestion_time timestamp")
    flags = df.select(
        changes.flag_file_lag(F.col("ingestion_time"), F.col("file_modified_time"), 600).alias("m10"),
        changes.flag_file_lag(F.col("ingestion_time"), F.col("file_modified_time"), 3600).alias("h1"),
    ).collect()
    assert [(r["m10"], r["h1"]) for r in flags] == [(False, False), (True, False), (True, False), (True, True)]
    ev = spark.createDataFrame([(base, base + dt.timedelta(hours=24, minutes=59)),
                                (base, base + dt.timedelta(hours=25)), (None, base)],
                               "e timestamp, p timestamp")
    got = [r[0] for r in ev.select(changes.flag_event_lag(F.col("e"), F.col("p"))).collect()]
    assert got == [False, True, False]


def test_tiers_and_status(spark):
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    spans = [dt.timedelta(days=30), dt.timedelta(days=30, seconds=1), dt.timedelta(days=90),
             dt.timedelta(days=90, seconds=1)]
    values = [249.99, 250.0, 500.0, 1000.0]
    rows = [(f"o{i}", f"u{i}", "p", v, "pending", now - s, None, T0, "/f", T0, "INSERT", T0)
            for i, (v, s) in enumerate(zip(values, spans))]
    silver = spark.createDataFrame(rows, "order_id string, user_id string, product_id string, amount double, "
                                   "status string, order_timestamp timestamp, created_at string, "
                                   "ingestion_time timestamp, source_file string, file_modified_time timestamp, "
                                   "operation_type string, processed_time timestamp")
    got = {r["user_id"]: (r["customer_tier"], r["customer_status"])
           for r in gold.user_dimension(silver, NOW).collect()}
    assert got == {"u0": ("BRONZE", "Active"), "u1": ("SILVER", "At Risk"), "u2": ("GOLD", "At Risk"),
                   "u3": ("PLATINUM", "Inactive")}
    doc_values = [1000.0, 5000.0, 10000.0, 10000.01]
    silver2 = silver.drop("amount").join(
        spark.createDataFrame([(f"u{i}", v) for i, v in enumerate(doc_values)], "user_id string, amount double"),
        "user_id")
    tiers = {r["user_id"]: r["customer_tier"] for r in gold.user_segments_documented(silver2, NOW).collect()}
    assert tiers == {"u0": "BRONZE", "u1": "SILVER", "u2": "GOLD", "u3": "VIP"}


def test_change_capture_on_out_of_order_sequences(spark):
    # One order arriving with event times 10, 12, 12, 11 (minutes), in that arrival order.
    rows = []
    for i, (minute, status) in enumerate([(10, "a"), (12, "b"), (12, "c"), (11, "d")]):
        ts = dt.datetime(2025, 12, 1, 0, minute, tzinfo=dt.timezone.utc)
        clock = dt.datetime(2025, 12, 1, 1, i, tzinfo=dt.timezone.utc)
        rows.append(("o", "u", "p", 1.0, status, ts, None, clock, f"/f{i}", clock, "INSERT", clock))
    silver = spark.createDataFrame(rows, "order_id string, user_id string, product_id string, amount double, "
                                   "status string, order_timestamp timestamp, created_at string, "
                                   "ingestion_time timestamp, source_file string, file_modified_time timestamp, "
                                   "operation_type string, processed_time timestamp")
    assert changes.dedup_latest(silver).collect()[0]["status"] == "d"
    assert changes.upsert_latest(silver).collect()[0]["status"] == "b"
    hist = sorted((r["status"], r["__START_AT"].minute, r["__END_AT"] and r["__END_AT"].minute, r["__IS_CURRENT"])
                  for r in changes.history_drop_stale(silver).collect())
    assert hist == [("a", 10, 12, False), ("b", 12, None, True)]
    back = sorted((r["status"], r["__START_AT"].minute, r["__IS_CURRENT"])
                  for r in changes.history_backfilled(silver).collect())
    assert back == [("a", 10, False), ("b", 12, True), ("d", 11, False)]
    # Dedup is idempotent on its own output.
    once = changes.dedup_latest(silver).drop("is_late_data")
    assert changes.dedup_latest(once).drop("is_late_data").collect() == once.collect()


def test_freshness_boundaries_and_empty_tables(spark):
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    for lag, fresh in [(dt.timedelta(minutes=30, seconds=59), True), (dt.timedelta(minutes=31), False)]:
        df = spark.createDataFrame([(now - lag,)], "t timestamp")
        r = monitoring.check_freshness(df, "t", "t", NOW).collect()[0]
        assert r["is_fresh"] is fresh
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    r = monitoring.check_freshness(empty, "t", "ingestion_time", NOW).collect()[0]
    assert (r["lag_minutes"], r["is_fresh"], r["row_count"]) == (None, False, 0)
    assert monitoring.rejection_rate(empty).collect()[0]["rejection_pct"] is None


def test_half_up_percentages(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 200), (0, 5), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(pct_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [12.5, 33.33, 66.67, 0.5, 0.0, None]


def test_daily_status_list_keeps_repeats_sorted(spark):
    rows = [("o1", "u", "p1", 2.0, "pending"), ("o2", "u", "p1", 3.0, "Completed"),
            ("o3", "u", "p2", 5.0, "pending"), ("o4", "u", "p2", 1.0, None)]
    ts = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    silver = spark.createDataFrame([r + (ts, ts) for r in rows],
                                   "order_id string, user_id string, product_id string, amount double, "
                                   "status string, order_timestamp timestamp, processed_time timestamp")
    r = gold.daily_user_sales(silver).collect()[0]
    assert r["order_statuses"] == ["Completed", "pending", "pending"]
    assert (r["total_orders"], r["total_sales"], r["unique_products"]) == (4, 11.0, 2)


def test_upsert_with_deletes(spark):
    # Made-up change events for two orders: o1 is deleted, o2 deleted then re-inserted later.
    def row(o, minute, op, arrive):
        ts = dt.datetime(2025, 12, 1, 0, minute, tzinfo=dt.timezone.utc)
        clock = dt.datetime(2025, 12, 1, 1, arrive, tzinfo=dt.timezone.utc)
        return (o, "u", "p", 1.0, "s", ts, None, clock, f"/f{arrive}", clock, op, clock)

    rows = [row("o1", 1, "INSERT", 0), row("o1", 2, "DELETE", 1), row("o2", 1, "INSERT", 2),
            row("o2", 2, "DELETE", 3), row("o2", 3, "INSERT", 4), row("o3", 5, "INSERT", 5),
            row("o3", 4, "DELETE", 6)]
    df = spark.createDataFrame(rows, "order_id string, user_id string, product_id string, amount double, "
                               "status string, order_timestamp timestamp, created_at string, "
                               "ingestion_time timestamp, source_file string, file_modified_time timestamp, "
                               "operation_type string, processed_time timestamp")
    cur = changes.upsert_with_deletes(df, F.col("operation_type") == "DELETE").collect()
    assert sorted((r["order_id"], r["order_timestamp"].minute) for r in cur) == [("o2", 3), ("o3", 5)]


def test_a_line_break_after_a_time_makes_it_no_time(spark):
    rows = spark.createDataFrame([("2025-07-01 10:00:00\n",), ("2025-07-01 10:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time("t")).collect()] == [True, False]
