"""Orders and gold tables under a log of inserts, updates and deletes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from orderflow.operators import gold
from orderflow.plans import batch_sql, streams
from orderflow.streaming import append, corrections
from tests.compare import assert_same_bag


def split_log(spark, base: str, folder: str, files: int) -> str:
    """The tables of ``base`` with the log of changes in several files, so that a stream takes several runs."""
    os.makedirs(folder)
    for name in ("order_rows", "landing_files"):
        os.symlink(os.path.join(base, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    log = spark.read.parquet(os.path.join(base, "order_changes.parquet"))
    log.repartition(files, F.col("change_id") % files).write.parquet(os.path.join(folder, "order_changes.parquet"))
    return folder


def test_tables_equal_sql_however_the_log_is_cut(spark, sf_small, tmp_path):
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    split = split_log(spark, sf_small, str(tmp_path / "tables"), 3)
    for base, out, files in ((sf_small, whole, None), (split, parts, 1)):
        for _ in range(2):  # the second run finds nothing new
            daily = streams.order_changes_to_gold(spark, base, out, files)
        assert_same_bag(daily, sf_small, batch_sql.ORDER_CHANGES_TO_GOLD)
        assert_same_bag(corrections.read_orders(spark, out), sf_small, batch_sql.ORDER_UPSERT_WITH_DELETES)
        assert_same_bag(corrections.read_products(spark, out), sf_small, batch_sql.CORRECTED_PRODUCTS)
    assert len(os.listdir(os.path.join(parts, corrections.ORDERS))) > 2


def at(hour: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, 7, day, hour)


def test_changes_leave_their_old_groups(spark, tmp_path, monkeypatch):
    """Made-up changes, one micro-batch each, with all tables rewritten at every second one."""
    monkeypatch.setattr(corrections, "REWRITE_EVERY", 2)
    order = ("o1", "u1", "p1", 10.0, "pending", at(1))
    steps = [
        ((1, "INSERT", at(1), *order), {("u1", 1): 10.0}),
        ((2, "UPDATE", at(3), "o1", "u2", "p1", 12.0, "completed", at(1, 2)), {("u2", 2): 12.0}),
        ((3, "UPDATE", at(2), "o1", "u3", "p1", 99.0, "pending", at(1)), {("u2", 2): 12.0}),  # late, so without effect
        ((4, "UPDATE", at(4), "o1", None, "p1", 5.0, "pending", at(1)), {("u2", 2): 12.0}),  # breaks a rule
        ((5, "DELETE", at(5), "o1", None, None, None, None, None), {}),
        ((6, "UPDATE", at(4), *order), {}),  # older than the delete
        ((7, "INSERT", at(6), *order[:3], 7.5, *order[4:]), {("u1", 1): 7.5}),
        ((8, "INSERT", at(6), *order), {("u1", 1): 7.5}),  # of equal times, the first counts
        ((9, "DELETE", at(9), None, None, None, None, None, None), {("u1", 1): 7.5}),
    ]
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    none = spark.createDataFrame([], corrections.VERSION_SCHEMA)
    for row, expected in steps:
        spark.createDataFrame([row], corrections.CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        changes = append.follow(spark, log, corrections.CHANGES_SCHEMA)
        corrections.run_corrections(spark, none, changes, out, str(tmp_path / "checkpoint"))
        rows = corrections.read_daily(spark, out).collect()
        assert {(x.user_id, x.order_date.day): x.total_sales for x in rows} == expected, row
        assert sum(x.total_orders for x in corrections.read_products(spark, out).collect()) == len(expected)
    # The last micro-batch runs again, as after a stop before its checkpoint was written.
    for name in ("8", ".8.crc"):
        os.remove(tmp_path / "checkpoint" / "commits" / name)
    corrections.run_corrections(spark, none, append.follow(spark, log, corrections.CHANGES_SCHEMA), out, str(tmp_path / "checkpoint"))
    assert [x.total_sales for x in corrections.read_daily(spark, out).collect()] == [7.5]


def test_gold_groups_shuffle_only_what_they_sum_up(spark):
    """Made-up versions: two orders with equal values, of which one is replaced, leave one."""
    row = ("u1", "p1", 10.0, "pending", at(1), at(1), at(1), -1, False)
    every = spark.createDataFrame([("o1", *row, 1), ("o2", *row, 1), ("o2", *row, -1)], corrections.VERSION_SCHEMA)
    keys, summed = {"product_id": F.col("product_id")}, corrections.SUMMED[corrections.PRODUCTS]
    found = corrections._regrouped(every, every, keys, gold.product_performance, summed)
    assert [(x.product_id, x.total_orders, x.total_revenue) for x in found.collect()] == [("p1", 1, 10.0)]
    shuffled = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert shuffled and not any("order_id" in line for line in shuffled)
