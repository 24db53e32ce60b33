"""Current orders under a log of inserts, updates and deletes, and gold tables that follow every correction.

An order's row is its change with the greatest time; of equal times, the first to arrive.
Orders read from files come before the log.  That rule doesn't depend on how the log is cut
into micro-batches.  A delete leaves a row that only marks the order as gone, so that an older
change which arrives later doesn't bring the order back.

Each micro-batch writes two kinds of rows: new versions of orders, and the versions
they replace, with the sign -1.  The signs of a version add up to 1 while it is current.  So
the orders of a day and customer can be found without looking at any other group, also for
groups that lost an order, and just the groups named by a micro-batch are computed anew.
Repeating a micro-batch writes the same rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import gold, quality
from orderflow.sinks import keyed
from orderflow.streaming import append
from orderflow.streaming.gold import DAILY_SCHEMA, PRODUCT_SCHEMA

CHANGES_SCHEMA = (
    "change_id long, operation_type string, changed_at timestamp, order_id string, user_id string, "
    "product_id string, amount double, status string, order_timestamp timestamp"
)
#: ``arrival`` is the place in the log, -1 for orders read from files.
VERSION_SCHEMA = (
    "order_id string, user_id string, product_id string, amount double, status string, order_timestamp timestamp, "
    "processed_time timestamp, changed_at timestamp, arrival long, gone boolean, sign int"
)
VERSION = [field.split()[0] for field in VERSION_SCHEMA.split(", ")]
VALUES = VERSION[1:6]
ORDERS, DAILY, PRODUCTS = "orders_current", "gold_daily_user_sales", "gold_product_performance"
#: What each gold table sums up; of the order's time, only the day.
SUMMED = {
    DAILY: ["order_timestamp", "user_id", "product_id", "status", "amount", "processed_time"],
    PRODUCTS: ["product_id", "user_id", "amount", "processed_time"],
}
#: Every so many micro-batches, the tables are written in full.
REWRITE_EVERY = 20


def versions_of_orders(orders: DataFrame) -> DataFrame:
    """Orders read from files as first versions, in force since their event time."""
    return orders.withColumns(
        {"changed_at": F.col("order_timestamp"), "arrival": F.lit(-1).cast("long"), "gone": F.lit(False), "sign": F.lit(1)}
    ).select(*VERSION)


def versions_of_changes(changes: DataFrame) -> DataFrame:
    """Changes as versions.  Those without an order are ignored, and so are orders that break a rule."""
    gone = F.col("operation_type") == "DELETE"
    kept = changes.where(F.col("order_id").isNotNull() & (gone | quality.all_pass(quality.order_rules())))
    values = {name: F.when(~gone, F.col(name)) for name in VALUES}
    return kept.withColumns(
        values | {"processed_time": F.col("changed_at"), "arrival": F.col("change_id"), "gone": gone, "sign": F.lit(1)}
    ).select(*VERSION)


def _latest(versions: DataFrame) -> DataFrame:
    """The version of each order that counts.  Combined before the shuffle, so an order may have any number."""
    rank = F.struct(-F.unix_micros("changed_at"), "arrival")
    best = versions.groupBy("order_id").agg(F.min_by(F.struct(*VERSION), rank).alias("best"))
    return best.select("best.*")


def _effective(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """The versions that take effect, and with the sign -1 those that they replace."""
    earlier = earlier.where("sign = 1")
    known = keyed.newest(earlier.join(arrived.select("order_id"), "order_id", "left_semi"), ["order_id"])
    pairs = arrived.select("order_id", F.struct(*VERSION).alias("new")).join(
        known.select("order_id", F.struct(*VERSION).alias("old")), "order_id", "left"
    )
    later = F.struct("new.changed_at", -F.col("new.arrival")) > F.struct("old.changed_at", -F.col("old.arrival"))
    effective = pairs.where(F.col("old").isNull() | later)
    both = effective.select(F.explode(F.array("new", F.col("old").withField("sign", F.lit(-1)))).alias("version"))
    return both.where("version is not null").select("version.*")


def _apply(spark: SparkSession, versions: DataFrame, out: str, batch: int) -> None:
    """Store the versions that take effect and those that they replace, then the gold groups of both."""
    orders = os.path.join(out, ORDERS)
    arrived = _latest(versions)
    first = not keyed.folders(spark, orders, before=batch)
    earlier = None if first else keyed.changes(spark, orders, VERSION_SCHEMA, before=batch)
    keyed.write(arrived if first else _effective(arrived, earlier), orders, batch)

    changed = spark.read.schema(VERSION_SCHEMA).parquet(os.path.join(orders, f"batch={batch}")).where("not gone")
    every = keyed.changes(spark, orders, VERSION_SCHEMA, before=batch + 1).where("not gone")
    rewrite = batch % REWRITE_EVERY == REWRITE_EVERY - 1
    tables = {
        DAILY: ({"order_date": F.to_date("order_timestamp"), "user_id": F.col("user_id")}, gold.daily_user_sales, DAILY_SCHEMA),
        PRODUCTS: ({"product_id": F.col("product_id")}, gold.product_performance, PRODUCT_SCHEMA),
    }
    for name, (keys, summary, schema) in tables.items():
        table = os.path.join(out, name)
        # In the first batch, every order is new, and so is every group.
        groups = summary(changed) if first else _regrouped(every, changed, keys, summary, SUMMED[name])
        keyed.write(groups, table, batch)
        if rewrite:
            current = keyed.newest(keyed.changes(spark, table, schema, before=batch + 1), list(keys))
            keyed.write(current.where("total_orders > 0"), table, batch, everything=True)
    if rewrite:
        latest = keyed.changes(spark, orders, VERSION_SCHEMA, before=batch + 1).where("sign = 1")
        keyed.write(keyed.newest(latest, ["order_id"]), orders, batch, everything=True)


def _regrouped(
    every: DataFrame, changed: DataFrame, keys: dict[str, Column], summary: Callable[[DataFrame], DataFrame],
    summed: Sequence[str],
) -> DataFrame:
    """The summary of the groups that changed; a group that lost its last order has ``total_orders`` 0.

    A replaced version cancels one with the same values, whichever order that belongs to,
    so only the columns that are summed up are shuffled.
    """
    groups = changed.select(*(key.alias(f"_{name}") for name, key in keys.items())).distinct()
    same = [key.eqNullSafe(F.col(f"_{name}")) for name, key in keys.items()]
    values = every.withColumn("order_timestamp", F.date_trunc("day", "order_timestamp")).select(*summed, "sign")
    held = values.join(groups, same, "left_semi").groupBy(*summed).agg(F.sum("sign").cast("int").alias("held"))
    fresh = summary(held.select(*summed, F.explode(F.array_repeat(F.lit(1), "held"))))
    found = groups.join(fresh, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys], "left")
    own = {name: F.col(f"_{name}") for name in keys} | {"total_orders": F.coalesce("total_orders", F.lit(0))}
    return found.select(*(own.get(name, F.col(name)).alias(name) for name in fresh.columns))


def run_corrections(
    spark: SparkSession, orders: DataFrame, changes: DataFrame, out: str, checkpoint: str, continuous: str | None = None
) -> StreamingQuery:
    """Apply a stream of changes to ``orders`` and keep the tables under ``out`` current.

    ``orders`` are the current orders before the log; they are stored when the tables are new.
    """
    if not keyed.folders(spark, os.path.join(out, PRODUCTS)):
        _apply(spark, versions_of_orders(orders), out, 0)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _apply(spark, versions_of_changes(batch), out, batch_id + 1)

    return append.run(changes.writeStream.foreachBatch(each_batch), checkpoint, continuous)


def read_orders(spark: SparkSession, out: str) -> DataFrame:
    """The current orders."""
    versions = keyed.changes(spark, os.path.join(out, ORDERS), VERSION_SCHEMA).where("sign = 1")
    return keyed.newest(versions, ["order_id"]).where("not gone").select("order_id", *VALUES, "changed_at")


def read_daily(spark: SparkSession, out: str) -> DataFrame:
    rows = keyed.newest(keyed.changes(spark, os.path.join(out, DAILY), DAILY_SCHEMA), ["order_date", "user_id"])
    return rows.where("total_orders > 0").drop(keyed.BATCH, "last_updated")


def read_products(spark: SparkSession, out: str) -> DataFrame:
    rows = keyed.newest(keyed.changes(spark, os.path.join(out, PRODUCTS), PRODUCT_SCHEMA), ["product_id"])
    return rows.where("total_orders > 0").drop(keyed.BATCH, "last_updated")
