"""The order flow's layers, derived lazily from raw orders or read from the tables of an update."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderflow.functions.clock import DEFAULT_NOW
from orderflow.operators import changes, gold, quality
from orderflow.plans import update
from orderflow.sinks.tables import exists
from orderflow.sources import tables


class OrderFlow:
    """Bronze, silver, quarantine and the derived tables over one folder of stored tables.

    Nothing runs until a DataFrame is used; each property is a plan that
    Catalyst optimizes together with whatever the caller does with it.
    """

    def __init__(self, spark: SparkSession, base: str, now=DEFAULT_NOW, bronze: DataFrame | None = None):
        self.spark = spark
        self.base = base
        self.now = now
        self._bronze = bronze

    @cached_property
    def bronze(self) -> DataFrame:
        return self._bronze if self._bronze is not None else tables.order_rows(self.spark, self.base)

    @cached_property
    def landing(self) -> DataFrame:
        return tables.landing_files(self.spark, self.base)

    @cached_property
    def silver(self) -> DataFrame:
        return quality.silver_orders(self.bronze, self.landing)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quality.quarantine_orders(self.bronze, self.landing)

    @cached_property
    def deduped(self) -> DataFrame:
        return changes.dedup_latest(self.silver)

    @cached_property
    def upserted(self) -> DataFrame:
        return changes.upsert_latest(self.silver)

    @cached_property
    def audit(self) -> DataFrame:
        return changes.cdc_audit_log(self.silver)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return gold.daily_user_sales(self.silver)

    @cached_property
    def products(self) -> DataFrame:
        return gold.product_performance(self.silver)

    @cached_property
    def hourly(self) -> DataFrame:
        return gold.hourly_metrics(self.deduped)

    @cached_property
    def users(self) -> DataFrame:
        return gold.user_dimension(self.silver, self.now)

    @cached_property
    def quarantine_summary(self) -> DataFrame:
        return gold.quarantine_summary(self.quarantine)

    @cached_property
    def quality_metrics(self) -> DataFrame:
        return gold.data_quality_metrics(self.bronze)

    @cached_property
    def cdc_summary(self) -> DataFrame:
        return gold.cdc_metrics_summary(self.audit)


class StoredOrderFlow(OrderFlow):
    """The same layers, read from the folder that an update of the order tables wrote.

    No raw order is validated again.  What depends on ``now``, such as a customer's
    status, is derived from the stored accepted orders.
    """

    def _table(self, name: str) -> DataFrame:
        return update.read_table(self.spark, self.base, name)

    @cached_property
    def bronze(self) -> DataFrame:
        return self._table("bronze_orders")

    @cached_property
    def silver(self) -> DataFrame:
        return self._table("silver_orders")

    @cached_property
    def quarantine(self) -> DataFrame:
        return self._table("quarantine_orders")

    @cached_property
    def audit(self) -> DataFrame:
        return self._table("cdc_audit_log")

    @cached_property
    def deduped(self) -> DataFrame:
        return self._table("silver_orders_deduped")

    @cached_property
    def daily_sales(self) -> DataFrame:
        return self._table("gold_daily_user_sales")

    @cached_property
    def products(self) -> DataFrame:
        return self._table("gold_product_performance")

    @cached_property
    def hourly(self) -> DataFrame:
        return self._table("gold_hourly_metrics")


def open_flow(spark: SparkSession, base: str, now=DEFAULT_NOW) -> OrderFlow:
    """The layers of a folder that holds either the tables of an update or raw orders."""
    stored = exists(spark, os.path.join(base, "bronze_orders"))
    return (StoredOrderFlow if stored else OrderFlow)(spark, base, now)
