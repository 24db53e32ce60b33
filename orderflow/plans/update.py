"""One full update of the thirteen order tables, in dependency order.

bronze_orders --stream--> silver_orders, quarantine_orders (one validation stream)
silver_orders --stream--> cdc_audit_log
then, as batch refreshes: silver_orders_deduped, gold_daily_user_sales,
gold_product_performance, gold_hourly_metrics, gold_user_dimension,
gold_realtime_metrics, quarantine_summary, data_quality_metrics,
cdc_metrics_summary.

Streams resume from their checkpoints, so a rerun with no new input adds no
row, and the refreshed tables are rebuilt from the same rows, unchanged.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.functions.clock import DEFAULT_NOW
from orderflow.operators import changes, gold, windows
from orderflow.session import new_work_dir, use_utc
from orderflow.sinks.tables import materialize, publish_version, read_current
from orderflow.sources import tables
from orderflow.sources.tables import BRONZE_COLUMNS, BRONZE_SCHEMA
from orderflow.streaming import append, validate

STREAMED = ["bronze_orders", "quarantine_orders", "silver_orders", "cdc_audit_log"]
REFRESHED = [
    "silver_orders_deduped", "gold_daily_user_sales", "gold_product_performance", "gold_hourly_metrics",
    "gold_user_dimension", "gold_realtime_metrics", "quarantine_summary", "data_quality_metrics",
    "cdc_metrics_summary",
]
TABLES = STREAMED + REFRESHED

AUDIT_SCHEMA = (
    "order_id string, user_id string, product_id string, amount double, status string, "
    "operation_type string, ingestion_time timestamp, processed_time timestamp, source_file string, "
    "processing_date date, processing_hour int"
)


def stream_into_bronze(spark: SparkSession, base: str, out: str) -> None:
    """Append the stored raw orders to the bronze table as a stream."""
    rows = tables.table_stream(spark, base, "order_rows", BRONZE_SCHEMA).select(*BRONZE_COLUMNS)
    append.run(append.to_table(rows, os.path.join(out, "bronze_orders")), os.path.join(out, "_checkpoints", "bronze"))


def _stream_audit(spark: SparkSession, out: str) -> None:
    silver = validate.follow_silver(spark, os.path.join(out, "silver_orders"))
    audit = append.to_table(changes.cdc_audit_log(silver), os.path.join(out, "cdc_audit_log"))
    append.run(audit, os.path.join(out, "_checkpoints", "audit"))


def read_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table written by this job."""
    path = os.path.join(out, name)
    if name == "silver_orders":
        return validate.read_silver(spark, path)
    schemas = {
        "bronze_orders": BRONZE_SCHEMA,
        "quarantine_orders": validate.QUARANTINE_SCHEMA, "cdc_audit_log": AUDIT_SCHEMA,
    }
    if name in schemas:
        return append.read(spark, path, schemas[name])
    return spark.read.parquet(path)


def update_from_bronze(spark: SparkSession, out: str, landing: DataFrame | None, now=DEFAULT_NOW) -> DataFrame:
    """Everything downstream of the bronze table under ``out``; returns (table_name, row_count)."""
    use_utc(spark)
    bronze_stream = append.follow(spark, os.path.join(out, "bronze_orders"), BRONZE_SCHEMA)
    paths = {n: os.path.join(out, n) for n in TABLES}
    validate.run_validation(bronze_stream, landing, paths["silver_orders"], paths["quarantine_orders"],
                            os.path.join(out, "_rule_counts"), os.path.join(out, "_checkpoints", "validate"))
    _stream_audit(spark, out)

    bronze = read_table(spark, out, "bronze_orders")
    silver = read_table(spark, out, "silver_orders")
    quarantine = read_table(spark, out, "quarantine_orders")
    audit = read_table(spark, out, "cdc_audit_log")

    materialize(changes.dedup_latest(silver), paths["silver_orders_deduped"])
    deduped = spark.read.parquet(paths["silver_orders_deduped"])
    refreshed = {
        "gold_daily_user_sales": gold.daily_user_sales(silver),
        "gold_product_performance": gold.product_performance(silver),
        "gold_hourly_metrics": gold.hourly_metrics(deduped),
        "gold_user_dimension": gold.user_dimension(silver, now),
        "gold_realtime_metrics": windows.watermarked_windows(silver, F.date_trunc("hour", "processed_time")),
        "quarantine_summary": gold.quarantine_summary(quarantine),
        "data_quality_metrics": gold.data_quality_metrics(bronze),
        "cdc_metrics_summary": gold.cdc_metrics_summary(audit),
    }
    for name, df in refreshed.items():
        materialize(df, paths[name])
    return table_counts(spark, out)


def table_counts(spark: SparkSession, out: str) -> DataFrame:
    """Row count of each of the thirteen tables under ``out``."""
    parts = [read_table(spark, out, n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in TABLES]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def order_tables_update(spark: SparkSession, base: str, out: str | None = None, now=DEFAULT_NOW) -> DataFrame:
    """Run one full update from the stored raw orders; returns each table's row count."""
    out = out or new_work_dir(spark, "order-tables")
    stream_into_bronze(spark, base, out)
    return update_from_bronze(spark, out, tables.landing_files(spark, base), now)


SET_SCHEMA = "table_name string, row_count bigint, folder string"


def rebuild(spark: SparkSession, root: str, fill_bronze: Callable[[str, str], None], landing: DataFrame | None,
            now=DEFAULT_NOW) -> str:
    """Build all tables anew below ``root``, and switch readers to them once every table is complete.

    ``fill_bronze(table, checkpoint)`` ingests everything into an empty table.  The tables
    get a folder of their own, which this returns; the switch is one published list of them.
    """
    out = os.path.join(root, f"tables-{uuid.uuid4().hex[:12]}")
    fill_bronze(os.path.join(out, "bronze_orders"), os.path.join(out, "_checkpoints", "ingest"))
    counts = update_from_bronze(spark, out, landing, now)
    publish_version(counts.withColumn("folder", F.lit(out)), os.path.join(root, "current"))
    return out


def current_tables(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete set of tables that ``rebuild`` made."""
    published = read_current(spark, os.path.join(root, "current"), StructType.fromDDL(SET_SCHEMA))
    return published.select("folder").first().folder
