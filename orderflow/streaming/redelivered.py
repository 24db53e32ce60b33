"""Files that are delivered again with corrected content.

The tables that streams append to stay as they are.  Beside them, each run publishes
one version of a small table with the rows of all corrected files.  Readers take those
instead of the files' earlier rows; as a version appears at once, nobody sees both
deliveries of a file, or neither.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.operators import gold, quality
from orderflow.session import new_work_dir
from orderflow.sinks import tables as sink
from orderflow.sources.tables import BRONZE_COLUMNS, BRONZE_SCHEMA, LANDING_SCHEMA
from orderflow.streaming import append, validate
from orderflow.streaming.gold import read_daily as read_stored_daily
from orderflow.streaming.ingest import rows_of_files

# The rows of corrected files, and for each file one row that only names it, as it may hold no order.
CORRECTED_SCHEMA = BRONZE_SCHEMA + ", names_file boolean, processed_at timestamp"
DAILY = "gold_daily_user_sales"


def corrected(spark: SparkSession, out: str) -> DataFrame:
    """The corrected files known so far and their rows."""
    root = os.path.join(out, "_corrected_files")
    return sink.read_current(spark, root, StructType.fromDDL(CORRECTED_SCHEMA)) if sink.versions(spark, root) else (
        spark.createDataFrame([], CORRECTED_SCHEMA))


def new_corrections(bronze: DataFrame, known: DataFrame, lines: DataFrame, landing: DataFrame) -> DataFrame:
    """Files with lines that landed under a path already read, later than all read there; the newest of each path.

    Of equally new ones, the greatest ``file_id`` counts.
    """
    delivered = landing.join(lines.select("file_id").distinct(), "file_id", "left_semi")
    read = bronze.select("source_file", "file_modified_time").unionByName(
        known.where("names_file").select("source_file", "file_modified_time"))
    read = read.join(delivered.select(F.col("path").alias("source_file")).distinct(), "source_file", "left_semi")
    latest = read.groupBy(F.col("source_file").alias("path")).agg(F.max("file_modified_time").alias("latest"))
    newest = F.max(F.struct("modified_at", "file_id", "ingested_at", "processed_at")).alias("newest")
    return delivered.join(latest, "path").where("modified_at > latest").groupBy("path").agg(newest).select("path", "newest.*")


def _replaced(rows: DataFrame, known: DataFrame, corrections: DataFrame) -> DataFrame:
    """``rows`` without those of corrected files, and ``corrections`` in their place."""
    files = known.where("names_file").select("source_file")
    return rows.join(files, "source_file", "left_anti").select(*rows.columns).unionByName(corrections)


def _landing(known: DataFrame) -> DataFrame:
    return known.where("names_file").select(
        F.lit(None).cast("long").alias("file_id"), F.col("source_file").alias("path"),
        F.col("file_modified_time").alias("modified_at"), F.col("ingestion_time").alias("ingested_at"), "processed_at")


def _orders(known: DataFrame) -> DataFrame:
    return known.where("not names_file").select(*BRONZE_COLUMNS)


def _silver(spark: SparkSession, out: str, known: DataFrame) -> DataFrame:
    return _replaced(validate.read_silver(spark, os.path.join(out, "silver_orders")), known,
                     quality.silver_orders(_orders(known), _landing(known)))


def read_bronze(spark: SparkSession, out: str) -> DataFrame:
    """The raw orders, each file as last delivered."""
    known = corrected(spark, out)
    return _replaced(append.read(spark, os.path.join(out, "bronze_orders"), BRONZE_SCHEMA), known, _orders(known))


def read_silver(spark: SparkSession, out: str) -> DataFrame:
    """The accepted orders, each file as last delivered."""
    return _silver(spark, out, corrected(spark, out))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined orders, each file as last delivered."""
    known = corrected(spark, out)
    return _replaced(validate.read_quarantine(spark, os.path.join(out, "quarantine_orders")), known,
                     quality.quarantine_orders(_orders(known), _landing(known)))


def read_daily(spark: SparkSession, out: str) -> DataFrame:
    """Daily user sales over ``read_silver``."""
    return read_stored_daily(spark, os.path.join(out, DAILY)).where("total_orders > 0")


def replace_corrected_files(spark: SparkSession, lines: DataFrame, landing: DataFrame, out: str) -> None:
    """Look for corrected files among ``lines`` and let them replace what was read before.

    Daily sales are rewritten only for dates that old or new rows of these files touch, and
    before the files' rows are published: a run that stops in between is simply repeated.
    Running again without further corrections changes nothing.
    """
    known = corrected(spark, out)
    before = _silver(spark, out, known)
    daily = os.path.join(out, DAILY)
    if not sink.exists(spark, os.path.join(daily, "_SUCCESS")):
        sink.materialize(gold.daily_user_sales(before), daily, ["order_date"])

    work = new_work_dir(spark, "corrected-files")
    found, merged = os.path.join(work, "files"), os.path.join(work, "rows")
    bronze = append.read(spark, os.path.join(out, "bronze_orders"), BRONZE_SCHEMA)
    new_corrections(bronze, known, lines, landing).write.parquet(found)
    files = spark.read.schema(LANDING_SCHEMA).parquet(found)
    if files.isEmpty():
        return

    named = files.select(F.col("path").alias("source_file"), F.col("modified_at").alias("file_modified_time"),
                         F.col("ingested_at").alias("ingestion_time"), "processed_at", F.lit(True).alias("names_file"))
    rows = rows_of_files(lines, files.drop("processed_at")).withColumn("names_file", F.lit(False))
    _replaced(known, named, named.unionByName(rows, allowMissingColumns=True).to(StructType.fromDDL(CORRECTED_SCHEMA))).write.parquet(merged)
    now_known = spark.read.schema(CORRECTED_SCHEMA).parquet(merged)

    after = _silver(spark, out, now_known)
    touched = before.unionByName(after).join(named.select("source_file"), "source_file", "left_semi")
    fresh = gold.restate_daily_sales(after, touched)
    emptied = gold.touched_dates(touched).alias("t").join(
        fresh.select("order_date").distinct().alias("f"), F.expr("t.order_date <=> f.order_date"), "left_anti")
    fresh = fresh.unionByName(emptied.withColumn("total_orders", F.lit(0).cast("long")), allowMissingColumns=True)
    sink.overwrite_partitions(fresh, daily, ["order_date"])
    sink.publish_version(now_known, os.path.join(out, "_corrected_files"))
