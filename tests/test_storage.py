"""Stored-table jobs: written rows read back equal the query, and reruns never double them."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from orderflow.plans import batch, batch_sql, storage
from orderflow.sinks import tables as sink
from orderflow.sources import tables as source
from orderflow.streaming import append
from tests.compare import assert_same_bag


@pytest.mark.parametrize("name", ["daily_sales_partitioned_write", "dated_snapshot", "quarantine_retention",
                                  "audit_retention"])
def test_stored_matches_sql(spark, sf_small, name):
    df = getattr(storage, name)(spark, sf_small)
    assert_same_bag(df, sf_small, batch_sql.BY_QUERY[name])


def test_partitioned_write_twice_is_not_doubled(spark, sf_small, tmp_path):
    out = str(tmp_path / "daily")
    first = storage.daily_sales_partitioned_write(spark, sf_small, out=out).count()
    second = storage.daily_sales_partitioned_write(spark, sf_small, out=out).count()
    assert first == second == batch.daily_user_sales(spark, sf_small).count()


def test_snapshot_replaces_only_its_date(spark, sf_small, tmp_path):
    out = str(tmp_path / "backup")
    storage.dated_snapshot(spark, sf_small, as_of="2025-12-31", out=out)
    storage.dated_snapshot(spark, sf_small, as_of="2026-01-01", out=out)
    storage.dated_snapshot(spark, sf_small, as_of="2026-01-01", out=out)
    users = batch.user_dimension(spark, sf_small).count()
    counts = {r["backup_date"].isoformat(): r["count"]
              for r in spark.read.parquet(out).groupBy("backup_date").count().collect()}
    assert counts == {"2025-12-31": users, "2026-01-01": users}


def test_restate_equals_full_rebuild(spark, sf_small, tmp_path):
    out = str(tmp_path / "daily")
    touched = storage.restate_late_days_stored(spark, sf_small, out=out)
    assert_same_bag(touched, sf_small, batch_sql.RESTATE_LATE_DAYS)
    stored = spark.read.parquet(out).select(*touched.columns)
    assert_same_bag(stored, sf_small, batch_sql.DAILY_USER_SALES)


def test_read_current_sees_newest_version(spark, tmp_path):
    root = str(tmp_path / "t")
    df1 = spark.range(5).withColumn("x", F.lit("a"))
    sink.publish_version(df1, root)
    sink.publish_version(df1.limit(2).withColumn("x", F.lit("b")), root)
    cur = sink.read_current(spark, root, df1.schema).collect()
    assert sorted(r["x"] for r in cur) == ["b", "b"]


def test_a_version_without_rows_is_the_current_one(spark, tmp_path):
    root = f"file://{tmp_path}/versions"
    rows = spark.range(5)
    assert sink.versions(spark, root) == []
    sink.publish_version(rows, root)
    assert sink.read_current(spark, root, rows.schema).count() == 5
    time.sleep(0.01)
    sink.publish_version(rows.where("id > 9"), root)
    assert len(sink.versions(spark, root)) == 2
    assert sink.read_current(spark, root, rows.schema).count() == 0


def test_streams_take_files_of_any_age(spark, tmp_path):
    folder = tmp_path / "rows"
    for i in range(2):
        spark.range(3).coalesce(1).write.mode("append").parquet(str(folder))
    old = sorted(folder.glob("*.parquet"))[0]
    os.utime(old, (time.time() - 40 * 86_400,) * 2)
    stream = spark.readStream.schema("id long").options(**source.EVERY_FILE).parquet(str(folder))
    query = stream.writeStream.format("memory").queryName("any_age").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("any_age").count() == 6


def test_readers_get_interrupted_batches_once(spark, tmp_path):
    source_dir, first, second = (str(tmp_path / name) for name in ("source", "first", "second"))

    def run_all() -> tuple[int, int]:
        for start, end in ((source_dir, first), (first, second)):
            append.run(append.to_table(append.follow(spark, start, "id long"), end), f"{end}-checkpoint")
        return tuple(append.read(spark, table, "id long").count() for table in (first, second))

    spark.range(10).write.parquet(source_dir)
    assert run_all() == (10, 10)
    # Stopped after the files were committed, but before the checkpoint knew: the batch runs again.
    for marker in (f"{first}-checkpoint/commits/0", f"{first}-checkpoint/commits/.0.crc"):
        os.remove(marker)
    assert run_all() == (10, 10)
    # Stopped while files were being written: they are in the folder, but no batch has committed them.
    spark.range(100, 105).write.mode("append").parquet(source_dir)
    spark.range(100, 103).coalesce(1).write.parquet(str(tmp_path / "partial"))
    part = next((tmp_path / "partial").glob("*.parquet"))
    os.rename(part, f"{first}/{part.name}")
    assert run_all() == (15, 15)


def test_a_table_without_rows_can_be_read(spark, tmp_path):
    spark.createDataFrame([], "id long").write.parquet(str(tmp_path / "source"))
    table = str(tmp_path / "table")
    append.run(append.to_table(append.follow(spark, str(tmp_path / "source"), "id long"), table), f"{table}-checkpoint")
    assert append.read(spark, table, "id long").collect() == []


def test_a_large_date_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("id", "uuid() AS text", "if(id < 190000, 1, id % 3) AS day")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "500k")
    try:
        sink.materialize(rows, str(tmp_path / "t"), ["day"])
    finally:
        spark.conf.set(setting, before)
    files = {day: len(list((tmp_path / "t" / f"day={day}").glob("*.parquet"))) for day in range(3)}
    assert files[0] == files[2] == 1 < files[1]
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000
