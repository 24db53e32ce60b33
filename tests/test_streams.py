"""Streaming jobs end where the batch queries are, and restarts add nothing."""

from __future__ import annotations

from orderflow.plans import batch_sql, streams, update
from orderflow.streaming import validate
from tests.compare import assert_same_bag


def test_order_tables_update_counts(spark, sf_small, tmp_path):
    out = str(tmp_path / "tables")
    first = update.order_tables_update(spark, sf_small, out=out)
    assert_same_bag(first, sf_small, batch_sql.ORDER_TABLES_UPDATE)
    again = update.order_tables_update(spark, sf_small, out=out)
    assert_same_bag(again, sf_small, batch_sql.ORDER_TABLES_UPDATE)


def test_order_tables_hold_query_rows(spark, sf_small, tmp_path):
    out = str(tmp_path / "tables")
    update.order_tables_update(spark, sf_small, out=out)
    for table, query in [("silver_orders", "silver_orders"), ("quarantine_orders", "quarantine_orders"),
                         ("silver_orders_deduped", "orders_deduped"), ("gold_hourly_metrics", "hourly_metrics"),
                         ("gold_user_dimension", "user_dimension"), ("cdc_audit_log", "cdc_audit_log")]:
        assert_same_bag(update.read_table(spark, out, table), sf_small, batch_sql.BY_QUERY[query])


def test_validation_stream_matches_batch_and_restarts(spark, sf_small, tmp_path):
    out = str(tmp_path / "v")
    silver = streams.bronze_to_silver_stream(spark, sf_small, out=out)
    assert_same_bag(silver, sf_small, batch_sql.SILVER_ORDERS)
    assert_same_bag(validate.read_quarantine(spark, f"{out}/quarantine_orders"), sf_small,
                    batch_sql.QUARANTINE_ORDERS)
    totals = validate.rule_count_totals(spark, f"{out}/_rule_counts").select("rule_name", "violations")
    expected = "SELECT rule_name, violations FROM (" + batch_sql.VALIDATION_RULE_COUNTS + ")"
    assert_same_bag(totals, sf_small, expected)
    again = streams.bronze_to_silver_stream(spark, sf_small, out=out)
    assert_same_bag(again, sf_small, batch_sql.SILVER_ORDERS)


def test_gold_stream_matches_batch(spark, sf_small, tmp_path):
    out = str(tmp_path / "g")
    daily = streams.silver_to_gold_stream(spark, sf_small, out=out)
    assert_same_bag(daily, sf_small, batch_sql.DAILY_USER_SALES)
    from orderflow.streaming import gold as gold_stream
    products = gold_stream.read_products(spark, f"{out}/gold_product_performance")
    assert_same_bag(products, sf_small, batch_sql.PRODUCT_PERFORMANCE)


def test_upsert_stream_matches_batch_whatever_the_batches(spark, sf_small, tmp_path):
    one = streams.order_upsert_stream(spark, sf_small, out=str(tmp_path / "u1"))
    assert_same_bag(one, sf_small, batch_sql.ORDER_UPSERT_SCD1)
    many = streams.order_upsert_stream(spark, sf_small, out=str(tmp_path / "u2"), max_files_per_trigger=1)
    assert_same_bag(many, sf_small, batch_sql.ORDER_UPSERT_SCD1)
    again = streams.order_upsert_stream(spark, sf_small, out=str(tmp_path / "u2"), max_files_per_trigger=1)
    assert_same_bag(again, sf_small, batch_sql.ORDER_UPSERT_SCD1)


def test_gold_stream_over_many_batches(spark, sf_small, tmp_path):
    from orderflow.streaming import gold as gold_stream
    out = str(tmp_path / "g2")
    streams.bronze_to_silver_stream(spark, sf_small, out=out)
    gold_stream.run_gold_stream(spark, f"{out}/silver_orders", f"{out}/daily", f"{out}/products",
                                f"{out}/_checkpoints/gold", max_files_per_trigger=1)
    assert_same_bag(gold_stream.read_daily(spark, f"{out}/daily"), sf_small, batch_sql.DAILY_USER_SALES)
    assert_same_bag(gold_stream.read_products(spark, f"{out}/products"), sf_small, batch_sql.PRODUCT_PERFORMANCE)


def test_history_stream_matches_batch(spark, sf_small, tmp_path):
    one = streams.order_history_stream(spark, sf_small, out=str(tmp_path / "h1"))
    assert_same_bag(one, sf_small, batch_sql.ORDER_HISTORY_SCD2)
    many = streams.order_history_stream(spark, sf_small, out=str(tmp_path / "h2"), max_files_per_trigger=1)
    assert_same_bag(many, sf_small, batch_sql.ORDER_HISTORY_SCD2)


def _split_silver(spark, base, folder, files=6):
    """Silver rows written as several files, so a stream with one file per trigger sees several batches."""
    from orderflow.plans.batch import silver_orders
    silver_orders(spark, base).repartition(files, "source_file").write.parquet(folder)


def test_streams_over_several_micro_batches(spark, sf_small, tmp_path):
    import os

    from orderflow.streaming import gold as gold_stream
    from orderflow.streaming import history, upsert
    silver = str(tmp_path / "silver")
    _split_silver(spark, sf_small, silver)
    history.run_history(spark, silver, str(tmp_path / "hist"), str(tmp_path / "ck_h"), max_files_per_trigger=1)
    assert len(os.listdir(tmp_path / "hist")) > 2
    assert_same_bag(history.read_history(spark, str(tmp_path / "hist")), sf_small, batch_sql.ORDER_HISTORY_SCD2)
    stream = spark.readStream.schema(validate.SILVER_SCHEMA).option("maxFilesPerTrigger", "1").parquet(silver)
    upsert.run_upsert(stream, str(tmp_path / "cur"), str(tmp_path / "ck_u"))
    assert len(os.listdir(tmp_path / "cur")) > 2
    assert_same_bag(upsert.read_current(spark, str(tmp_path / "cur"), validate.SILVER_SCHEMA), sf_small,
                    batch_sql.ORDER_UPSERT_SCD1)
    gold_stream.run_gold_stream(spark, silver, str(tmp_path / "daily"), str(tmp_path / "prod"),
                                str(tmp_path / "ck_g"), max_files_per_trigger=1)
    assert_same_bag(gold_stream.read_daily(spark, str(tmp_path / "daily")), sf_small, batch_sql.DAILY_USER_SALES)
    assert_same_bag(gold_stream.read_products(spark, str(tmp_path / "prod")), sf_small,
                    batch_sql.PRODUCT_PERFORMANCE)


def _plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_current_orders_of_one_micro_batch_are_read_without_a_shuffle(spark, sf_small, tmp_path):
    current = streams.order_upsert_stream(spark, sf_small, out=str(tmp_path / "u"))
    assert current.count() > 0 and "Exchange" not in _plan(current)


def test_history_of_one_micro_batch_is_read_without_a_shuffle(spark, sf_small, tmp_path):
    history = streams.order_history_stream(spark, sf_small, out=str(tmp_path / "h"))
    assert history.count() > 0 and "Exchange" not in _plan(history)
