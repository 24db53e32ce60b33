"""Rows that come back from quarantine, and whole sets of tables that are rebuilt."""

from __future__ import annotations

import os

import pytest

from orderflow.plans import batch_sql, streams, update
from orderflow.sources import tables
from orderflow.streaming import append, validate
from tests.compare import assert_same_bag


def test_replayed_rows_reach_silver_and_its_readers_once(spark, data_dir, sf_small, tmp_path):
    out, seen = str(tmp_path / "tables"), str(tmp_path / "seen")
    silver = f"{out}/silver_orders"

    def follow():
        append.run(append.to_table(validate.follow_silver(spark, silver), seen), str(tmp_path / "seen-checkpoint"))
        return append.read(spark, seen, validate.SILVER_SCHEMA)

    streams.bronze_to_silver_stream(spark, sf_small, out=out)
    assert_same_bag(follow(), sf_small, batch_sql.SILVER_ORDERS)
    for _ in range(2):
        live = streams.quarantine_replay_stream(spark, sf_small, out=out)
        assert_same_bag(live, sf_small, batch_sql.BY_QUERY["quarantine_replay_stream"])
        assert_same_bag(follow(), sf_small, batch_sql.BY_QUERY["quarantine_replay_stream"])
    assert_same_bag(validate.read_quarantine(spark, f"{out}/quarantine_orders"), sf_small, batch_sql.QUARANTINE_ORDERS)


def test_readers_switch_only_to_a_complete_set(spark, sf_small, tmp_path):
    root, landing = str(tmp_path), tables.landing_files(spark, sf_small)

    def fill(bronze, checkpoint):
        update.stream_into_bronze(spark, sf_small, os.path.dirname(bronze))

    def stop(bronze, checkpoint):
        fill(bronze, checkpoint)
        raise RuntimeError("stopped half-way")

    with pytest.raises(FileNotFoundError):
        update.current_tables(spark, root)
    first = update.rebuild(spark, root, fill, landing)
    with pytest.raises(RuntimeError):
        update.rebuild(spark, root, stop, landing)
    assert update.current_tables(spark, root) == first
    assert_same_bag(update.table_counts(spark, first), sf_small, batch_sql.ORDER_TABLES_UPDATE)
    assert update.rebuild(spark, root, fill, landing) == update.current_tables(spark, root) != first
