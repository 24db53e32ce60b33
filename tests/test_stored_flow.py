"""Queries over the tables of an update equal those over the raw orders."""

from __future__ import annotations

import pytest

from orderflow.operators import quality
from orderflow.plans import batch, batch_sql, streams, update
from tests.compare import assert_same_bag


@pytest.fixture(scope="module")
def stored(spark, sf_small, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("stored") / "tables")
    update.order_tables_update(spark, sf_small, out=out)
    return out


@pytest.mark.parametrize("name", ["layer_counts", "sla_alerts", "hourly_report", "recent_hours", "avg_latency",
                                  "flow_health_report", "top_customers", "quarantine_trend", "rejection_rate"])
def test_queries_read_stored_tables(spark, sf_small, stored, monkeypatch, name):
    def derived(*args, **kwargs):
        raise AssertionError("raw orders are validated again")

    monkeypatch.setattr(quality, "silver_orders", derived)
    monkeypatch.setattr(quality, "quarantine_orders", derived)
    assert_same_bag(getattr(batch, name)(spark, stored), sf_small, batch_sql.BY_QUERY[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_history_matches_sql(spark, data_dir, tmp_path, folder):
    base, out = f"{data_dir}/{folder}", str(tmp_path / "tables")
    assert_same_bag(streams.dashboard_history(spark, base, out=out), base, batch_sql.DASHBOARD_HISTORY)
    again = streams.dashboard_history(spark, base, "2025-12-30", "2025-12-31", out=out)
    assert_same_bag(again, base, batch_sql.DASHBOARD_HISTORY)
