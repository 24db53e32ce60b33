"""Window metrics of a stream with made-up orders that arrive too late."""

from __future__ import annotations

import datetime as dt

from orderflow.streaming import append, validate, windows


def test_late_rows_are_dropped_and_counted(spark, tmp_path):
    folder, table = str(tmp_path / "silver"), str(tmp_path / "metrics")

    def arrive(*minutes: int) -> dict[int, int]:
        times = [dt.datetime(2025, 7, 1, 8) + dt.timedelta(minutes=m) for m in minutes]
        rows = [("o", "u", "p", 2.0, "pending", t, None, t, "f", t, "INSERT", t) for t in times]
        spark.createDataFrame(rows, validate.SILVER_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stream = append.follow(spark, folder, validate.SILVER_SCHEMA)
        windows.run_window_metrics(stream, table, str(tmp_path / "checkpoint"))
        return {x.window_start.minute: x.orders_in_window for x in windows.read_metrics(spark, table).collect()}

    assert arrive(0, 1, 7) == {}
    assert arrive(16, 3) == {0: 3}  # 8:03 is in a window that was still open
    assert arrive(2, 6, 40) == {0: 3, 5: 2, 15: 1}  # 8:02 is late, 8:06 is not
    metrics = windows.read_metrics(spark, table)
    late = windows.dropped_rows(spark.read.schema(validate.SILVER_SCHEMA).parquet(folder), metrics).collect()
    assert [(x.window_start.minute, x.dropped_rows) for x in late] == [(0, 1)]
