"""Files delivered again with corrected content replace what was read before."""

from __future__ import annotations

import datetime as dt
import json
from orderflow.plans import streams
from orderflow.sources import tables
from orderflow.sources.tables import BRONZE_SCHEMA, JSON_LINES_SCHEMA, LANDING_SCHEMA
from orderflow.streaming import redelivered

# The file whose lines count for each path that was corrected.
CORRECTIONS = """
SELECT path, arg_max(file_id, (modified_at, file_id)) AS file_id FROM landing_files f
WHERE file_id IN (SELECT file_id FROM order_json)
  AND modified_at > (SELECT max(file_modified_time) FROM order_rows WHERE source_file = f.path)
GROUP BY path"""


def _bag(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_a_correction_may_be_empty_and_be_corrected_again(spark, tmp_path):
    base, out = tmp_path / "raw", str(tmp_path / "tables")
    at = [dt.datetime(2025, 10, day, tzinfo=dt.timezone.utc) for day in range(1, 5)]
    # Made-up orders: one file with a single order on its day, and one that stays as it is.
    rows = [("o1", "u", "p", 5.0, "pending", "2025-10-01 00:00:00", None, None, at[0], "/a.json", at[0], "INSERT"),
            ("o2", "u", "p", 7.0, "pending", "2025-10-02 00:00:00", None, None, at[0], "/b.json", at[0], "INSERT")]
    spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1).write.parquet(str(base / "order_rows.parquet"))
    files = [(n, path, at[n], at[n], at[n]) for n, path in enumerate(["/a.json", "/a.json", "/a.json"])]
    spark.createDataFrame(files, LANDING_SCHEMA).write.parquet(str(base / "landing_files.parquet"))

    def deliver(file_id, body):
        spark.createDataFrame([(file_id, file_id, 1, body)], JSON_LINES_SCHEMA).write.mode("append").parquet(
            str(base / "order_json.parquet"))
        bronze = streams.reingest_corrected_files(spark, str(base), out=out)
        daily = redelivered.read_daily(spark, out)
        return ({r.order_id for r in bronze.collect()}, {(str(r.order_date), r.total_sales) for r in daily.collect()})

    assert deliver(1, " ") == ({"o2"}, {("2025-10-02", 7.0)})
    again = json.dumps({"order_id": "o3", "user_id": "u", "amount": 1.5, "order_timestamp": "2025-10-02 05:00:00"})
    assert deliver(2, again) == ({"o2", "o3"}, {("2025-10-02", 8.5)})
