"""Compare a Spark DataFrame with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["order_rows", "landing_files", "order_json", "order_changes"]


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)) and type(v).__name__ in ("Decimal", "int"):
        return ("f", float(f"{float(v):.12g}")) if type(v).__name__ == "Decimal" else ("i", int(v))
    if isinstance(v, bool):
        return ("b", v)
    return ("v", v)


def _key(row):
    return tuple(repr(x) for x in row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_bag(df: DataFrame, base: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    left = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first differing row:\n spark {a}\n sql   {b}"
