"""Deduplication, change capture and audit.

* ``dedup_latest`` keeps the latest processed copy of each key (batch view).
* ``upsert_latest`` is the keyed upsert sequenced by event time: a newer
  sequence overwrites, an equal or older one is ignored (first arrival wins).
* ``history_drop_stale`` / ``history_backfilled`` keep every version with
  half-open validity ranges.

All of them partition by the business key only, so the work spreads evenly
over the cluster; no operator gathers a table or a group in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.clock import whole_hours_between

# Columns that break the remaining ties between copies of one order in one file.
TIE_COLUMNS = ["amount", "status", "user_id", "product_id", "created_at"]

# Arrival order of silver rows: validation clock, then read clock, then file.
ARRIVAL_COLUMNS = ["processed_time", "ingestion_time", "source_file"]


def flag_file_lag(ingestion_time: Column, file_modified_time: Column, seconds: float) -> Column:
    """True when the file was read strictly more than ``seconds`` after it landed; never NULL."""
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(seconds)))
    return F.coalesce(ingestion_time > file_modified_time + limit, F.lit(False))


def flag_event_lag(event_time: Column, clock: Column, hours: int = 24) -> Column:
    """True when more than ``hours`` whole hours separate event and clock; never NULL."""
    return F.coalesce(whole_hours_between(event_time, clock) > F.lit(hours), F.lit(False))


def _latest_first() -> list[Column]:
    return (
        [F.col("processed_time").desc_nulls_last(), F.col("order_timestamp").desc_nulls_last(),
         F.col("source_file").desc_nulls_last()]
        + [F.col(c).desc_nulls_last() for c in TIE_COLUMNS]
        + [F.col("file_modified_time").desc_nulls_last(), F.col("ingestion_time").desc_nulls_last()]
    )


def arrival_order() -> list[Column]:
    """Earliest arrival first; within one file the least row (NULL lowest) first."""
    return (
        [F.col(c).asc_nulls_last() for c in ARRIVAL_COLUMNS]
        + [F.col(c).asc_nulls_first() for c in TIE_COLUMNS]
        + [F.col("file_modified_time").asc_nulls_first()]
    )


def dedup_latest(silver: DataFrame, key: str = "order_id", late_after_seconds: float = 3600) -> DataFrame:
    """Current state per key: the latest processed copy, flagged when its file was read late.

    Ties go to the later event time, then the greater file, then the greatest
    row; identical rows count as one.  Planned as a top-1 per key
    (``row_number`` next to its filter), one shuffle on the key.
    """
    w = Window.partitionBy(key).orderBy(*_latest_first())
    cols = silver.columns
    return (
        silver.filter(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*cols, flag_file_lag(F.col("ingestion_time"), F.col("file_modified_time"),
                                     late_after_seconds).alias("is_late_data"))
    )


def upsert_latest(silver: DataFrame, key: str = "order_id", sequence: str = "order_timestamp") -> DataFrame:
    """Keyed upsert result: per key the greatest sequence, first arrival among equals.

    Rows with a NULL key or sequence are ignored.  Equivalent to applying the
    rows one by one in arrival order, where a row overwrites the key's current
    row only when its sequence is strictly greater.
    """
    order = [F.col(sequence).desc()] + arrival_order()
    w = Window.partitionBy(key).orderBy(*order)
    return (
        silver.filter(F.col(key).isNotNull() & F.col(sequence).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def upsert_with_deletes(changes: DataFrame, is_delete: Column, key: str = "order_id",
                        sequence: str = "order_timestamp") -> DataFrame:
    """Keyed upsert where delete events take part like any change.

    Per key the winning change is chosen as in ``upsert_latest`` (greatest
    sequence, first arrival among equals); when it is a delete the key is
    absent from the current table.  A later change with a greater sequence
    brings the key back.
    """
    flagged = changes.withColumn("_delete", F.coalesce(is_delete, F.lit(False)))
    return upsert_latest(flagged, key, sequence).filter(~F.col("_delete")).drop("_delete")


def _with_ranges(kept: DataFrame, key: str, sequence: str, cols: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(sequence))
    nxt = F.lead(sequence).over(w)
    return kept.select(
        *cols,
        F.col(sequence).alias("__START_AT"),
        nxt.alias("__END_AT"),
        nxt.isNull().alias("__IS_CURRENT"),
    )


def _first_arrival_per_sequence(silver: DataFrame, key: str, sequence: str) -> DataFrame:
    """Per (key, sequence), the first row to arrive; shuffled on both columns, so one
    heavily repeated key is spread over its distinct sequence values."""
    w = Window.partitionBy(key, sequence).orderBy(*arrival_order())
    return (
        silver.filter(F.col(key).isNotNull() & F.col(sequence).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def history_drop_stale(silver: DataFrame, key: str = "order_id", sequence: str = "order_timestamp") -> DataFrame:
    """Version history (type 2) that drops versions arriving out of order.

    Walking a key's rows in arrival order, a row is kept only when its sequence
    is strictly greater than every earlier row's.  Only the first arrival of a
    sequence value can qualify, so rows are first reduced to those; the
    ordered walk then sees one row per distinct sequence of the key.  Ranges
    are half open and the current version ends in NULL.
    """
    cols = silver.columns
    firsts = _first_arrival_per_sequence(silver, key, sequence)
    w = Window.partitionBy(key).orderBy(*arrival_order()).rowsBetween(Window.unboundedPreceding, -1)
    kept = (
        firsts.withColumn("_seen", F.max(sequence).over(w))
        .filter(F.col("_seen").isNull() | (F.col(sequence) > F.col("_seen")))
    )
    return _with_ranges(kept, key, sequence, cols)


def history_backfilled(silver: DataFrame, key: str = "order_id", sequence: str = "order_timestamp") -> DataFrame:
    """Version history where late versions are slotted in by their sequence.

    Each distinct sequence value of a key is one version, taken from the first
    row to arrive with it; versions are ordered by sequence.
    """
    return _with_ranges(_first_arrival_per_sequence(silver, key, sequence), key, sequence, silver.columns)


AUDIT_COLUMNS = [
    "order_id", "user_id", "product_id", "amount", "status", "operation_type",
    "ingestion_time", "processed_time", "source_file",
]


def cdc_audit_log(silver: DataFrame) -> DataFrame:
    """One audit row per accepted row, with the processing date and hour (UTC)."""
    return silver.select(
        *AUDIT_COLUMNS,
        F.to_date("processed_time").alias("processing_date"),
        F.hour("processed_time").cast("int").alias("processing_hour"),
    )


def late_row_flags(silver: DataFrame) -> DataFrame:
    """Each accepted row with the three lateness flags: file lag 1 h and 10 min, event age 24 h."""
    return silver.select(
        "order_id", "source_file", "order_timestamp", "ingestion_time", "processed_time",
        flag_file_lag(F.col("ingestion_time"), F.col("file_modified_time"), 3600).alias("late_file_1h"),
        flag_file_lag(F.col("ingestion_time"), F.col("file_modified_time"), 600).alias("late_file_10m"),
        flag_event_lag(F.col("order_timestamp"), F.col("processed_time"), 24).alias("late_event_24h"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Keys that occur in two or more rows, with the number of those rows."""
    keys = list(keys)
    return (
        df.filter(F.coalesce(*[F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def dedup_impact(before: DataFrame, after: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows, distinct keys and duplicates before and after deduplication."""

    def stats(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_distinct(key).alias("distinct_orders"),
        ).select(
            F.lit(stage).alias("stage"), "total_rows", "distinct_orders",
            (F.col("total_rows") - F.col("distinct_orders")).alias("duplicate_rows"),
        )

    return stats(before, "before").unionByName(stats(after, "after"))


def trace_orders(audit: DataFrame, order_ids: Iterable[str] | None = None) -> DataFrame:
    """Every audit row of the given orders, numbered per order by processing order.

    Without ``order_ids`` the orders traced are those with more than one audit
    row.  One shuffle on ``order_id`` serves both the count and the numbering.
    """
    by_key = Window.partitionBy("order_id")
    rows = audit
    if order_ids is not None:
        rows = rows.filter(F.col("order_id").isin(list(order_ids)))
    else:
        rows = rows.withColumn("_copies", F.count(F.lit(1)).over(by_key)).filter(F.col("_copies") > 1)
    w = by_key.orderBy(
        F.col("processed_time").asc_nulls_first(), F.col("source_file").asc_nulls_first(),
        F.col("status").asc_nulls_first(), F.col("amount").asc_nulls_first(),
    )
    return rows.select(
        "order_id",
        F.row_number().over(w).cast("int").alias("copy_no"),
        "source_file", "ingestion_time", "processed_time", "processing_date", "status", "amount",
    )


def compare_dedup_rules(deduped: DataFrame, upserted: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys whose latest-processed copy and latest-by-event-time copy differ in status, amount or time."""
    d = deduped.select(key, F.col("status").alias("dedup_status"), F.col("amount").alias("dedup_amount"),
                       F.col("order_timestamp").alias("dedup_ts"))
    u = upserted.select(key, F.col("status").alias("upsert_status"), F.col("amount").alias("upsert_amount"),
                        F.col("order_timestamp").alias("upsert_ts"))
    same = (
        F.col("dedup_status").eqNullSafe(F.col("upsert_status"))
        & F.col("dedup_amount").eqNullSafe(F.col("upsert_amount"))
        & F.col("dedup_ts").eqNullSafe(F.col("upsert_ts"))
    )
    return d.join(u, key, "inner").filter(~same)
