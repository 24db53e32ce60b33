"""Validation: named quality rules, accepted orders (silver) and quarantine.

A rule is a name and a boolean Column that must hold.  A row violates a rule
when the predicate is false *or NULL*, so a NULL amount fails ``amount > 0``.
Rules are plain Column expressions, so Spark pushes them into the Parquet scan
and keeps them inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.clock import as_instant
from orderflow.functions.numeric import pct_half_up
from orderflow.functions.parse import parse_event_time, quoted

Rule = tuple[str, Column]


def order_rules() -> list[Rule]:
    """The three rules an accepted order must pass, in the order they are checked."""
    return [
        ("valid_user_id", F.col("user_id").isNotNull()),
        ("valid_amount", F.col("amount") > 0),
        ("valid_order_id", F.col("order_id").isNotNull()),
    ]


def json_rule() -> Rule:
    """Optional rule: the row carried no data outside the order schema."""
    return ("valid_json", F.col("_rescued_data").isNull())


def quarantine_conditions() -> list[tuple[str, Column]]:
    """Quarantine reasons, first match wins, each with the condition that sends a row there."""
    return [
        ("NULL_USER_ID", F.col("user_id").isNull()),
        ("INVALID_AMOUNT", F.col("amount") <= 0),
        ("NULL_ORDER_ID", F.col("order_id").isNull()),
    ]

SILVER_COLUMNS = [
    "order_id", "user_id", "product_id", "amount", "status", "order_timestamp",
    "created_at", "ingestion_time", "source_file", "file_modified_time",
    "operation_type", "processed_time",
]

QUARANTINE_COLUMNS = [
    "order_id", "user_id", "product_id", "amount", "status", "order_timestamp",
    "ingestion_time", "source_file", "quarantine_reason", "quarantine_time",
]


def passes(rule: Column) -> Column:
    """True only when the rule holds; NULL counts as a violation."""
    return F.coalesce(rule, F.lit(False))


def all_pass(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for _, pred in rules:
        cond = cond & passes(pred)
    return cond


def expect_or_drop(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Keep the rows that pass every rule.

    The plain conjunction is used as the filter (a NULL result drops the row,
    as a violation should), so Spark can push each rule into the Parquet scan.
    """
    cond = F.lit(True)
    for _, pred in rules or order_rules():
        cond = cond & pred
    return df.filter(cond)


def expect_or_fail(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Pass rows through unchanged, or fail the query if any row violates a rule.

    The rows are checked before the first is returned, so a query that reads only
    some of them fails too, and none are written.  The message names the first
    rule, in the order of ``rules``, that a row violates.
    """
    rules = list(rules or order_rules())
    violated = df.agg(*(F.bool_or(~passes(pred)).alias(f"v{i}") for i, (_, pred) in enumerate(rules)))
    error = F.lit(True)
    for i, (name, _) in reversed(list(enumerate(rules))):
        error = F.when(F.col(f"v{i}"), F.raise_error(F.lit(f"expectation violated: {name}"))).otherwise(error)
    return df.filter(violated.select(error.alias("ok")).scalar())


def rule_violation_counts(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per rule: rows violating it, rows checked and the violation percentage.

    One pass over the data with one ``count_if`` per rule, then an unpivot of
    the single result row, so every rule is present even with no violation.
    """
    rules = list(rules or order_rules())
    aggs = [F.count(F.lit(1)).alias("rows_checked")]
    aggs += [F.count_if(~passes(pred)).alias(f"v{i}") for i, (_, pred) in enumerate(rules)]
    totals = df.agg(*aggs)
    per_rule = F.explode(
        F.array(*[
            F.struct(F.lit(name).alias("rule_name"), F.col(f"v{i}").alias("violations"))
            for i, (name, _) in enumerate(rules)
        ])
    ).alias("r")
    return totals.select("rows_checked", per_rule).select(
        F.col("r.rule_name").alias("rule_name"),
        F.col("r.violations").cast("bigint").alias("violations"),
        F.col("rows_checked").cast("bigint").alias("rows_checked"),
        pct_half_up(F.col("r.violations"), F.col("rows_checked")).alias("violation_pct"),
    )


def file_clock(landing: DataFrame, clock_col: str = "processed_at") -> DataFrame:
    """One row per landed file version: (path, modified_at) and its earliest clock value."""
    return landing.groupBy("path", "modified_at").agg(F.min(clock_col).alias("_file_clock"))


def with_file_clock(df: DataFrame, landing: DataFrame | None, out_col: str,
                    clock_col: str = "processed_at") -> DataFrame:
    """Stamp each row with a per-file clock from the landing log.

    Rows are matched to their file by path and modification time.  Without a
    landing log the row gets the wall clock, as a live pipeline would.  The
    landing log has one row per file (a few hundred times smaller than the
    rows); Spark broadcasts it while it is under the broadcast threshold and
    uses a shuffle join beyond that.
    """
    if landing is None:
        return df.withColumn(out_col, F.current_timestamp())
    clock = file_clock(landing, clock_col)
    joined = df.join(
        clock,
        (df["source_file"] == clock["path"]) & (df["file_modified_time"] == clock["modified_at"]),
        "left",
    )
    return joined.drop("path", "modified_at").withColumnRenamed("_file_clock", out_col)


def silver_orders(bronze: DataFrame, landing: DataFrame | None = None,
                  rules: Sequence[Rule] | None = None, added: Sequence[str] = ()) -> DataFrame:
    """Accepted orders: rows passing every rule, projected to the twelve silver columns.

    ``order_timestamp`` becomes a timestamp (NULL when it is not a valid time)
    and ``processed_time`` is the file's validation clock from ``landing``.
    ``added`` names further bronze columns to keep.
    """
    accepted = expect_or_drop(bronze, rules).withColumn(
        "order_timestamp", parse_event_time("order_timestamp"))
    return with_file_clock(accepted, landing, "processed_time").select(*SILVER_COLUMNS, *map(quoted, added))


def quarantine_reason(catch_all: bool = False) -> Column:
    """The first failed rule of a row, as a reason code."""
    reason = F.lit("UNKNOWN") if catch_all else F.lit(None).cast("string")
    for name, cond in reversed(quarantine_conditions()):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return reason


def quarantine_orders(bronze: DataFrame, landing: DataFrame | None = None,
                      catch_all: bool = False) -> DataFrame:
    """Rows failing validation, with their first failed rule and a quarantine time.

    A row whose only fault is a NULL amount is in neither silver nor quarantine,
    unless ``catch_all`` sends it here with reason ``UNKNOWN``.
    """
    failing = F.lit(False)
    for _, cond in quarantine_conditions():
        failing = failing | cond
    if catch_all:
        failing = ~all_pass(order_rules())
    rows = bronze.filter(failing).withColumn("quarantine_reason", quarantine_reason(catch_all))
    return with_file_clock(rows, landing, "quarantine_time").select(*QUARANTINE_COLUMNS)


def replay_quarantine(bronze: DataFrame, landing: DataFrame | None,
                      reason: str = "INVALID_AMOUNT",
                      relaxed: Sequence[Rule] | None = None,
                      replay_time=None) -> DataFrame:
    """Quarantined rows of one reason, validated again under relaxed rules.

    Candidates are bronze rows that quarantine assigns ``reason`` and that have
    an amount.  Rows passing the relaxed rules come back with silver's columns
    and ``processed_time`` set to the replay time; quarantine itself is untouched.
    """
    relaxed = list(relaxed or [
        ("valid_user_id", F.col("user_id").isNotNull()),
        ("valid_amount", F.col("amount") != 0),
        ("valid_order_id", F.col("order_id").isNotNull()),
    ])
    candidates = bronze.filter(
        (F.coalesce(quarantine_reason(), F.lit("")) == F.lit(reason)) & F.col("amount").isNotNull())
    replayed = expect_or_drop(candidates, relaxed)
    return replayed.select(
        *[
            parse_event_time("order_timestamp").alias(c) if c == "order_timestamp"
            else as_instant(replay_time).alias(c) if c == "processed_time"
            else F.col(c)
            for c in SILVER_COLUMNS
        ]
    )
