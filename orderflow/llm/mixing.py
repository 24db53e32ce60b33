"""Mix sources to target weights, to the exact word.

Sources share the corpus's total size by weight, but none is repeated more than
``max_epochs`` times; what a capped source can't give goes to the others.  Each
source's documents are put in random order, a distributed prefix sum of their
sizes tells where each starts, and the source is cut where its budget ends.
Whole epochs come first; the document at the cut is taken in part.

Edge cases: a null text has no words; a null source is a source of its own, last
in order; sources without words get a target of 0; repeated rows count each
time; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.tables import order_key, running_total, stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Per source: place (from 1), source_size and target, from rows of (source, size).

    ``weights`` go to the sources in order of code point, repeating.  With a
    common level L, a source gets its weight times L, or its cap if that is less.
    Taking sources by cap per weight, L is the largest of (what is left of the
    total) / (weight that is left).  The window holds one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.try_divide("cap", "weight"), "place")
    everywhere = Window.partitionBy()
    upto = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everywhere)))
        .select("source", "place", "source_size", "target")
    )


def _shares(docs: DataFrame, weights: Sequence[float], max_epochs: int, seed: int) -> DataFrame:
    """Per document, what its source takes: whole ``epochs``, and ``part`` of one more."""
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    targets = source_targets(sized, weights, max_epochs).withColumnRenamed("source", "_source")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    placed = stored(
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("epochs", epochs)
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size")),
        "mix-placed",
    )
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    return running_total(placed, "place", "size", ["doc_id", "size"], seed).withColumn("part", part)


def mix(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 7
) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken, the words the mix takes of it.

    ``docs`` has doc_id, text and source.  Only sizes are shuffled, never texts.
    """
    taken = (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken")
    return _shares(docs, weights, max_epochs, seed).select("doc_id", "size", "source_size", "target", taken)


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 7, whole: bool = False
) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated or left out as ``mix`` says.

    A source's cut is one point in its random order, so a table with a row per
    source decides about every text where it lies.  The document at the cut ends
    after the words that are taken; with ``whole`` it is taken whole or not at all,
    whichever is nearer to the budget.  Documents without words are in no mix.
    """
    rows = _shares(docs, weights, max_epochs, seed)
    place = F.struct(order_key(["doc_id", "size"], seed).alias("key"), "doc_id", "size")
    last = F.when(F.col("part") > 0, place)
    cuts = stored(
        rows.groupBy(F.col("source").alias("_source")).agg(
            F.max("epochs").alias("_epochs"), F.max(last).alias("_cut"), F.max_by("part", last).alias("_part")
        ),
        "mix-cuts",
    )
    size = word_count("text")
    here = F.struct(order_key(["doc_id", "_size"], seed).alias("key"), "doc_id", F.col("_size").alias("size"))
    part = F.when(2 * F.col("_part") >= F.col("_size"), F.col("_size")).otherwise(0) if whole else F.col("_part")
    more = F.when(here < F.col("_cut"), F.col("_size")).when(here == F.col("_cut"), part).otherwise(0)
    copies = F.col("_epochs") + F.when(F.col("_more") > 0, 1).otherwise(0)
    in_part = (F.col("_copy") > F.col("_epochs")) & (F.col("_more") < F.col("_size"))
    parts = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    head = F.array_join(F.slice(parts, F.lit(1), F.col("_more").cast("int")), "")
    text = F.when(in_part, head).otherwise(F.col("text"))
    return (
        docs.withColumn("_size", size)
        .where("_size > 0")
        .join(cuts, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_more", F.coalesce(more, F.lit(0)))
        .withColumn("_copies", copies.cast("int"))
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("text", text)
        .select(*docs.columns)
    )
