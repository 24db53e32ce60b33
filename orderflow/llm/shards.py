"""Spread documents over shards of nearly equal bytes, keeping equal texts together.

Groups of equal texts can't be split, which makes this number partitioning.  It
is solved by Karmarkar-Karp differencing: of all partial partitions, the two with
the largest spread are combined in opposite order, the heaviest shard of one with
the lightest of the other, until one is left.

Groups are summed up first, and light ones are bundled by hash, so differencing
works on at most ``2 * bundles`` items whatever the input; a group heavier than
the mean bundle stays an item of its own.

Edge cases: a null text counts as empty; repeated rows are each placed; one group
may outweigh a fair shard, then the others share the rest evenly; an empty table
gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.tables import running_total, stored

#: Bundles of small groups for each shard.
BUNDLES = 128
ROW_BYTES = 16


def difference(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each size, by Karmarkar-Karp differencing."""
    n = len(sizes)
    if n == 0:
        return np.zeros(0, np.int32)
    # A partial partition has its shards' loads in falling order.  Of two that are
    # combined, place j of the first meets place -1-j of the second; `order` then sorts.
    made: list[tuple[int, int, np.ndarray]] = []
    loads: dict[int, np.ndarray] = {}
    for i, size in enumerate(sizes):
        loads[i] = np.zeros(shards, np.int64)
        loads[i][0] = size
    heap = [(-int(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = loads.pop(first) + loads.pop(second)[::-1]
        order = np.argsort(-both, kind="stable")
        node = n + len(made)
        made.append((first, second, order))
        loads[node] = both[order]
        heapq.heappush(heap, (int(loads[node][-1] - loads[node][0]), node))
    # Back from the last partition to the single sizes: which shard each place is.
    places = {heap[0][1]: np.arange(shards)}
    out = np.zeros(n, np.int32)
    for node in range(n + len(made) - 1, -1, -1):
        shard = places.pop(node)
        if node < n:
            out[node] = shard[0]
            continue
        first, second, order = made[node - n]
        back = np.empty(shards, np.int64)
        back[order] = shard
        places[first], places[second] = back, back[::-1]
    return out


def balanced_shards(docs: DataFrame, shards: int = 40, bundles: int | None = None, seed: int = 11) -> DataFrame:
    """Per row of ``docs``: doc_id, size, text_crc32, shard and its slot there, from 0 without gaps.

    Small groups are bundled; there are ``BUNDLES`` bundles for each shard unless ``bundles`` says how many.
    """
    bundles = bundles or BUNDLES * shards
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("_group"),
        ),
        "shard-sizes",
    )
    bins = shard_of_bins(rows, shards, bundles)
    placed = stored(with_shard(rows, *bins, bundles).drop("_group"), "shard-placed")
    return running_total(placed.withColumn("one", F.lit(1)), "shard", "one", ["doc_id", "text_crc32"], seed).select(
        "doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot")
    )


def shard_of_bins(rows: DataFrame, shards: int, bundles: int) -> tuple[DataFrame, DataFrame]:
    """From rows of (_group, size): the heavy groups, and the shard of every bin.

    Heavier than the mean bundle are fewer than ``bundles`` groups, so both tables
    have a proven bound.
    """
    groups = stored(rows.groupBy("_group").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    heavy = groups.where(F.col("size") * bundles > total).select(F.col("_group").alias("_heavy"))
    bins = groups.withColumn(
        "_bin", F.when(F.col("size") * bundles > total, F.col("_group")).otherwise(_bundle(bundles))
    )

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = pd.concat([pd.DataFrame({"_bin": [], "size": []}), *parts]).sort_values("_bin")
        yield pd.DataFrame({"_bin": bins["_bin"], "shard": difference(bins["size"].to_numpy("int64"), shards)})

    summed = bins.groupBy("_bin").agg(F.sum("size").alias("size"))
    return heavy, stored(summed.repartition(1).mapInPandas(assign, "_bin string, shard int"), "shard-bins")


def _bundle(bundles: int):
    return F.pmod(F.xxhash64("_group"), F.lit(bundles)).cast("string")


def with_shard(rows: DataFrame, heavy: DataFrame, bins: DataFrame, bundles: int) -> DataFrame:
    """Add ``shard`` to rows that have a ``_group``; both bounded tables go to every task."""
    own = F.coalesce("_heavy", _bundle(bundles)).alias("_bin")
    return (
        rows.join(F.broadcast(heavy), F.col("_group") == F.col("_heavy"), "left")
        .select(*rows.columns, own)
        .join(F.broadcast(bins), "_bin")
        .drop("_bin")
    )


def sharded_documents(docs: DataFrame, shards: int = 40, bundles: int | None = None) -> DataFrame:
    """``docs`` with its ``shard``; texts stay where they are."""
    bundles = bundles or BUNDLES * shards
    text = F.coalesce("text", F.lit(""))
    keyed = docs.drop("shard").withColumn("_group", F.md5(text))
    sizes = keyed.select("_group", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"))
    return with_shard(keyed, *shard_of_bins(sizes, shards, bundles), bundles).drop("_group")
