"""Remove long strings that occur more than once, found by sorting suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere
else, in the same text or another; strings never cross texts.

Sorting all suffixes would multiply the corpus by hundreds.  But each string of
``LENGTH`` bytes has an anchor: the place in it with the least hash of the bytes
that follow.  It depends on the string alone, so equal strings have the same
anchor, and neighbouring strings mostly share one.  Only suffixes that start at
anchors are sorted:

1. Sampled splitters deal them into ranges by their leading bytes.  Each range is
   sorted by multikey quicksort: by one machine word, then only ties by the next.
2. Neighbours in that order are compared.  A suffix unlike both its neighbours is
   in no repeated string.  If all that an anchor stands for is the same at two of
   them, all of it is repeated.  Runs at the ends of a range may go on in the next
   one, so they are never taken as unlike.
3. What shares a suffix but not all that surrounds it is looked at string by
   string: of those that are alike in full, one speaks for the others.

Edge cases: a null text counts as empty; texts under ``LENGTH`` bytes stay whole;
repeated rows are repeated texts; doc_id names one text, and a row without it goes
by a hash of its text; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.tables import stored
from orderflow.llm.textbytes import byte_arrays
from orderflow.llm.words import mixed, running_hash, span_hash

LENGTH = 400
#: Bytes of a suffix that must lie in every string it is the anchor of.
SUFFIX = 200
GRAM = 16
KEYS = ["lead", "next", "rest", "all"]
ANCHORS = "node long, low int, high int, " + ", ".join(f"`{key}` long" for key in KEYS)
MARKS = "node long, low int, high int, same boolean, ask boolean"


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, from running minima inside blocks."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], onward[width - 1 : width - 1 + count])


def anchors(data: np.ndarray) -> list[np.ndarray]:
    """Per anchor: the first and last string it stands for, and KEYS to compare it by.

    These are the leading 16 bytes of its suffix, a hash of its first SUFFIX bytes, and
    one of all bytes of its strings and where it stands in them.
    """
    strings = len(data) - LENGTH + 1
    running = running_hash(data)
    places = np.arange(len(data) - SUFFIX + 1)
    grams = span_hash(running, places, places + GRAM) >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
    own = (least_in_windows(grams, LENGTH - SUFFIX + 1) & np.uint64(0xFFFF_FFFF)).astype(np.int64)
    low = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    high = np.append(low[1:], strings) - 1
    at = own[low]
    leading = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, GRAM)[at]).view(">u8")
    lead, following = (leading.astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64).T  # in order as signed numbers
    inside = (at - low).astype(np.uint64) << np.uint64(32) | (high - low).astype(np.uint64)
    everything = mixed(span_hash(running, low, high + LENGTH) + mixed(inside))
    return [low, high, lead, following, span_hash(running, at, at + SUFFIX).view(np.int64), everything.view(np.int64)]


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order by all keys: sorted by the first, then ties alone by the next, and so on."""
    order = np.argsort(keys[0], kind="stable")
    new = changes(keys[0][order])
    for key in keys[1:]:
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        group = np.cumsum(new)[tied]
        order[tied] = order[tied][np.lexsort((key[order[tied]], group))]
        new |= changes(key[order])
    return order


def changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def compare_neighbours(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For the sorted suffixes of a range: which are repeated in all they stand for, and which to look into."""
    new_all = np.logical_or.reduce([changes(key) for key in keys])
    new_run = np.logical_or.reduce([changes(key) for key in keys[:-1]])
    run = np.cumsum(new_run) - 1
    same = ~new_all | ~np.append(new_all[1:], True)
    unlike = np.bincount(run, weights=new_all) > 1
    unlike[[0, -1]] = True
    return same, new_all & unlike[run]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            [np.full(len(own[0]), node), *own]
            for node, data in zip(batch.column(0).to_pylist(), byte_arrays(batch.column(1)), strict=True)
            if len(data) >= LENGTH and (own := anchors(data))
        ]
        if found:
            node, low, high, *keys = (np.concatenate(column) for column in zip(*found, strict=True))
            columns = [node, low.astype(np.int32), high.astype(np.int32), *keys]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["node", "low", "high", *KEYS])


def _sort_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [batch for batch in batches if len(batch)]
    if rows:
        table = pa.Table.from_batches(rows)
        keys = [table[key].to_numpy() for key in KEYS]
        order = multikey_order(keys)
        same, ask = compare_neighbours([key[order] for key in keys])
        used = same | ask
        marks = table.select(["node", "low", "high"]).take(order[used])
        marks = marks.append_column("same", pa.array(same[used])).append_column("ask", pa.array(ask[used]))
        yield from marks.to_batches()


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each string that is to be looked at."""
    for batch in batches:
        for node, data, lows, highs in zip(
            batch.column(0).to_pylist(), byte_arrays(batch.column(1)), batch.column(2), batch.column(3), strict=True
        ):
            running = running_hash(data)
            first, last = (np.array(x.as_py(), np.int64) for x in (lows, highs))
            starts = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last, strict=True)]))
            starts = starts[starts + LENGTH <= len(data)]
            hashed = span_hash(running, starts, starts + LENGTH).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashed), pa.array(np.full(len(starts), node)), pa.array(starts.astype(np.int32))],
                names=["string", "node", "low"],
            )


def removed_bytes(length: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which bytes lie in a string that starts from ``low`` to ``high``."""
    depth = np.zeros(length + 1, np.int64)
    np.add.at(depth, np.minimum(low, length), 1)
    np.add.at(depth, np.minimum(high + LENGTH, length), -1)
    return np.cumsum(depth[:-1]) > 0


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for data, lows, highs in zip(byte_arrays(batch.column(1)), batch.column(2), batch.column(3), strict=True):
            low, high = (np.array(x.as_py() or [], np.int64) for x in (lows, highs))
            gone = removed_bytes(len(data), low, high)
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        size, removed, spans, kept = zip(*rows, strict=True) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, pa.int64()) for x in (size, removed, spans)), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def repeated_starts(texts: DataFrame) -> DataFrame:
    """Where repeated strings start, as (node, low, high), from rows of (node, text)."""
    suffixes = stored(texts.mapInArrow(_find_anchors, ANCHORS), "suffixes")
    marks = stored(
        suffixes.repartitionByRange(*KEYS, "node", "low").mapInArrow(_sort_range, MARKS), "suffix-marks"
    )
    ask = marks.where("ask").groupBy("node").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))
    strings = stored(
        texts.join(ask, "node").select("node", "text", "low", "high").mapInArrow(
            _strings, "string long, node long, low int"
        ),
        "suffix-strings",
    )
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    some = strings.join(repeated, "string", "left_semi").select("node", "low", F.col("low").alias("high"))
    return marks.where("same").select("node", "low", "high").union(stored(some, "suffix-repeats"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that remain."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.coalesce("doc_id", F.xxhash64(text)).alias("node"), "doc_id", text.alias("text"))
    starts = (
        repeated_starts(texts.select("node", "text"))
        .groupBy("node")
        .agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))
    )
    return texts.join(starts, "node", "left").select("doc_id", "text", "low", "high").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
