"""Hard negatives: for an anchor and a row like it, rows of other labels that score almost as high.

A row's score is its inner product with the anchor.  Anchors stand in blocks, and each
block has a spanning tree of short edges.  A score at a parent bounds that at its child: the
two differ by no more than the edge's length times the row's norm.  So a block of rows is
scored at the root, and down the tree only those rows are scored again whose bounds overlap a
window that is still open.  Windows close as rows are found: once one has as many as are
asked for, lower scores are of no use to it.  Near anchors save most; for anchors far apart
the bounds exclude nothing, and every row is scored.

Every block of anchors meets every block of rows, and each task returns no more than the first
few of each window, so neither a hot label nor copies of a row gather in one task.

Edge cases: rows with a null id, label or vector, or with a null or non-finite component, take
no part; a shorter vector counts as followed by zeros; rows that repeat an id are rows of their own;
an anchor without another row of its label has no rows in the result, and neither has a positive
with no score in its window; scores are exact up to 2 ** 53.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.tables import stored

#: Anchors in a block, and rows that are scored against it at once.
ANCHORS, ROWS = 512, 4096
BLOCK = "row binary, id binary, label binary, vector binary, wanted binary"
ANCHOR = "row long, id long, label long, vector array<double>"
FOUND = "anchor long, window int, id long, row long, score long"


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Per anchor and positive, the first ``negatives`` rows of other labels scoring ``percent`` of the positive.

    ``anchors`` says which rows are anchors.  Their positives are the first rows of the same
    label.  Components are multiplied by ``scale`` and rounded down.  Higher scores come first,
    then smaller ids.
    """
    parts = _blocks(rows, anchors, id, label, vector, scale)
    chosen = stored(parts.select("row", "id", "label", "vector", "wanted").mapInArrow(_anchors, ANCHOR), "negatives-anchors")
    every = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    like = _first(_search(chosen.withColumn("windows", every), parts, positives, same=True), positives)
    like = stored(like, "negatives-positives")
    low, high = (F.col("score") * x / 100 for x in percent)
    window = F.struct("rank", F.ceil(low).cast("double").alias("low"), F.floor(high).cast("double").alias("high"))
    windows = like.groupBy("anchor").agg(F.sort_array(F.collect_list(window)).alias("windows"))
    windows = windows.withColumn("windows", F.transform("windows", lambda x: F.struct(x["low"], x["high"])))
    asked = chosen.join(windows.withColumnRenamed("anchor", "row"), "row")
    unlike = _first(_search(asked, parts, negatives, same=False), negatives)
    of_positive = like.select(
        "anchor",
        (F.col("rank") - 1).alias("window"),
        F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    names = chosen.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return (
        unlike.join(of_positive, ["anchor", "window"])
        .join(names, "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )


def _blocks(rows: DataFrame, anchors: Column, id: str, label: str, vector: str, scale: int) -> DataFrame:
    """The rows that take part, packed in blocks of arrays; ``part`` numbers the tasks that packed them."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & finite)
    packed = usable.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id).cast("long").alias("id"),
        F.xxhash64(label).alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("wanted"),
    ).mapInArrow(_packed, BLOCK)
    return stored(packed.withColumn("part", F.shiftright(F.monotonically_increasing_id(), 33)), "negatives-rows")


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """A row for each vector, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), max(lengths.max(initial=0), 1)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            values = [part["row"].to_numpy(), part["id"].to_numpy(), part["label"].to_numpy()]
            values += [_matrix(part["vector"]), part["wanted"].to_numpy(zero_copy_only=False)]
            yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in values], names=part.schema.names)


def _unpacked(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[dict]:
    """Each row with its arrays: of numbers, and of vectors."""
    for batch in batches:
        for i in range(len(batch)):
            block = {name: batch[name][i].as_buffer() for name in names}
            arrays = {name: np.frombuffer(x, bool if name == "wanted" else np.int64) for name, x in block.items()}
            for name in names:
                if name.endswith("vector"):
                    count = len(arrays[name.replace("vector", "row")])
                    arrays[name] = np.frombuffer(block[name]).reshape(count, -1)
            yield arrays


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _unpacked(batches, "row", "id", "label", "vector", "wanted"):
        chosen = block.pop("wanted")
        vectors = pa.array(list(block.pop("vector")[chosen]), pa.list_(pa.float64()))
        numbers = [pa.array(x[chosen]) for x in block.values()]
        yield pa.record_batch([*numbers, vectors], names=["row", "id", "label", "vector"])


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points in the order in which a tree of shortest edges reaches them, their parents and edge lengths."""
    count = len(points)
    order, parent, length = np.zeros(count, np.int64), np.zeros(count, np.int64), np.full(count, np.inf)
    length[0] = 0
    outside = np.ones(count, bool)
    for i in range(count):
        order[i] = nearest = np.argmin(np.where(outside, length, np.inf))
        outside[nearest] = False
        distance = np.linalg.norm(points - points[nearest], axis=1)
        closer = outside & (distance < length)
        parent[closer], length[closer] = nearest, distance[closer]
    return order, parent, length


def _planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of anchors, generation by generation of their spanning tree."""
    for batch in batches:
        for start in range(0, len(batch), ANCHORS):
            part = batch.slice(start, ANCHORS)
            vectors = _matrix(part["vector"])
            order, parent, length = spanning_tree(vectors)
            depth = np.zeros(len(part), np.int64)
            for i in order[1:]:
                depth[i] = depth[parent[i]] + 1
            order = np.argsort(depth, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            windows = part["windows"]
            each = np.full((len(part), windows.value_lengths().to_numpy().max(), 2), np.nan)
            filled = np.arange(each.shape[1]) < windows.value_lengths().to_numpy()[:, None]
            each[filled] = np.stack([windows.flatten().field(i).to_numpy() for i in range(2)], axis=1)
            tree = np.stack([depth, place[parent]], axis=1)
            values = [part["row"].to_numpy(), part["label"].to_numpy(), vectors, length, tree, each]
            yield pa.record_batch(
                [pa.array([x[order].tobytes()], pa.binary()) for x in values],
                names=["a_row", "a_label", "a_vector", "a_length", "a_tree", "a_windows"],
            )


PLANTED = "a_row binary, a_label binary, a_vector binary, a_length binary, a_tree binary, a_windows binary"


class Search:
    """A block of anchors, and the first ``count`` rows found for each of their windows."""

    def __init__(self, block: dict, count: int, same: bool):
        self.count, self.same = count, same
        self.row, self.label, self.vector = block["a_row"], block["a_label"], block["a_vector"]
        self.length = block["a_length"].view(np.float64)
        self.depth, self.parent = block["a_tree"].reshape(-1, 2).T
        windows = block["a_windows"].view(np.float64).reshape(len(self.row), -1, 2)
        self.low, self.high = windows[..., 0].copy(), windows[..., 1]
        self.found = np.zeros((0, 4), np.int64)  # number of the window, score, id and row

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """The scores of rows by anchor; NaN where the bounds show that no open window holds the score."""
        shape = len(self.row), len(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        middle, radius, scored = np.zeros(shape), np.zeros(shape), np.zeros(shape, bool)
        least, most = np.nanmin(self.low, axis=1)[:, None], np.nanmax(self.high, axis=1)[:, None]
        starts = np.flatnonzero(np.diff(self.depth, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(self.row)], strict=True):
            own = slice(start, stop)
            needed = np.arange(len(vectors))
            if start:
                above = self.parent[own]
                # One is added for rounding; scores are whole numbers.
                radius[own] = radius[above] + self.length[own, None] * norms + 1
                middle[own] = middle[above]
                overlap = (middle[own] + radius[own] >= least[own]) & (middle[own] - radius[own] <= most[own])
                needed = np.flatnonzero(overlap.any(axis=0))
            middle[own, needed] = self.vector[own] @ vectors[needed].T
            radius[own, needed], scored[own, needed] = 0, True
        return np.where(scored, middle, np.nan)

    def meet(self, row: np.ndarray, id: np.ndarray, label: np.ndarray, vectors: np.ndarray) -> None:
        """Look for better rows among these."""
        width = max(vectors.shape[1], self.vector.shape[1])
        self.vector, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (self.vector, vectors))
        fit = (self.label[:, None] == label) == self.same
        scores = np.where(fit & (self.row[:, None] != row), self.scores(vectors), np.nan)
        found = [self.found]
        for i in range(self.low.shape[1]):
            inside = (scores >= self.low[:, i, None]) & (scores <= self.high[:, i, None])
            if len(row) > self.count:
                best = np.partition(np.where(inside, scores, -np.inf), -self.count, axis=1)[:, -self.count]
                inside &= scores >= best[:, None]
            anchor, place = np.nonzero(inside)
            number = anchor * self.low.shape[1] + i
            found.append(np.stack([number, scores[anchor, place].astype(np.int64), id[place], row[place]], axis=1))
        every = np.concatenate(found)
        every = every[np.lexsort((every[:, 3], every[:, 2], -every[:, 1], every[:, 0]))]
        first = np.searchsorted(every[:, 0], every[:, 0])
        rank = np.arange(len(every)) - first
        self.found = every[rank < self.count]
        full = every[rank == self.count - 1]
        self.low.reshape(-1)[full[:, 0]] = full[:, 1]

    def batch(self) -> pa.RecordBatch:
        number, score, id, row = self.found.T
        anchor, window = np.divmod(number, self.low.shape[1])
        values = [self.row[anchor], window.astype(np.int32), id, row, score]
        return pa.record_batch([pa.array(x) for x in values], names=["anchor", "window", "id", "row", "score"])


def _searched(count: int, same: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [x.split()[0] for x in PLANTED.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, Search] = {}
        for block in _unpacked(batches, *names, "row", "id", "label", "vector"):
            key = int(block["a_row"][0])
            if key not in blocks:
                if len(blocks) == 16:
                    yield blocks.pop(next(iter(blocks))).batch()
                blocks[key] = Search(block, count, same)
            blocks[key].meet(*(block[name] for name in ("row", "id", "label", "vector")))
        yield from (block.batch() for block in blocks.values())

    return search


def _search(anchors: DataFrame, parts: DataFrame, count: int, same: bool) -> DataFrame:
    """The first rows of each window, and more: every task returns its own first ones."""
    blocks = anchors.repartition(max(1, -(-anchors.count() // ANCHORS))).mapInArrow(_planted, PLANTED)
    last = parts.agg(F.max("part")).first()[0] or 0
    pairs = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(parts, "part")
    names = [x.split()[0] for x in PLANTED.split(", ")]
    return pairs.select(*names, "row", "id", "label", "vector").mapInArrow(_searched(count, same), FOUND)


def _first(found: DataFrame, count: int) -> DataFrame:
    """The first rows of each window over all tasks, and their ``rank`` from 1."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
