"""Hard negatives against scoring every pair."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from orderflow.llm import negatives

ROWS = "vec_id long, label int, embedding array<float>, rank string"


def plain(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    """Every anchor's negatives, from all scores."""
    usable = [(i, x, np.floor(256 * np.array(v, np.float64)).astype(int)) for i, x, v, _ in rows if usable_row(i, x, v)]
    width = max(len(v) for _, _, v in usable)
    vectors = np.array([np.pad(v, (0, width - len(v))) for _, _, v in usable])
    found = []
    for own, (anchor, label, _) in enumerate(usable):
        if anchor not in anchors:
            continue
        scores = vectors @ vectors[own]
        order = sorted((i for i in range(len(usable)) if i != own), key=lambda i: (-scores[i], usable[i][0], i))
        for positive in [i for i in order if usable[i][1] == label][:5]:
            score = scores[positive]
            fit = [i for i in order if usable[i][1] != label and 30 * score <= 100 * scores[i] <= 90 * score]
            found += [(anchor, usable[positive][0], n, usable[i][0], score, scores[i]) for n, i in enumerate(fit[:10], 1)]
    return sorted(tuple(map(int, x)) for x in found)


def usable_row(id, label, vector) -> bool:
    return None not in (id, label, vector) and all(x is not None and np.isfinite(x) for x in vector)


def test_equals_scoring_every_pair(spark):
    own = random.Random(3)
    centres = [[own.gauss(0, 0.3) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(900):
        spread = 0.002 if i % 3 else 0.4  # most rows lie so near their centre that bounds exclude others
        vector = [x + own.gauss(0, spread) for x in own.choice(centres)]
        rows.append((i, own.randrange(4), vector, "clashes"))
    rows += [(2_000 + i, *rows[7][1:]) for i in range(40)]
    rows += [(None, 1, centres[0], ""), (3_000, None, centres[0], ""), (3_001, 1, None, ""), (3_002, 1, [None], "")]
    rows += [(3_003, 2, [float("nan")] * 8, ""), (3_004, 2, [float("inf")], ""), (3_005, 2, [], ""), (3_006, 1, [1.0], "")]
    rows += [(3_007, 99, centres[1], "")]  # alone with its label
    anchors = {*range(0, 900, 9), 2_003, 3_000, 3_005, 3_006, 3_007}
    docs = spark.createDataFrame(rows, ROWS).repartition(3)
    found = negatives.hard_negatives(docs, F.col("vec_id").isin(*anchors))
    assert sorted(map(tuple, found.collect())) == plain(rows, anchors)


def test_bounds_exclude_rows_only_where_no_window_is_open():
    own = np.random.default_rng(4)
    centres = np.floor(own.normal(0, 80, (4, 16)))
    anchors = centres[own.integers(4, size=60)] + own.integers(-1, 2, (60, 16))
    rows = centres[own.integers(4, size=500)] + own.integers(-1, 2, (500, 16))
    exact = anchors @ rows.T
    order, parent, length = negatives.spanning_tree(anchors)
    assert sorted(order) == list(range(60))
    assert np.allclose(length[order[1:]], np.linalg.norm(anchors - anchors[parent], axis=1)[order[1:]])
    depth = np.zeros(60, np.int64)
    for i in order[1:]:
        depth[i] = depth[parent[i]] + 1
    order = np.argsort(depth, kind="stable")
    place = np.argsort(order)
    most = exact[order].max(axis=1)
    block = {
        "a_row": order,
        "a_label": np.zeros(60, np.int64),
        "a_vector": anchors[order],
        "a_length": length[order],
        "a_tree": np.stack([depth, place[parent]], axis=1)[order].reshape(-1),
        "a_windows": np.stack([0.9 * most, most], axis=1).reshape(-1),
    }
    scores = negatives.Search(block, 5, True).scores(rows)
    assert np.isnan(scores).mean() > 0.3
    skipped = np.isnan(scores)
    assert (scores[~skipped] == exact[order][~skipped]).all()
    assert not (skipped & (exact[order] >= 0.9 * most[:, None])).any()


def test_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).collect() == []
