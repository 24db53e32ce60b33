"""Merkle manifests against a plain tree built row by row."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from orderflow.llm import merkle
from tests.llm.rows import ODD, documents


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grown(nodes: list[str], fanout: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha(*below[i : i + fanout]) for i in range(0, len(below), fanout)])
    return levels


def siblings(levels: list[list[str]], place: int, fanout: int) -> list[tuple[str, str]]:
    steps = []
    for level in levels[:-1]:
        first = place - place % fanout
        steps.append(("".join(level[first:place]), "".join(level[place + 1 : first + fanout])))
        place //= fanout
    return steps


def plain_proofs(rows: list[tuple], fanout: int) -> list[tuple]:
    """(key, leaf, subroot, root, siblings) of rows (group, key, leaf)."""
    groups: dict[str | None, list[tuple]] = {}
    for group, key, leaf in rows:
        groups.setdefault(group, []).append((key is not None, key, leaf))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: grown([leaf for _, _, leaf in sorted(groups[name])], fanout) for name in names}
    above = grown([trees[name][-1][0] for name in names], fanout)
    return [
        (key, leaf, trees[name][-1][0], above[-1][0], siblings(trees[name], i, fanout) + siblings(above, j, fanout))
        for j, name in enumerate(names)
        for i, (_, key, leaf) in enumerate(sorted(groups[name]))
    ]


def found_proofs(spark, rows: list[tuple], fanout: int) -> list[tuple]:
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("root", F.lit("clashes"))
    found = merkle.proofs(leaves, "source", "doc_id", "leaf", fanout).collect()
    assert all(x.root != "clashes" for x in found)
    return [(x.doc_id, x.leaf, x.subroot, x.root, [tuple(step) for step in x.siblings]) for x in found]


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 4, "": 1, "é": 2, "z": 9, "hot": 100, "a": 10}
    rows = [(source, own, sha(str((source, own)))) for source, count in sizes.items() for own in range(count)]
    rows += [("a", None, sha("no key")), ("a", 3, sha("repeated key")), ("z", 5, sha(str(("z", 5))))]
    for fanout in (2, 3):
        assert sorted(found_proofs(spark, rows, fanout), key=repr) == sorted(plain_proofs(rows, fanout), key=repr)


def test_plans_do_not_grow_with_the_tree(spark):
    def joins(count: int) -> int:
        leaves = spark.range(count).selectExpr("'a' source", "id doc_id", "sha2(string(id), 256) leaf")
        plan = merkle.proofs(leaves, "source", "doc_id", "leaf", 2)._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("Join ")

    assert 0 < joins(100) == joins(10)


def test_one_row_and_none(spark):
    assert found_proofs(spark, [("a", 1, sha("x"))], 3) == [(1, sha("x"), sha("x"), sha("x"), [])]
    assert found_proofs(spark, [], 3) == []


def test_proofs_lead_to_the_root_unless_the_row_changed(spark):
    docs = documents(spark, ODD, ["a", None, "a", "b", "b", "a", "a", "a", "c", "a"])
    fields = ("doc_id", "source", "lang", "n_chars")
    now = F.when(F.col("doc_id") == 5, F.lit("changed")).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "source", merkle.row_digest(*fields, "text").alias("leaf"), merkle.row_digest(*fields, now).alias("now")
    )
    found = merkle.proofs(leaves, "source", "doc_id", "leaf")
    checked = found.select("doc_id", "root", merkle.folded_root("leaf").alias("before"), merkle.folded_root("now").alias("after"))
    rows = checked.collect()
    assert len(rows) == len(ODD)
    assert all(x.before == x.root for x in rows)
    assert [x.doc_id for x in rows if x.after != x.root] == [5]


def test_row_digest_tells_fields_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("é", "-")], "x string, y string")
    assert [r[0] for r in rows.select(merkle.row_digest("x", "y")).collect()] == [sha("1:a", "-"), sha("-", "1:a"), sha("2:é", "1:-")]
