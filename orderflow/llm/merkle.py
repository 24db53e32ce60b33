"""A Merkle manifest of a table: one root digest, and for each row the proof that it belongs under it.

Rows are leaves.  Each group's leaves are put in order and numbered; every ``fanout``
neighbours get a parent, until one node of the group is left.  These subroots, in order of
their groups, get parents in the same way up to the root.  A parent is made by a pivot:
conditional aggregates put its children in one column per slot, and the digest of these
columns in a row is the parent's.  On the way down, the slot columns but a child's own are
its siblings.  So every level is one grouping and one join, by the nodes' numbers, and a
group of any size is spread over all tasks.

Edge cases: a null group is a group of its own and comes first, as do null keys in a group; leaves
that tie are put in order of their digest, and equal ones are interchangeable; a leaf that
is alone has no siblings; no rows give no proofs.  All columns of the rows are carried along,
so keep them few; columns named as in ``ADDED`` are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.tables import stored

ADDED = ("subroot", "root", "siblings")
SIBLINGS = "array<struct<before:string,after:string>>"


def digest(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the parts in a row; nulls are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(*fields: Column | str) -> Column:
    """A digest that tells fields apart: each is hashed with its length in front, a null as ``-``."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts))


def proofs(rows: DataFrame, group: str, key: str, leaf: str, fanout: int = 3) -> DataFrame:
    """``rows`` with their group's ``subroot``, the ``root`` and the ``siblings`` from leaf to root.

    ``leaf`` names the column of the rows' digests, ``key`` the one that orders a group's rows.
    Each of ``siblings`` holds the digests before and after a node among those of its parent.
    """
    kept = F.struct(*(name for name in rows.columns if name not in ADDED))
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"), kept.alias("row"))
    tree = _levels(leaves, fanout)
    subroots = reduce(DataFrame.union, (level.where("size = 1").select("group", "node.digest") for level in tree))
    row = F.struct("group", F.col("digest").alias("subroot"))
    above = _levels(subroots.select(F.lit("").alias("group"), F.col("group").alias("key"), "digest", row.alias("row")), fanout)
    root = above[-1].select("group", F.col("node.digest").alias("root"), F.array().cast(SIBLINGS).alias("siblings"))
    tops = _with_siblings(above, root, fanout).select("row.*", "root", "siblings")
    return _with_siblings(tree, tops, fanout).select("row.*", *ADDED)


def proof_digest(siblings: str = "siblings") -> Column:
    """The digest of all siblings in a row, from leaf to root."""
    return digest(F.transform(siblings, lambda step: F.concat(step["before"], step["after"])))


def folded_root(leaf: Column | str, siblings: str = "siblings") -> Column:
    """The root that a leaf's digest leads to with these siblings; another than the manifest's if the row changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, start, lambda below, step: digest(step["before"], below, step["after"]))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The numbered leaves and every level above them; a group ends where it has one node."""
    tree = [_numbered(stored(leaves, "merkle-leaves"))]
    while not (going := tree[-1].where("size > 1")).isEmpty():
        tree.append(stored(_parents(going, fanout), "merkle-level"))
    return tree


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``place`` in the group, from 0, and the group's ``size``.

    Rows are sorted in ranges, each by its own task; then each range learns how many
    rows of a group are in earlier ones.
    """
    order = ["group", "key", "digest"]
    ranged = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    node = F.struct("digest", "row").alias("node")
    ranged = stored(ranged.select("group", "id", F.shiftright("id", 33).alias("range"), node), "merkle-ordered")
    parts = ranged.groupBy("group", "range").agg(F.count("*").alias("rows"), F.min("id").alias("first"))
    whole = Window.partitionBy("group")
    earlier = F.sum("rows").over(whole.orderBy("range")) - F.col("rows")
    starts = parts.select("group", "range", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return ranged.join(starts, ["group", "range"]).select("group", (F.col("id") + F.col("shift")).alias("place"), "size", "node")


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level: each parent's number and digest, and its children by slot."""
    slot = F.col("place") % fanout
    slots = [F.first(F.when(slot == i, F.col("node")), ignorenulls=True).alias(f"slot{i}") for i in range(fanout)]
    place = F.floor(F.col("place") / fanout).alias("place")
    size = F.ceil(F.col("size") / fanout).alias("size")
    node = F.struct(digest(*(f"slot{i}.digest" for i in range(fanout))).alias("digest"))
    return nodes.groupBy("group", place, size).agg(*slots).withColumn("node", node)


def _with_siblings(tree: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The rows of the leaves with what ``tops`` has for their groups, and their ``siblings``.

    The ``siblings`` of ``tops`` are those above each group's last node.  Every level is stored, so
    that plans stay small however high the tree is.
    """
    named = [name for name in tops.columns if name not in ("group", "siblings")]
    children = None
    for level in reversed(tree[1:]):
        nodes = level.where("size = 1").join(tops, "group")
        if children is not None:
            nodes = nodes.union(level.where("size > 1").join(children, ["group", "place"]).select(*nodes.columns))
        children = _children(nodes, named, fanout, leaves=level is tree[1])
        if level is not tree[1]:
            children = stored(children, "merkle-siblings")
    alone = tree[0].where("size = 1").join(tops, "group").select("node.row", *named, "siblings")
    return alone if children is None else alone.union(children.select(*alone.columns))


def _children(nodes: DataFrame, named: list[str], fanout: int, leaves: bool) -> DataFrame:
    """The children of ``nodes``, each with the other slots of its parent added to ``siblings``."""
    children = []
    for i in range(fanout):
        before, after = (
            F.concat_ws("", *(f"slot{j}.digest" for j in side)) for side in (range(i), range(i + 1, fanout))
        )
        own = F.col(f"slot{i}.row") if leaves else (F.col("place") * fanout + i).alias("place")
        siblings = F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), "siblings")
        child = F.struct(own, siblings.alias("siblings"))
        children.append(F.when(F.col(f"slot{i}").isNotNull(), child))
    child = F.explode(F.array_compact(F.array(*children))).alias("child")
    return nodes.select("group", *named, child).select("group", *named, "child.*")
