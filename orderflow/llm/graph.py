"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns a and b): node and root, the least node it is joined to.

    Each round ties every node's neighbours to the least of them: first the larger
    neighbours, then the smaller ones.  This ends, after few rounds, when each node
    is tied to its root alone.  Neighbours are never gathered, only their minimum.
    """
    edges = stored(_ordered(links), "components")
    while not _only_stars(edges):
        both = _both_ways(edges)
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        tied = wide.join(wide.groupBy("a").agg(F.min("b").alias("low")), "a")
        ends = tied.select("low", F.explode(F.array("a", "b")).alias("node"))
        edges = stored(_ordered(ends.select("node", "low")), "components")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.expr("array(struct(a, b), struct(b as a, a as b))")))


def _ordered(pairs: DataFrame) -> DataFrame:
    first, second = pairs.columns
    return (
        pairs.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .distinct()
    )


def _only_stars(edges: DataFrame) -> bool:
    """Whether every larger end has one edge and is no edge's smaller end."""
    ends = _both_ways(edges).groupBy("a").agg(
        F.count_if(F.col("b") < F.col("a")).alias("roots"), F.count_if(F.col("b") > F.col("a")).alias("leaves")
    )
    return ends.where("roots > 1 or (roots = 1 and leaves > 0)").isEmpty()
