"""Which hosts to trust: two walks over the graph of links between hosts.

Trust starts at the hosts of allowed pages and follows links: who is linked from
good hosts is likely good.  Distrust starts at the hosts of blocked pages and
follows links backwards: who links to bad hosts is likely bad.  Both are
personalised PageRanks, computed together.  A host whose distrust is more than
``most`` of the sum of both is blocked; one that neither reaches is allowed.

Besides the links on pages, a host and the one it is a subdomain of link to each
other, since they are run together.

Edge cases: a null url, or one without ``://``, has an empty host and path, and
no links; a null page has no links; links repeated on a page count once; repeated
pages count each time; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"(?i)<a\s[^<>]*?href\s*=\s*[\"']?((?:https?:)?//[^\"'\s>]+)"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, on paths that start like the rule's."""

    rule: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own, _, below = self.rule.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{below}")


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target and weight, from rows of (host, html)."""
    links = F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    linked = pages.select(F.col("host").alias("source"), F.explode(links).alias("link")).select(
        "source", host_of(F.concat(F.lit("x:"), F.regexp_replace("link", "^[^/]*", ""))).alias("target")
    )
    labels = F.split("host", r"\.")
    above = F.sequence(F.lit(2), F.size(labels))
    chain = pages.select("host").distinct().where(F.size(labels) > 2).select(F.explode(above).alias("n"), labels.alias("labels"))
    name = lambda n: F.array_join(F.slice("labels", F.size("labels") - n + 1, n), ".")
    family = chain.where("n < size(labels)").select(name(F.col("n") + 1).alias("source"), name(F.col("n")).alias("target"))
    both = family.distinct().union(family.distinct().select("target", "source"))
    return (
        linked.union(both)
        .where("source <> '' and target <> '' and source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int = 20, follow: float = 0.85) -> DataFrame:
    """Personalised PageRank from ``seeds`` (kind, host, start) over ``edges`` (kind, source, target, share).

    Each kind is a walk of its own.  What is lost at hosts without links is not
    given back, so a kind with more seeds has more rank in all.
    """
    ranks = seeds.withColumn("rank", F.col("start"))
    for i in range(1, rounds + 1):
        moved = (
            edges.join(ranks.select("kind", F.col("host").alias("source"), "rank"), ["kind", "source"])
            .groupBy("kind", F.col("target").alias("host"))
            .agg(F.sum(F.col("rank") * F.col("share") * follow).alias("rank"))
        )
        own = seeds.select("kind", "host", (F.col("start") * (1 - follow)).alias("rank"))
        ranks = moved.union(own).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if i % 5 == 0:
            ranks = stored(ranks, "host-ranks")
    return ranks


def judged_urls(pages: DataFrame, rules: Sequence[Rule], most: float = 0.75, rounds: int = 20) -> DataFrame:
    """Every row of ``pages`` (page_id, url, html) with host, path, rule, verdict, trust and distrust.

    The longest rule that fits decides; without one, the host's ranks do.
    """
    placed = pages.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html"
    )
    longest = sorted(rules, key=lambda rule: -len(rule.rule))
    fits = [(rule.fits(F.col("host"), F.col("path")), rule) for rule in longest]
    pick = lambda of: F.coalesce(*[F.when(fit, F.lit(of(rule))) for fit, rule in fits], F.lit(None).cast("string"))
    ruled = placed.withColumn("rule", pick(lambda x: x.rule)).withColumn("ruled", pick(lambda x: x.verdict))
    edges = stored(host_edges(placed), "host-edges")
    forward = edges.select(F.lit("allow").alias("kind"), "source", "target", "weight")
    back = edges.select(F.lit("block"), F.col("target"), F.col("source"), "weight")
    both = forward.union(back)
    out = both.groupBy("kind", "source").agg(F.sum("weight").alias("all"))
    shares = stored(
        both.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("weight") / F.col("all")).alias("share")),
        "host-shares",
    )
    seen = stored(
        ruled.where("ruled is not null").groupBy(F.col("ruled").alias("kind"), "host").agg(F.count("*").alias("n")),
        "host-seeds",
    )
    total = seen.agg(F.sum("n")).first()[0] or 1  # of both kinds, so that their ranks compare
    seeds = seen.select("kind", "host", (F.col("n") / total).alias("start"))
    ranks = propagate(shares, stored(seeds, "host-starts"), rounds)
    rank = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    hosts = stored(ranks.groupBy("host").agg(rank("allow").alias("trust"), rank("block").alias("distrust")), "host-trust")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_rank = F.when(distrust > most * (trust + distrust), "block").otherwise("allow")
    return ruled.drop("html").join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", by_rank).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
