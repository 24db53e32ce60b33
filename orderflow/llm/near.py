"""Near-duplicates by order MinHash, verified by banded alignment.

Texts are lower-cased and cut into runs of five words.  A run that occurs again
is labelled with its occurrence.  For each of ``SAMPLES`` hash functions, the least
few runs are put back in text order and hashed together; unlike plain MinHash this
sees where words stand, as edit distance does.  Texts that share such a hash are
candidates.

Two texts are near-duplicates if their words can be aligned so that matched words
are at least ``least`` of all words.  One edited word spoils five runs, so at a similarity of
0.8 as few as two fifths of the runs may be equal.  With three runs picked and 40 tries, nine in ten of such pairs
meet, and almost all at 0.85 or more.  Short texts pick two.  The alignment looks only as far off
the diagonal as texts that similar can drift, and compares hashes of words that are
stored once, not texts.  Classes are the connected components.

Large groups of candidates are not compared pair by pair.  Texts of equal words count
once.  Then every group's most central member, the one that shares most hashes with
other texts, is compared with the others, as edited copies are closer to their
original than to each other.  Groups that this joins into one class are done.  This
repeats on what is left, leaving out pairs of the same class, as long as it at least halves the
pairs between different classes.  Then all of these are compared, first by a few bits for each
text's words, which show for most pairs that too many words differ; only the others are aligned.

Edge cases: texts without words (null, empty, white space) are one class, since
they are equal; a shorter text than five words is one run; a null doc_id joins a
class but never names one, and a class without any doc_id is named by a hash; rows
that repeat a doc_id are judged by their own texts, and one row of a class is kept
even if others equal it; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.graph import components
from orderflow.llm.tables import stored
from orderflow.llm.textbytes import byte_arrays
from orderflow.llm.words import mixed, shingles, word_hashes

SAMPLES = 40
#: Runs picked, for texts of at least so many runs and of less than so many.  The ranges
#: overlap: two texts at a similarity of 0.8 or more are always both in one of them.
PICKED = ((2, 0, 32), (3, 16, None))
#: Texts, or pairs of them, that Python gets at once.
TEXTS = 1000
#: Of the words that two texts don't share, as many are told apart; few of texts over 2,000 words.
BITS = 1024
#: Odd factors; the products of the runs' hashes with each are in another random order.
SEEDS = np.random.default_rng(31_415).integers(1 << 63, size=SAMPLES, dtype=np.uint64) | np.uint64(1)


def labelled(runs: np.ndarray) -> np.ndarray:
    """Tell repeats of a run apart by their occurrence; the first keeps its hash, as in texts without repeats."""
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    if new.all():
        return runs
    places = np.arange(len(runs))
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return np.where(occurrence > 0, mixed(runs + occurrence), runs)


def order_minhash(runs: np.ndarray) -> np.ndarray:
    """The sketch of a text: for each hash function, the least runs in text order."""
    if not len(runs):
        return np.zeros(0, np.int64)
    runs = labelled(runs)
    fitting = [n for n, least, below in PICKED if least <= len(runs) and (below is None or len(runs) < below)]
    return np.concatenate([_ordered_picks(runs, n) for n in fitting]).view(np.int64)


def _ordered_picks(runs: np.ndarray, count: int) -> np.ndarray:
    out = SEEDS.copy()
    together = max(1, (1 << 17) // len(runs))  # hash functions at a time, for long texts' sake
    for i in range(0, SAMPLES, together):
        seeds = SEEDS[i : i + together, None]
        if len(runs) > count:
            picked = np.sort(np.argpartition(runs * seeds, count, axis=1)[:, :count], axis=1)
        else:
            picked = np.broadcast_to(np.arange(len(runs)), (len(seeds), len(runs)))
        for place in picked.T:
            out[i : i + together] = mixed(out[i : i + together] + runs[place])
    return out


def aligned_share(first: np.ndarray, second: np.ndarray, least: float) -> float:
    """Matched words as a share of all, in the best alignment; may be 0 if it is under ``least``."""
    n, m = len(first), len(second)
    if not n or not m or min(n, m) < least * max(n, m):
        return float(n == m)
    short = min(n, m)
    same = first[:short] == second[:short]
    head = short if same.all() else int(same.argmin())
    same = first[n - short + head :][::-1] == second[m - short + head :][::-1]
    tail = len(same) if same.all() else int(same.argmin())
    a, b = first[head : n - tail].tolist(), second[head : m - tail].tolist()
    drift = int((n + m) * (1 - least) / (1 + least)) + 1
    where: dict[int, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    # Longest common subsequence, one bit per place of `a`: a 0 marks where it grows.
    everywhere = (1 << len(a)) - 1
    near = (1 << 2 * drift + 1) - 1
    row = everywhere
    for j, word in enumerate(b):
        if hits := where.get(word):
            band = near << j - drift if j >= drift else near >> drift - j
            hits &= row & band
            row = (row + hits | row - hits) & everywhere
    matched = head + tail + len(a) - row.bit_count()
    return matched / (n + m - matched)


def _sketch() -> Column:
    """A text's sketch, and 32 bits for each of its words."""

    @F.arrow_udf("struct<sketch:array<long>,words:binary>")
    def sketch(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            words = [word_hashes(x) for x in byte_arrays(texts)]
            sketches = pa.array([order_minhash(shingles(x)) for x in words], pa.list_(pa.int64()))
            yield pa.StructArray.from_arrays(
                [sketches, pa.array([x.astype(np.uint32).tobytes() for x in words], pa.binary())], names=["sketch", "words"]
            )

    return sketch(F.lower(F.coalesce("text", F.lit(""))))


def _share(least: float) -> Column:
    @F.arrow_udf("double")
    def share(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sides in parts:
            pairs = zip(*([np.frombuffer(x.as_buffer(), np.uint32) for x in side] for side in sides), strict=True)
            yield pa.array([aligned_share(a, b, least) for a, b in pairs], pa.float64())

    return share("first_words", "second_words")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Per row of ``docs``: doc_id, class_id (the least doc_id of its class), class_size and kept.

    ``docs`` has doc_id and text.  One row of each class is kept, of those that name it.
    """
    return _judged(docs.withColumn("_row", F.monotonically_increasing_id()), least).drop("_row")


def _judged(docs: DataFrame, least: float) -> DataFrame:
    """What ``near_duplicates`` tells of each row, and its ``_row``."""
    sketched = docs.select("_row", "doc_id", _sketch().alias("made")).select("_row", "doc_id", "made.*")
    rows = stored(sketched.withColumn("key", F.md5("words")), "near-sketches", TEXTS)
    best = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key", "_row"))
    unlike = rows.groupBy("key").agg(best.alias("best"), F.count("*").alias("copies"))
    unlike = stored(unlike.withColumn("node", F.col("best._row")), "near-texts")
    of_node = rows.withColumnRenamed("_row", "node").join(unlike.select("node"), "node", "left_semi")
    size = (F.octet_length("words") / 4).cast("int").alias("size")
    members = of_node.select("node", size, F.explode("sketch").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1")
    members = stored(members.join(shared, "bucket"), "near-members")
    central = members.groupBy("node").agg(F.sum("count").alias("shares"))
    members = members.drop("count").join(central, "node").withColumn("root", F.col("node"))
    members = stored(members, "near-members")
    words = stored(of_node.select("node", "words").join(central.select("node"), "node", "left_semi"), "near-words")
    classes = _classes(members, words, least)
    named = unlike.join(classes, "node", "left").select("key", "copies", "best", F.coalesce("root", "node").alias("root"))
    about = named.groupBy("root").agg(F.sum("copies").alias("class_size"), F.min("best").alias("best"))
    of_key = stored(named.select("key", "root").join(about, "root").drop("root"), "near-classes")
    return rows.select("_row", "doc_id", "key").join(of_key, "key").select(
        "_row",
        "doc_id",
        F.coalesce("best.doc_id", F.xxhash64("best.key")).alias("class_id"),
        "class_size",
        (F.col("_row") == F.col("best._row")).alias("kept"),
    )


def _classes(members: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """Node and root of all that are linked, from rows of (node, size, bucket, shares, root)."""
    links: list[DataFrame] = []
    before = float("inf")

    def link(pairs: DataFrame) -> DataFrame:
        sides = [words.toDF(x, f"{name}_words") for x, name in (("a", "first"), ("b", "second"))]
        both = pairs.distinct().join(sides[0], "a").join(sides[1], "b")
        links.append(stored(both.where(_share(least) >= least).select("a", "b"), "near-links", TEXTS))
        return components(reduce(DataFrame.union, links))

    while True:
        first = F.min(F.struct(-F.col("shares"), F.col("node").alias("a"), F.col("root").alias("its_root"), F.col("size").alias("its_size")))
        central = stored(members.groupBy("bucket").agg(first.alias("first")).select("bucket", "first.*"), "near-first")
        others = members.join(central.select("bucket", "a", "its_root", "its_size"), "bucket").where("node <> a")
        fit = others.where((F.col("root") != F.col("its_root")) & _as_long("size", "its_size", least))
        classes = link(fit.select("a", F.col("node").alias("b")))
        others = others.drop("a", "its_root", "its_size", "root").join(classes, "node", "left")
        members = stored(others.withColumn("root", F.coalesce("root", "node")), "near-rest")
        kinds = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
        split = (
            kinds.groupBy("bucket")
            .agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
            .where("pairs > 0")
        )
        left = split.agg(F.sum("pairs")).first()[0] or 0
        if left == 0:
            return classes
        members = members.join(split.select("bucket"), "bucket", "left_semi")
        if 2 * left > before:
            return link(_between_classes(members, words, least))
        before = left
        members = stored(members, "near-members")


def _as_long(first: str, second: str, least: float) -> Column:
    """Whether texts of so many words can be near-duplicates."""
    return F.least(first, second) >= least * F.greatest(first, second)


def word_bits(words: np.ndarray) -> np.ndarray:
    """``BITS`` bits, of which two texts differ in no more than the words that only one of them has."""
    places = labelled(words.astype(np.uint64)) % np.uint64(BITS)
    odd = np.bincount(places.astype(np.int64), minlength=BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _word_bits() -> Column:
    @F.arrow_udf("array<long>")
    def bits(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            yield pa.array([word_bits(np.frombuffer(x.as_buffer(), np.uint32)) for x in texts], pa.list_(pa.int64()))

    return bits("words")


def _between_classes(members: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """The pairs of nodes that share a bucket, are of different classes and may have enough words in common, each once.

    The largest class of a bucket only meets the others, never itself.
    """
    kinds = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    largest = kinds.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    of_node = members.groupBy("node").agg(F.sort_array(F.collect_list("bucket")).alias("buckets"))
    bits = [F.col("bits")[i].alias(f"bits{i}") for i in range(BITS // 64)]
    told = stored(words.join(of_node, "node").select("node", "buckets", _word_bits().alias("bits")), "near-bits", TEXTS)
    one = members.select("bucket", "node", "root", "size").join(largest, "bucket").join(told.select("node", "buckets", *bits), "node")
    one = stored(one, "near-left")
    other = one.drop("largest").withColumnsRenamed({x: f"other_{x}" for x in one.columns})
    differ = [F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"other_bits{i}"))) for i in range(BITS // 64)]
    may_fit = (
        (F.col("bucket") == F.col("other_bucket"))
        & (F.col("root") != F.col("other_root"))
        & ((F.col("other_root") == F.col("largest")) | (F.col("node") < F.col("other_node")))
        & _as_long("size", "other_size", least)
        & (reduce(Column.__add__, differ) <= (F.col("size") + F.col("other_size")) * ((1 - least) / (1 + least)) + 0.001)
        & (F.array_min(F.array_intersect("buckets", "other_buckets")) == F.col("bucket"))
    )
    return one.where("root <> largest").join(other, may_fit).select(F.col("node").alias("a"), F.col("other_node").alias("b"))


def without_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stand for their class."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "near-docs")
    kept = _judged(numbered, least).where("kept").select("_row")
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)
