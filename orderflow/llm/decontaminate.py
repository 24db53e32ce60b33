"""Find benchmark items in documents, also when some of their words were edited.

Documents and items are rows of words, in lower case and without punctuation.  A
random walk embeds such a row: at each step it reads a word and, by a random bit
of step and word, moves on to the next or stays.  Two rows a few edits apart soon
walk in step again, so edit distance becomes Hamming distance, for which hashing
the words read at a few sampled steps is a locality-sensitive hash.

Every item-sized window of every document is looked at.  Each repetition uses
other random bits and starts at another place inside the window, so edits in one
place can't hide an item; their number follows from the recall that is asked for.
Short items have too few places to start from.  They are cut into one part more than
they may have edits, so that one part is always left whole, and found by that.

What an item shares a hash with is then checked: it counts if the item turns into
some part of the document by at most ``edits`` times its words in edits.

Edge cases: null texts and texts without words hold nothing and are found
nowhere; items with the same text are all reported; the same item is reported
once per document, at its best place; empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.textbytes import byte_arrays
from orderflow.llm.words import mixed, shingles, word_hashes

HIT = "array<struct<item_id:long,edits:int,item_words:int,first_word:int>>"
#: Walks are this many steps long.
STEPS = 8
#: Items of fewer words are found by their parts.
WALKED = 18
TOGETHER = 1 << 17
#: Punctuation separates words; letters, digits and all but ASCII make them.
IN_WORDS = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def plain_words(data: np.ndarray) -> np.ndarray:
    return word_hashes(IN_WORDS[data])


def repetitions(recall: float, edits: float, steps: int) -> int:
    """So many walks that one of them meets no edit with the probability ``recall``.

    A walk of ``steps`` reads half as many words and one, each edited with the
    probability ``edits``.
    """
    untouched = (1 - edits) ** (steps / 2 + 1)
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - untouched))) if edits else 1


def edits_to_find(item: list[int], text: list[int]) -> tuple[int, int]:
    """The fewest word edits that turn ``item`` into a part of ``text``, and where that part ends.

    One bit per word of the item says whether the distance rises or falls there.
    """
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        where[word] |= 1 << i
    everything, last = (1 << len(item)) - 1, 1 << len(item) - 1
    rises, falls, distance = everything, 0, len(item)
    best = (distance, 0)
    for j, word in enumerate(text, 1):
        same = where.get(word, 0)
        level = ((same & rises) + rises ^ rises) | same | falls
        up, down = falls | everything & ~(level | rises), rises & level
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & everything, down << 1 & everything
        rises, falls = down | everything & ~(same | falls | up), up & (same | falls)
        best = min(best, (distance, j))
    return best


class Walk:
    """One repetition over the items that are long enough for walks."""

    def __init__(self, items: list[np.ndarray], steps: int, number: int, of: int):
        random = np.random.default_rng([steps, number])
        self.moves = random.integers(1 << 63, size=steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.sampled = np.zeros(steps, bool)
        self.sampled[random.choice(steps, (steps * 3 + 3) // 4, replace=False)] = True
        starts = [round((len(words) - steps) * number / max(1, of - 1)) for words in items]
        ends = np.cumsum([0, *map(len, items)])
        joined = np.concatenate([*items, np.zeros(steps, np.uint64)])
        self.seen: list[np.ndarray] = []
        _, hashes = self.run(joined, ends[:-1] + starts, learn=True)
        self.found: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, (hashed, start) in enumerate(zip(hashes.tolist(), starts, strict=True)):
            self.found[hashed].append((i, start))

    def run(self, words: np.ndarray, starts: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Walk from each start; those that no item can match end at the first sampled step that shows it."""
        at, hashes, sample = starts, np.zeros(len(starts), np.uint64), 0
        for move, sampled in zip(self.moves, self.sampled, strict=True):
            word = words[at]
            if sampled:
                hashes = mixed(hashes + word)
                short = hashes >> np.uint64(46)
                if learn:
                    self.seen.append(np.zeros(1 << 18, bool))
                    self.seen[-1][short] = True
                else:
                    like = np.flatnonzero(self.seen[sample][short])
                    starts, at, hashes, word = starts[like], at[like], hashes[like], word[like]
                sample += 1
            at = at + (word * move >> np.uint64(63)).astype(np.int64)
        return starts, hashes


class Parts:
    """All parts of ``length`` words that short items are cut into: item, first word and the part's words."""

    def __init__(self, parts: list[tuple[int, int, np.ndarray]], length: int):
        self.length = length
        self.seen = np.zeros(1 << 18, bool)
        self.found: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, start, words in parts:
            hashed = shingles(words, length)
            self.seen[hashed >> np.uint64(46)] = True
            self.found[int(hashed[0])].append((item, start))

    def run(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts where a part may stand, and the hashes of what stands there."""
        hashes = shingles(words, self.length)[starts]
        like = np.flatnonzero(self.seen[hashes >> np.uint64(46)])
        return starts[like], hashes[like]


class Items:
    """Benchmark items, ready to be found."""

    def __init__(self, items: list[tuple[int | None, str]], edits: float, recall: float):
        named = [(i, plain_words(np.frombuffer(text.lower().encode(), np.uint8))) for i, text in items]
        named = [(i, words) for i, words in named if len(words)]
        self.names = [i for i, _ in named]
        self.words = [words.tolist() for _, words in named]
        self.kinds = [set(words) for words in self.words]
        self.edits = edits
        long = [i for i, words in enumerate(self.words) if len(words) >= WALKED]
        count = repetitions(recall, edits, STEPS)
        self.walks: list[tuple[list[int], Walk | Parts]] = [
            (long, Walk([named[i][1] for i in long], STEPS, k, count)) for k in range(count) if long
        ]
        parts: dict[int, list[tuple[int, int, np.ndarray]]] = defaultdict(list)
        for i, (_, words) in enumerate(named):
            if len(words) < WALKED:
                start = 0
                for part in np.array_split(words, int(edits * len(words)) + 1):
                    parts[len(part)].append((i, start, part))
                    start += len(part)
        self.walks += [(list(range(len(named))), Parts(own, length)) for length, own in parts.items()]

    def find(self, texts: list[np.ndarray]) -> list[list[dict]]:
        """The items in each of several texts, given as rows of words."""
        out: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        ends = np.cumsum([0, *map(len, texts)])
        joined = np.concatenate([*texts, np.zeros(WALKED, np.uint64)])
        looked = set()
        for own, walk in self.walks:
            starts, hashes = walk.run(joined, np.arange(ends[-1]))
            within = np.searchsorted(ends, starts, "right") - 1
            for start, hashed, text in zip(starts.tolist(), hashes.tolist(), within.tolist(), strict=True):
                for i, inside in walk.found.get(hashed, ()):
                    item = own[i]
                    if (item, start - inside) in looked:
                        continue
                    looked.add((item, start - inside))
                    words = self.words[item]
                    most = int(self.edits * len(words))
                    first = max(int(ends[text]), start - inside - most)
                    part = joined[first : min(int(ends[text + 1]), start - inside + len(words) + most)]
                    part = part.tolist()
                    if len(self.kinds[item] - set(part)) > most:  # each missing word costs an edit
                        continue
                    distance, stop = edits_to_find(words, part)
                    if distance <= most:
                        place = max(0, first + stop - len(words) - int(ends[text]))
                        out[text][item] = min(out[text].get(item, (distance, place)), (distance, place))
        return [
            [
                {"item_id": self.names[i], "edits": d, "item_words": len(self.words[i]), "first_word": at}
                for i, (d, at) in sorted(found.items())
            ]
            for found in out
        ]


def items_in(text: str, items: Items) -> Column:
    """The items that occur in the text column named ``text``, as an array."""

    @F.arrow_udf(HIT)
    def find(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(
            pa.struct({"item_id": pa.int64(), "edits": pa.int32(), "item_words": pa.int32(), "first_word": pa.int32()})
        )
        for texts in parts:
            found: list[list[dict]] = []
            waiting: list[np.ndarray] = []
            words = 0
            for data in byte_arrays(texts):
                waiting.append(plain_words(data))
                words += len(waiting[-1])
                if words > TOGETHER:
                    found += items.find(waiting)
                    waiting, words = [], 0
            found += items.find(waiting)
            yield pa.array(found, kind)

    return find(F.lower(text))


def benchmark_items(
    benchmark: DataFrame, edits: float = 0.2, recall: float = 0.99, items_at_once: int = 20_000
) -> Iterator[Items]:
    """The items of ``benchmark`` (item_id, text), in blocks of a size that every task can hold."""
    rows = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks = max(1, -(-rows.count() // items_at_once))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block)
        yield Items([tuple(row) for row in part.orderBy("item_id", "text").collect()], edits, recall)


def contaminated(docs: DataFrame, benchmark: DataFrame, **how) -> DataFrame:
    """Per document and item that it holds: doc_id, item_id, edits, item_words and first_word."""
    found = [
        docs.select("doc_id", F.inline(items_in("text", items))) for items in benchmark_items(benchmark, **how)
    ]
    return reduce(DataFrame.union, found)


def clean_documents(docs: DataFrame, benchmark: DataFrame, **how) -> DataFrame:
    """The rows of ``docs`` that hold no item."""
    for items in benchmark_items(benchmark, **how):
        docs = docs.where(F.coalesce(F.size(items_in("text", items)), F.lit(0)) == 0)
    return docs
