"""Byte-level BPE: texts to token ids and back.

A text is split into words as the vocabulary's own library splits it, and every word
into bytes.  A segment tree over the ranks of neighbouring pairs then finds the merges:
each node holds the least (rank, place) below it, so the root names the leftmost pair of
the lowest rank.  Merging it changes three pairs, each a walk from leaf to root, so a word
of n bytes costs n log n steps, however long it is.  The trees of many words grow and
merge together, and words that come again are looked up.

Edge cases: a null or empty text has no tokens, and a null array of ids gives an empty text;
the strings of added tokens (such as end-of-text marks) are one token wherever they stand in
a text; ids without a token raise an error; bytes that are no UTF-8 decode to U+FFFD; other
columns stay as they are, but ``ids`` and ``decoded`` are replaced.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from orderflow.llm.tokens import CUT

#: How byte-level vocabularies split a text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NO_PAIR = (1 << 63) - 1
#: Words encoded together, and how many may be remembered with their ids.
TOGETHER, REMEMBERED = 200_000, 200_000
#: Places for bytes in the words that are merged at the same time; bounds the memory for their trees.
PLACES = 1 << 16
#: From this many bytes on, words merge one by one.
LONG = 256
#: Longer texts are split in pieces, only where a letter or digit meets a space or line feed.
PIECE = 1 << 20
#: Ends a text in a row of words; its id is -1.
END = ""


@cache
def _characters() -> str:
    """The character that stands for each byte in a vocabulary: itself if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return "".join(chr(byte if byte in visible else next(rest)) for byte in range(256))


@cache
def _unsettled() -> re.Pattern:
    """Characters on whose class versions of Unicode may disagree: those unassigned, and all from U+10000 on."""
    unassigned = "".join(re.escape(chr(c)) for c in range(1 << 16) if unicodedata.category(chr(c)) == "Cn")
    return re.compile(f"[{unassigned}{chr(1 << 16)}-{chr(sys.maxunicode)}]")


class Vocabulary:
    """Tokens and merges of a tokenizer file's content, and the ids of words met before."""

    def __init__(self, content: bytes):
        told = json.loads(content)
        model, split, added = told["model"], told["pre_tokenizer"] or {}, told["added_tokens"]
        plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        changed = [told["normalizer"], told["post_processor"], model["ignore_merges"]]
        stripped = [x[key] for x in added for key in ("single_word", "lstrip", "rstrip")]
        if not plain or any(changed) or any(stripped):
            raise ValueError("not a plain byte-level BPE vocabulary")
        ids: dict[str, int] = model["vocab"]
        self.of_byte = np.array([ids[char] for char in _characters()])
        pairs = np.array([ids[left] << 32 | ids[right] for left, right in model["merges"]])
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.made = np.array([ids[left + right] for left, right in model["merges"]])
        self.rank_of = dict(zip(pairs.tolist(), range(len(pairs)), strict=True))
        self.marks = {x["content"]: x["id"] for x in added}
        longest_first = sorted(map(re.escape, self.marks), key=len, reverse=True)
        self.mark = re.compile("(" + "|".join(longest_first) + ")") if added else None
        byte_of = {char: byte for byte, char in enumerate(_characters())}
        self.content = {i: bytes(byte_of[char] for char in token) for token, i in ids.items()}
        self.content |= {i: token.encode() for token, i in self.marks.items()}
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> Iterator[str]:
        for i, part in enumerate(self.mark.split(text) if self.mark else [text]):
            if i % 2:
                yield part
                continue
            start = 0
            while start < len(part):
                cut = CUT.search(part, start + PIECE)
                stop = cut.start() if cut else len(part)
                piece = part[start:stop]
                if piece.isascii() or not _unsettled().search(piece):
                    yield from WORDS.findall(piece)
                else:
                    yield from (piece[i:j] for _, (i, j) in self.split.pre_tokenize_str(piece))
                start = stop
        yield END

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts and the last one ends."""
        found = []
        for words in batched(chain.from_iterable(map(self.words, texts)), TOGETHER):
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known |= {word: np.int32(i).tobytes() for word, i in {END: -1, **self.marks}.items()}
            self.learn(set(words) - self.known.keys())
            found.append(b"".join(map(self.known.__getitem__, words)))
        ids = np.frombuffer(b"".join(found), np.int32)
        ends = np.flatnonzero(ids < 0)
        return ids[ids >= 0], np.append(0, ends - np.arange(len(ends)))

    def learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``, merged together with those of about the same length."""
        alike = defaultdict(list)
        for word in words:
            encoded = word.encode()
            if len(encoded) >= LONG:
                self.known[word] = np.array(self.merged_alone(encoded), np.int32).tobytes()
                continue
            alike[max(len(encoded) - 2, 0).bit_length()].append((word, encoded))
        parts = ((height, part) for height, group in alike.items() for part in batched(group, PLACES >> height))
        for height, group in parts:
            ids = self.merged([encoded for _, encoded in group], 1 << height)
            left = ids >= 0
            content = ids[left].astype(np.int32).tobytes()
            ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
            self.known.update(zip((word for word, _ in group), map(content.__getitem__, map(slice, [0, *ends], ends))))

    def merged(self, words: list[bytes], width: int) -> np.ndarray:
        """A row for each word of at most ``width`` + 1 bytes: the tokens left when no pair can merge, else -1."""
        count, places = len(words), width + 2
        lengths = np.array([*map(len, words)])
        ids = np.full((count, places), -1)
        data = np.frombuffer(b"".join(words), np.uint8)
        ids[np.arange(places) < lengths[:, None]] = self.of_byte[data]
        after = np.tile(np.arange(1, places + 1), (count, 1))
        before = np.tile(np.arange(-1, places - 1), (count, 1))
        tree = np.full((count, 2 * width), NO_PAIR)
        tree[:, width:] = self.keys(ids[:, :width], ids[:, 1 : width + 1], np.arange(width))
        for node in (1 << np.arange(width.bit_length() - 1))[::-1]:
            tree[:, node : 2 * node] = tree[:, 2 * node : 4 * node].reshape(count, node, 2).min(axis=2)
        row = np.arange(count)
        while len(row := row[tree[row, 1] != NO_PAIR]):
            rank, place = tree[row, 1] >> 32, tree[row, 1] & 0xFFFF_FFFF
            gone, earlier = after[row, place], before[row, place]
            later = after[row, gone]
            ids[row, place], ids[row, gone] = self.made[rank], -1
            after[row, place], before[row, later] = later, place
            earlier = np.where(earlier < 0, place, earlier)
            changed = np.stack([gone, earlier, place])
            follower = after[row, changed]
            keys = self.keys(ids[row, changed], ids[row, follower], changed)
            # The last place has no leaf: it writes back that of the place before, which may then be set anew.
            node = width + np.minimum(changed, width - 1)
            tree[row, node] = np.where(changed < width, keys, tree[row, node])
            while node[0, 0] > 1:
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        return ids

    def merged_alone(self, word: bytes) -> list[int]:
        """As ``merged``, for one long word."""
        count, width = len(word), 1 << (len(word) - 2).bit_length()
        ids = self.of_byte[list(word)]
        tree = [NO_PAIR] * width + self.keys(ids[:-1], ids[1:], np.arange(count - 1)).tolist()
        tree += [NO_PAIR] * (2 * width - len(tree))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        ids, made = [*ids.tolist(), -1], self.made.tolist()
        after, before = [*range(1, count + 1)], [*range(-1, count)]
        while tree[1] != NO_PAIR:
            rank, place = tree[1] >> 32, tree[1] & 0xFFFF_FFFF
            gone, earlier = after[place], before[place]
            later = after[gone]
            ids[place], ids[gone], after[place], before[later] = made[rank], -1, later, place
            for changed in (gone, earlier, place):
                if 0 <= changed < count - 1:
                    rank = self.rank_of.get(ids[changed] << 32 | ids[after[changed]]) if changed != gone else None
                    node = width + changed
                    tree[node] = NO_PAIR if rank is None else rank << 32 | changed
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [x for x in ids if x >= 0]

    def keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of each pair of tokens in one number, or NO_PAIR."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        mergeable = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(mergeable, self.ranks[at] << 32 | place, NO_PAIR)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.content.__getitem__, ids.tolist())).decode(errors="replace")


@cache
def vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def read_vocabulary(path: str | None = None) -> bytes:
    """A tokenizer file's content; by default the 50k byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def with_ids(docs: DataFrame, content: bytes) -> DataFrame:
    """``docs`` with ``ids``, the tokens of ``text``."""

    @F.arrow_udf("array<int>")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary(content)
        for texts in parts:
            ids, ends = known.encode(text.as_py() or "" for text in texts)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    return docs.withColumn("ids", encode("text"))


def with_decoded(tokens: DataFrame, content: bytes) -> DataFrame:
    """``tokens`` with ``decoded``, the text of ``ids``."""

    @F.arrow_udf("string")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary(content)
        for rows in parts:
            yield pa.array([known.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in rows], pa.string())

    return tokens.withColumn("decoded", decode("ids"))
