"""Token counts that follow edits without encoding a document anew.

A document is cut into leaves of about ``LEAF`` characters, only where a letter or
digit meets a space or line feed.  No token crosses such a place, and what stands
on one side does not change how the other is encoded, so a document has as many
tokens as its leaves.  A segment tree holds the characters and tokens of every
leaf and of every pair of branches.

An edit goes down the tree to the leaves that it touches.  They are encoded anew,
with a neighbour where the edit destroyed the cut between them, and the sums
above them are corrected.

Edge cases: a null text counts as empty; null edits, or null fields of one, do
nothing; positions are clipped to the text; edits apply one after another, each to
the text that the one before left; text without a place to cut is one leaf.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = 1024
CUT = re.compile(r"(?<=[^\W_])(?=[ \n])")
#: How this family of byte-pair vocabularies splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITED = f"struct<text:string,tree:{TREE},encoded_chars:long>"


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content: lines of a token in base 64 and its rank."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def cut(text: str) -> list[str]:
    """``text`` in leaves."""
    leaves, start = [], 0
    while len(text) - start > LEAF and (place := CUT.search(text, start + LEAF)):
        leaves.append(text[start : place.start()])
        start = place.start()
    return [*leaves, text[start:]]


class TokenTree:
    """A document's leaves, and sums over them: node 1 is the root, i has the branches 2i and 2i + 1."""

    def __init__(self, encode: tiktoken.Encoding, leaves: list[str], chars: list[int] | None, tokens: list[int] | None):
        self.encode, self.encoded_chars = encode, 0
        self.leaves = leaves
        if chars is None:
            self.grow([self.count(leaf) for leaf in leaves])
        else:
            self.chars, self.tokens = chars, tokens

    @classmethod
    def stored(cls, encode: tiktoken.Encoding, text: str, chars: list[int], tokens: list[int]) -> TokenTree:
        leaves, start = [], 0
        for length in chars[len(chars) // 2 :]:
            leaves.append(text[start : start + length])
            start += length
        return cls(encode, leaves, chars, tokens)

    def count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(self.encode.encode_ordinary(text))

    def grow(self, counts: list[int]) -> None:
        """New sums for the leaves, whose token counts are known."""
        width = 1 << (len(self.leaves) - 1).bit_length()
        self.leaves += [""] * (width - len(self.leaves))
        self.chars = [0] * width + [len(leaf) for leaf in self.leaves]
        self.tokens = [0] * width + counts + [0] * (width - len(counts))
        for node in range(width - 1, 0, -1):
            self.add_up(node)

    def add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds character ``place``, and where it starts."""
        node, start = 1, 0
        while node < len(self.leaves):
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - len(self.leaves), start

    def edit(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in the place of the characters from ``start`` up to ``stop``."""
        start = min(max(0, start), self.chars[1])
        stop = min(max(start, stop), self.chars[1])
        first, begins = self.leaf_at(start)
        last, _ = self.leaf_at(max(start, stop - 1))
        old = "".join(self.leaves[first : last + 1])
        text = old[: start - begins] + new + old[stop - begins :]
        # A cut holds if a letter or digit is before it and a space or line feed after.
        while first and not (self.leaves[first - 1][-1:].isalnum() and text[:1] in (" ", "\n")):
            first -= 1
            text = self.leaves[first] + text
        while any(self.leaves[last + 1 :]) and not (text[-1:].isalnum() and self.leaves[last + 1][:1] in (" ", "\n")):
            last += 1
            text += self.leaves[last]
        width = len(self.leaves)
        if len(text) > 4 * LEAF * (last - first + 1):
            parts = cut(text)
            counts = self.tokens[width : width + first] + [self.count(x) for x in parts] + self.tokens[width + last + 1 :]
            self.leaves[first : last + 1] = parts
            self.grow(counts)
            return
        self.leaves[first : last + 1] = [text] + [""] * (last - first)
        for i in range(first, last + 1):
            self.chars[width + i] = len(self.leaves[i])
            self.tokens[width + i] = self.count(self.leaves[i]) if self.leaves[i] else 0
        low, high = (width + first) // 2, (width + last) // 2
        while low:
            for node in range(low, high + 1):
                self.add_up(node)
            low, high = low // 2, high // 2


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary's rank file; by default the 50k byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def with_token_tree(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``tree`` and ``n_tokens``."""

    @F.arrow_udf(TREE)
    def build(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoding(ranks)
        for texts in parts:
            trees = [TokenTree(encode, cut(x.as_py() or ""), None, None) for x in texts]
            yield _trees(trees)

    return docs.withColumn("tree", build("text")).withColumn("n_tokens", F.col("tree.tokens")[1])


def with_edits(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Apply the ``edits`` of each row, an array of (start, stop, text), to its text, tree and n_tokens.

    ``encoded_chars`` tells how many characters had to be encoded for that.
    """

    @F.arrow_udf(EDITED)
    def apply(parts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encode = encoding(ranks)
        for texts, trees, edits in parts:
            done = []
            for text, tree, changes in zip(texts, trees, edits, strict=True):
                own = TokenTree.stored(encode, text.as_py() or "", **tree.as_py())
                for change in changes.as_py() or []:
                    if change and None not in change.values():
                        own.edit(change["start"], change["stop"], change["text"])
                done.append(own)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(["".join(x.leaves) for x in done], pa.string()),
                    _trees(done),
                    pa.array([x.encoded_chars for x in done], pa.int64()),
                ],
                names=["text", "tree", "encoded_chars"],
            )

    return (
        docs.withColumn("_done", apply("text", "tree", "edits"))
        .withColumns({name: F.col(f"_done.{name}") for name in ("text", "tree", "encoded_chars")})
        .withColumn("n_tokens", F.col("tree.tokens")[1])
        .drop("_done")
    )


def _trees(trees: list[TokenTree]) -> pa.Array:
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array([x.chars for x in trees], kind), pa.array([x.tokens for x in trees], kind)], names=["chars", "tokens"]
    )
