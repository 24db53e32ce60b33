"""Byte-level BPE against the tokenizer library itself."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from orderflow.llm import bpe, jobs
from tests.llm.rows import ODD, documents


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def pieces(own: random.Random, count: int) -> str:
    """Made-up text of parts that are hard to split: white space, marks, rare scripts and any character."""
    hard = ["a", " the", "\n", " ", "é", "漢", "\x1c", " ", "<|endoftext|>", "<|", "'s", "aaaa", "12", "!!", "🤔"]
    anything = [chr(own.randrange(0xD800)), chr(own.randrange(0xE000, 0x110000))]
    return "".join(own.choices(hard + anything, k=count))


def test_ids_and_texts_equal_the_library(spark, tokenizer):
    own = random.Random(5)
    texts = [*ODD, "x" * 5_000, "<|endoftext|>", *(pieces(own, 25) for _ in range(400))]
    content = bpe.read_vocabulary()
    docs = documents(spark, texts).withColumnRenamed("lang", "decoded")
    rows = bpe.with_decoded(bpe.with_ids(docs, content), content).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == tokenizer.decode(expected, skip_special_tokens=False)


def test_long_words_merge_like_short_ones(tokenizer):
    known = bpe.vocabulary(bpe.read_vocabulary())
    own = random.Random(6)
    for count in (2, 3, 17, 255, 256, 257, 3_000):
        word = "".join(own.choices("etaoinshrdlu", k=count))
        expected = tokenizer.encode(word, add_special_tokens=False).ids
        assert known.merged_alone(word.encode()) == expected
        together = known.merged([word.encode()], 1 << max(count - 2, 0).bit_length())[0]
        assert [x for x in together.tolist() if x >= 0] == expected


def test_many_words_merge_in_parts_of_bounded_size(tokenizer, monkeypatch):
    known = bpe.Vocabulary(bpe.read_vocabulary())
    own = random.Random(8)
    text = " ".join("".join(own.choices("etaoinshrdlu", k=own.randint(1, 40))) for _ in range(2_000))
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    places, merged = [], known.merged
    monkeypatch.setattr(bpe, "PLACES", 1_000)
    monkeypatch.setattr(known, "merged", lambda words, width: places.append(len(words) * width) or merged(words, width))
    assert known.encode([text])[0].tolist() == expected
    assert max(places) <= 1_000


def test_ids_that_are_no_text_decode_like_the_library(spark, tokenizer):
    own = random.Random(7)
    rows = [(None,), ([],), *(([own.randrange(50_257) for _ in range(9)],) for _ in range(200))]
    found = bpe.with_decoded(spark.createDataFrame(rows, "ids array<int>"), bpe.read_vocabulary()).collect()
    assert [x.decoded for x in found] == [tokenizer.decode(x or [], skip_special_tokens=False) for (x,) in rows]


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.vocabulary(bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_digests_of_a_folder(spark, tmp_path, tokenizer):
    documents(spark, ODD).write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.encoded_documents(spark, str(tmp_path)).collect():
        ids = tokenizer.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((ODD[row.doc_id] or "").encode()).hexdigest()


def test_no_rows(spark):
    content = bpe.read_vocabulary()
    assert bpe.with_decoded(bpe.with_ids(documents(spark, []), content), content).collect() == []
