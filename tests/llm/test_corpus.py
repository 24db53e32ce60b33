"""Corpus operators against plain versions of the same rules, and on odd rows."""

from __future__ import annotations

import gzip
import hashlib
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderflow.llm import decontaminate, exact, graph, language, links, mixing, near, repeats, shards, tokens, warc
from tests.llm.rows import DOCS, ODD, documents, words


def test_exact_duplicates_with_and_without_fingerprint_collisions(spark):
    texts = [*ODD, *[f"text {i % 7}" for i in range(60)]]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    expected = {
        (i, max(own), len(own), i == max(own), hashlib.sha256(text.encode()).hexdigest())
        for text, own in groups.items()
        for i in own
    }
    for prime in (exact.PRIME, 3):
        assert {tuple(r) for r in exact.exact_duplicates(documents(spark, texts), prime).collect()} == expected


def test_fingerprints_of_pieces_combine():
    data = np.random.default_rng(1).integers(256, size=200_000, dtype=np.uint8)
    base = exact.BASES[:1]
    tables = [exact.powers(base[0], exact.CHUNK, exact.PRIME)]
    whole, left, right = (exact.fingerprint(x, tables, base) for x in (data, data[:70_001], data[70_001:]))
    assert whole == exact.join_hashes(left, right, len(data) - 70_001, base[0])


def brute_targets(sizes: dict, most: int = 3) -> dict:
    """Share the total by weight, capping and sharing again until nothing is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in order if s not in fixed]
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: float(most * sizes[s]) for s in free if share[s] > most * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def test_mix_meets_every_target(spark):
    own = random.Random(3)
    sources = [own.choice(["a"] * 9 + ["b", "c", "d", None]) for _ in range(300)]
    texts = [" ".join(words(i, own.randint(0, 60))) for i in range(299)] + [None]
    docs = documents(spark, texts, sources)
    rows = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert len(rows) == 300 and target == pytest.approx(brute_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words_of = mixed.groupBy("source").agg(F.sum(mixing.word_count("text"))).collect()
    assert dict(map(tuple, words_of)) == {s: n for s, n in taken.items() if n}


def test_mix_cuts_a_long_document_after_the_right_word(spark):
    long = "\n".join(f" word{i}" for i in range(30_000))
    rows = mixing.mixed_documents(documents(spark, [long, long, long], ["a", "b", "c"])).collect()
    words_of = Counter()
    for r in rows:
        assert long.startswith(r.text)
        words_of[r.source] += len(r.text.split())
    assert words_of == {"a": 15_000, "b": 30_000, "c": 45_000}


def test_corpus_mix_keeps_documents_whole(spark):
    texts = [" ".join(words(i, 50 + i)) for i in range(60)]
    docs = documents(spark, texts, [["a", "b", "c"][i % 3] for i in range(60)])
    target = {r.source: r.target for r in mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()}
    taken = Counter()
    for r in corpus_pipeline.mix_sources(spark, docs, "").collect():
        assert r.text == texts[r.doc_id]
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - target[s]) <= 55 for s in "abc")


def test_differencing_balances_and_keeps_equal_texts_together(spark):
    sizes = np.random.default_rng(2).integers(1, 1000, size=500)
    loads = np.bincount(shards.difference(sizes, 7), weights=sizes, minlength=7)
    assert loads.max() - loads.min() <= 2
    assert sorted(shards.difference(np.array([8, 7, 6, 5, 4]), 2).tolist()) in ([0, 0, 0, 1, 1], [0, 0, 1, 1, 1])
    texts = [*ODD, *["copy " * 50] * 200, *[" ".join(words(i, 20)) for i in range(200)]]
    rows = shards.balanced_shards(documents(spark, texts), shards=5).collect()
    by_text, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        by_text[text].add(r.shard)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(len(own) == 1 for own in by_text.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_components(spark):
    pairs = [(i, i + 1) for i in range(0, 30)] + [(100, 90), (90, 95), (7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, graph.components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(31)} | {90: 90, 95: 90, 100: 90} | {200: 200, 201: 200}


def edited(text: list[str], share: float, seed: int) -> list[str]:
    own = random.Random(seed)
    return [f"new{own.randrange(10**6)}" if own.random() < share else word for word in text]


def test_near_duplicates_are_found_and_others_left_alone(spark):
    texts = [" ".join(words(i, 300)) for i in range(40)]
    copies = [" ".join(edited(words(i, 300), 0.01, i)) for i in range(40)]
    alike = [" ".join(edited(words(7, 300), 0.008, 100 + i)) for i in range(120)]
    docs = [*texts, *copies, *alike, *ODD]
    rows = {r.doc_id: r for r in near.near_duplicates(documents(spark, docs)).collect()}
    hashes = [near.word_hashes(np.frombuffer((t or "").lower().encode(), np.uint8)) for t in docs]
    for i in range(40):
        assert rows[i].class_id == i
        if near.aligned_share(hashes[i], hashes[40 + i], 0.8) >= 0.8:
            assert rows[40 + i].class_id == i
    assert sum(rows[80 + i].class_id == 7 for i in range(120)) >= 118
    odd = [rows[200 + i].class_id for i in range(len(ODD))]
    assert odd == [200, 200, 200, 203, 203, 205, 206, 206, 208, 200]
    assert sum(r.kept for r in rows.values()) == len({r.class_id for r in rows.values()})


def test_nine_in_ten_of_all_similar_pairs_are_linked(spark):
    own = random.Random(9)
    texts = []
    for i in range(60):
        original = words(5_000 + i, own.choice([12, 25, 60, 300, 900]))
        texts += [" ".join(edited(original, share, own.randrange(10**6))) for share in (0, 0.04, 0.08, 0.11)]
    hashes = [near.word_hashes(np.frombuffer(t.encode(), np.uint8)) for t in texts]
    every = [(i, j) for j in range(len(texts)) for i in range(j)]
    similar = [(i, j) for i, j in every if near.aligned_share(hashes[i], hashes[j], 0.8) >= 0.8]
    found = {r.doc_id: r.class_id for r in near.near_duplicates(documents(spark, texts)).collect()}
    assert sum(found[i] == found[j] for i, j in similar) >= 0.9 * len(similar)
    assert all(found[i] // 4 == i // 4 for i in found)


def test_few_pairs_are_made_of_many_texts_that_are_not_quite_alike(spark):
    original = words(77, 150)
    texts = [" ".join(edited(original, 0.12, i)) for i in range(100)]
    texts += [f"{text} end" for text in texts[:20]]
    hashes = [near.word_hashes(np.frombuffer(t.encode(), np.uint8)).astype(np.uint32) for t in texts]
    similar = {(i, j) for j in range(len(texts)) for i in range(j) if near.aligned_share(hashes[i], hashes[j], 0.8) >= 0.8}
    members = spark.createDataFrame(
        [(i, len(own), bucket, i) for i, own in enumerate(hashes) for bucket in (5, 6)], "node long, size int, bucket long, root long")
    stored = spark.createDataFrame([(i, own.tobytes()) for i, own in enumerate(hashes)], "node long, words binary")
    pairs = [tuple(sorted(r)) for r in near._between_classes(members, stored, 0.8).collect()]
    assert len(pairs) == len(set(pairs)) and similar <= set(pairs)
    assert len(similar) >= 20 and len(pairs) < 400


def test_one_row_of_each_class_stays_whatever_its_doc_id(spark):
    first, second, third, fourth, fifth = (" ".join(words(3000 + i, 200)) for i in range(5))
    rows = [(None, first), (4, first + " end"), (3, first), (None, second), (None, second + " end"), (5, third), (5, third)]
    rows += [(5, fourth), (None, fifth)]
    docs = spark.createDataFrame([(i, text, "en", "a", 0) for i, text in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 5 and {(3, first), (5, third), (5, fourth), (None, fifth)} < set(kept)
    found = near.near_duplicates(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == 5
    assert sorted(r.class_size for r in found) == [1, 1, 2, 2, 2, 2, 3, 3, 3]
    assert [r.class_id for r in found if r.class_size == 3] == [3, 3, 3]


def test_near_copies_meet_when_only_one_repeats_a_run():
    for i in range(40):
        text = words(i, 200)
        sketches = [
            near.order_minhash(near.shingles(near.word_hashes(np.frombuffer(" ".join(x).encode(), np.uint8))))
            for x in (text, [*text, *text[:5]])
        ]
        assert np.intersect1d(*sketches).size


def test_alignment_within_the_band_is_the_longest_common_subsequence():
    own = random.Random(4)
    for _ in range(200):
        a = [own.randrange(30) for _ in range(own.randint(1, 40))]
        b = [x for x in a if own.random() > 0.06]
        b.insert(own.randint(0, len(b)), 99)
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        share = table[-1][-1] / (len(a) + len(b) - table[-1][-1])
        got = near.aligned_share(np.array(a, np.uint64), np.array(b, np.uint64), 0.8)
        assert got == pytest.approx(share) if share >= 0.8 else got < 0.8


def test_repeated_strings_match_brute_force(spark):
    own = random.Random(5)
    passage = " ".join(words(999, 110))
    texts = [" ".join(words(i, own.randint(50, 200))) for i in range(30)]
    texts += [" ".join(words(50 + i, 30)) + passage[own.randint(0, 60) :] + " ".join(words(80 + i, 30)) for i in range(20)]
    texts += [texts[0], texts[1][:700] + " cut", "ab" * 600, "word " * 300, *ODD[:-2], None]
    data = [(text or "").encode() for text in texts]
    seen = Counter(x[i : i + 400] for x in data for i in range(len(x) - 399))
    expected = {}
    for doc, x in enumerate(data):
        gone = np.zeros(len(x), bool)
        for i in range(len(x) - 399):
            if seen[x[i : i + 400]] > 1:
                gone[i : i + 400] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[doc] = (len(x), int(gone.sum()), spans, np.frombuffer(x, np.uint8)[~gone].tobytes())
    rows = repeats.without_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


def test_multikey_order_sorts_by_all_keys():
    keys = [np.random.default_rng(i).integers(4, size=500) for i in range(4)]
    assert [tuple(k[i] for k in keys) for i in repeats.multikey_order(keys)] == sorted(zip(*keys, strict=True))


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx", "dd": "aeioukys"}
    own = random.Random(6)
    rows = []
    for i in range(400):
        lang = own.choice(list(letters))
        text = " ".join("".join(own.choices(letters[lang], k=5)) for _ in range(20))
        rows.append((i, text.upper() if i % 5 == 0 else text, lang, "s", 0))
    docs = spark.createDataFrame(rows, DOCS)
    model = language.learn(docs.where("doc_id < 300"))
    found = language.with_language(docs.where("doc_id >= 300"), model).collect()
    assert len(found) == 100 and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    odd = [r.lang_pred for r in language.with_language(documents(spark, [None, "", "12 !?"]), model).collect()]
    assert odd == ["und"] * 3
    nothing = language.learn(docs.where("false"))
    assert {r.lang_pred for r in language.with_language(docs, nothing).collect()} == {"und"}


def test_corpus_without_labels_keeps_all_that_have_a_letter(spark):
    docs = documents(spark, ["some text", "другой текст", "12 !?", "", None]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_edited_benchmark_items_are_found(spark):
    items = [(i, " ".join(words(1000 + i, 15 + i % 40))) for i in range(60)] + [(None, "short one"), (61, None)]
    texts, planted = [], set()
    for i, (_, text) in enumerate(items[:60]):
        body = edited(text.split(), 0.05, i)
        texts.append(" ".join(words(i, 150)) + "\n" + " ".join(body).upper() + ", " + " ".join(words(i + 500, 150)))
        if sum(a != b for a, b in zip(text.split(), body, strict=True)) <= len(body) // 5:
            planted.add((i, i))
    docs = documents(spark, [*texts, *[" ".join(words(i + 2000, 300)) for i in range(60)], *ODD])
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, bench).collect()}
    assert found <= planted and len(found) >= 0.97 * len(planted)
    clean = decontaminate.clean_documents(docs, bench)
    assert clean.columns == docs.columns and clean.count() == docs.count() - len({doc for doc, _ in found})


def test_short_items_are_found_at_the_edit_limit():
    own = random.Random(8)
    for length in range(5, 21):
        items = [[f"item{i}word{j}" for j in range(length)] for i in range(300)]
        bench = decontaminate.Items([(i, " ".join(item)) for i, item in enumerate(items)], 0.2, 0.99)
        texts = []
        for item in items:
            edits = own.sample(range(length), length // 5)
            body = [f"new{own.randrange(10**6)}" if j in edits else word for j, word in enumerate(item)]
            texts.append(" ".join([*words(own.randrange(10**6), 10), *body, *words(own.randrange(10**6), 10)]))
        found = bench.find([decontaminate.plain_words(np.frombuffer(text.encode(), np.uint8)) for text in texts])
        assert sum([hit["item_id"] for hit in hits] == [i] for i, hits in enumerate(found)) >= 0.99 * len(items)


def test_token_counts_follow_edits(spark):
    ranks = tokens.read_ranks()
    encode = tokens.encoding(ranks)
    texts = [*ODD, " ".join(words(1, 3000)), "nospace" * 2000]
    changes = [(5, 9, " and"), (0, 0, "\n\n"), (10**6, 10**6, "!"), (3, 2500, ""), (40, 41, " x" * 6000), (7, 7, None)]
    edits = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("stop"), F.lit(c).alias("text")) for a, b, c in changes])
    counted = tokens.with_token_tree(documents(spark, texts).withColumn("edits", edits), ranks)
    for r in counted.collect():
        assert r.n_tokens == len(encode.encode_ordinary(texts[r.doc_id] or ""))
    for r in tokens.with_edits(counted, ranks).collect():
        text = texts[r.doc_id] or ""
        for start, stop, new in changes[:-1]:
            text = text[:start] + new + text[max(start, stop) :]
        assert r.text == text and r.n_tokens == len(encode.encode_ordinary(text))


def test_trust_and_distrust_follow_links(spark):
    rules = [links.Rule("good.org/", "allow"), links.Rule("bad.com/", "block"), links.Rule("good.org/x/", "block")]
    link = '<a href="http://{}/">l</a>'
    pages = [
        (1, "http://GOOD.org/a?q#f", link.format("friend.net")),
        (2, "https://bad.com/", None),
        (3, "http://farm.net/1", link.format("bad.com") + "<A class=x HREF='//BAD.com/y'>"),
        (4, "http://friend.net/p", ""),
        (5, "http://sub.good.org/x/1", ""),
        (6, None, "x"),
        (7, "no url", "x"),
        (8, "http://alone.example/q#f", "x"),
    ]
    rows = {r.page_id: r for r in links.judged_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {i: r.verdict for i, r in rows.items()} == {
        1: "allow", 2: "block", 3: "block", 4: "allow", 5: "block", 6: "allow", 7: "allow", 8: "allow"
    }
    assert (rows[1].host, rows[1].path, rows[1].rule) == ("good.org", "/a", "good.org/")
    assert (rows[6].host, rows[6].path, rows[7].host, rows[5].rule) == ("", "", "", "good.org/x/")


def test_derivatives_link_to_their_source(spark):
    page = b"<html lang=en><head><title>T &amp; t</title></head><body><p>One<p>two &lt; <b>three</b><script>no</script></body>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.b/\r\nWARC-Payload-Digest: sha1:X\r\nContent-Length: {}\r\n\r\n"
    records = [head.format(kind, len(http)).encode() + http + b"\r\n\r\n" for kind in ("response", "request")]
    df = spark.createDataFrame([(1, bytearray(records[0])), (2, bytearray(records[1])), (3, None), (4, bytearray(b"junk"))], "page_id long, record binary")
    rows = warc.derivatives(df).collect()
    assert [(r.page_id, r.warc_type, r.refers_to) for r in rows] == [(1, "metadata", "<urn:uuid:1>"), (1, "conversion", "<urn:uuid:1>")]
    assert rows[1].content == "One\ntwo < three" and "title: T & t\r\n" in rows[0].content
    for r in rows:
        _, named, rest = warc.headers(bytes(r.record))
        block = rest[: int(named["content-length"])]
        assert block.decode() == r.content and rest[len(block) :] == b"\r\n\r\n"
        assert named["warc-payload-digest"] == "sha1:X" and named["warc-block-digest"] == warc.digest(block)


def test_encoded_responses_are_read():
    page = "<html><body><p>One<p>zwei é</body></html>".encode()
    packed = gzip.compress(page[:20]) + gzip.compress(page[20:])
    chunked = b"".join(b"%x;a=b\r\n%s\r\n" % (len(x), x) for x in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    bodies = [
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page),
        ("Content-Encoding: deflate", zlib.compress(page)),
        ("Content-Encoding: deflate", zlib.compress(page, wbits=-15)),
        ("Content-Encoding: br", pa.compress(page, "brotli", asbytes=True)),
        ("Content-Encoding: zstd", pa.compress(page, "zstd", asbytes=True)),
    ]
    for encoding, body in bodies:
        http = f"HTTP/1.1 200 OK\r\nLink: <a>\r\nLink: <b>\r\n{encoding}\r\n\r\n".encode() + body
        about, text = warc.derive(b"WARC/1.0\r\nWARC-Type: response\r\n\r\n" + http)
        assert text["content"] == "One\nzwei é"
        assert "http-link: <a>\r\nhttp-link: <b>\r\n" in about["content"]
        assert f"WARC-Payload-Digest: {warc.digest(body)}\r\n".encode() in text["record"]


def test_empty_tables_and_extra_columns(spark):
    empty = documents(spark, ["x"]).where("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    for found in (
        exact.exact_duplicates(empty), near.near_duplicates(empty), mixing.mix(empty), mixing.mixed_documents(empty),
        repeats.without_repeats(empty), shards.balanced_shards(empty), decontaminate.contaminated(empty, bench),
    ):
        assert found.count() == 0
    wide = documents(spark, ODD).withColumns({c: F.lit("clash") for c in ("size", "key", "node", "shard", "group", "bin", "target")})
    assert exact.exact_duplicates(wide).count() == near.near_duplicates(wide).count() == len(ODD)
    assert mixing.mix(wide).count() == repeats.without_repeats(wide).count() == shards.balanced_shards(wide).count() == len(ODD)
    assert shards.sharded_documents(wide).count() == len(ODD) and mixing.mixed_documents(wide).columns == wide.columns


def test_broken_pages_take_no_longer_than_others():
    """Made-up pages of tags that never end."""
    start = time.monotonic()
    for tag in ("<a ", "<!--", "<p ", "<head ", "<title>", "<script>", "<html "):
        page = tag * 30_000
        warc.visible_text(page)
        for pattern in (warc.TITLE, warc.LANGUAGE, warc.LINKS):
            pattern.findall(page)
    assert time.monotonic() - start < 5
    assert warc.visible_text("<head><title>x</title></head><p>a<!-- b --> c</p>d < e<script>f") == "a c\nd < e"


def test_more_shards_than_bundles_all_get_rows(spark):
    docs = documents(spark, [f"text {i}" for i in range(900)])
    assert shards.balanced_shards(docs, shards=300).select("shard").distinct().count() == 300


def test_language_columns_of_the_input_are_kept_by_the_pipeline(spark):
    docs = documents(spark, ["the cat sat on the mat and the dog", "der Hund und die Katze sind auf der Matte"])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") == 0, "en").otherwise("de"))
    docs = docs.withColumns({"score": F.lit("own"), "lang_pred": F.lit(1), "ambiguous": F.lit("no")})
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert [(x.score, x.lang_pred, x.ambiguous) for x in kept.collect()] == [("own", 1, "no")] * 2
