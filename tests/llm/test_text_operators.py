"""Text operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from metroscope.llm import (
    archive, decontaminate, extraction, license_scan, line_dedup, mixture, quality, sharding, simhash, token_store,
)
from metroscope.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, bits string"
ODD = [None, "", " \n\t", "one", "Ab,c ab\x1fc", "ß é 漢字  x", "a " * 3000, "x" * 5000, "same line\nsame line\n\nsame line"]


def _texts():
    """Invented sentences with exact copies, near copies and repeated lines."""
    pick = random.Random(5)
    words = [f"{a}{b}" for a in "the of lo mi ra su ten".split() for b in ("", "na", "ri", "tos", "vel")]
    texts = list(ODD)
    for _ in range(60):
        lines = [" ".join(pick.choices(words, k=pick.randint(3, 30))) for _ in range(pick.randint(1, 6))]
        texts.append("\n".join([*lines, "All rights reserved"]))
    texts += texts[20:24] + [t + " end" for t in texts[30:40]]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 12}", None, 1, "x") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Columns named like the operators' own must not disturb them."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_equal_a_plain_count(docs, rows, none):
    got = {r.doc_id: r for r in quality.with_quality(docs).collect()}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        grams = Counter(zip(words, words[1:], words[2:]))
        hit = {i + j for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        assert (got[i].n_words, got[i].n_repeat_words, got[i].n_dup_lines) == (len(words), len(hit), len(lines) - len(set(lines)))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    assert quality.with_quality(none).count() == 0


def test_long_texts_and_other_languages_are_kept(spark):
    plain = " ".join(f"слово{i}" for i in range(60))
    frame = spark.createDataFrame([(1, plain, "ru"), (2, plain, "en-GB"), (3, plain, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(frame).collect()} == {1}
    assert {r.doc_id for r in quality.with_quality(frame).where("kept").collect()} == {1}
    measures = dict.fromkeys(quality.MEASURES, 0) | {"n_words": 2_000_000, "word_chars": 9_000_000, "n_stop_words": 9, "n_lines": 9, "_lang": "en"}
    assert spark.createDataFrame([measures]).select(quality.verdict()).first()[0]


def test_shared_lines_go_and_others_stay(docs, rows, none):
    sites = defaultdict(set)
    for _, text, _, source, *_ in rows:
        for line in (text or "").split("\n") if text is not None else []:
            sites[line.strip(" \t\n\x0b\f\r")].add(source or "")
    want = {i: None if t is None else "\n".join(x for x in t.split("\n") if not x.strip(" \t\n\x0b\f\r") or len(sites[x.strip(" \t\n\x0b\f\r")]) < 8)
            for i, t, *_ in rows}
    assert {r.doc_id: r.text for r in line_dedup.remove_shared_lines(docs, min_sites=8).collect()} == want
    assert line_dedup.remove_shared_lines(none).count() == 0


def test_shards_are_even_and_slots_gapless(docs, rows, none):
    got = sharding.shard_documents(docs, n_shards=5).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    by = defaultdict(list)
    for r in got:
        by[r.shard].append(r)
        assert r.size == 16 + len((rows[r.doc_id][1] or "").encode())
    largest, mean = max(r.size for r in got), sum(r.size for r in got) / 5
    assert sorted(by) == list(range(5))
    for shard in by.values():
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
        assert abs(sum(r.size for r in shard) - mean) <= 1.5 * largest
    assert sharding.shard_documents(none, n_shards=5).count() == 0


def test_a_border_parts_at_most_one_set_of_copies(spark):
    rows = [(5 * i + j, f"text {i} " * (1 + i % 7), f"site {i % 3}", "en") for i in range(60) for j in range(5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    shards = defaultdict(set)
    for r in sharding.shard_documents(frame, n_shards=8).collect():
        shards[r.doc_id // 5].add(r.shard)
    assert len(shards) == 60 and sum(len(s) > 1 for s in shards.values()) <= 7


def test_near_duplicates_equal_all_pairs(docs, rows, none, monkeypatch):
    def plain(text):
        w = (text or "").encode().lower().split()
        grams = [b" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t, *_ in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == root
    assert simhash.near_duplicates(none).count() == 0


def test_large_sets_of_similar_fingerprints_are_compared_in_parts(spark):
    prints = [(i, (1 << i % 8 | 1 << i // 8 % 8) * (i > 0)) for i in range(60)]
    distinct = {b: i for i, b in reversed(prints)}
    frame = spark.createDataFrame([(i, b) for b, i in distinct.items()], "node long, bits long")
    links = simhash.near_links(frame, radius=1, part=4).collect()
    want = {(a, b) for x, a in distinct.items() for y, b in distinct.items() if (x ^ y).bit_count() == 1}
    labels = []
    for edges in (want, {(r.a, r.b) for r in links}):
        label = {i: i for i in distinct.values()}
        for _ in label:
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
        labels.append(label)
    assert labels[0] == labels[1] and len(set(labels[0].values())) < 4


def test_benchmark_overlap_equals_all_windows(spark, docs, rows, none):
    texts = [r[1] for r in rows]
    items = [(1, " ".join(texts[15].split()[:14])), (2, texts[16]), (2, texts[16]), (3, None), (4, ""), (5, "Lona the"), (6, "ten")]

    def split(text):
        words = "".join(c if c.isalnum() or not c.isascii() else " " for c in text or "").split(" ")
        return ["".join(c.lower() if c.isascii() else c for c in w) for w in words if w]

    windows = defaultdict(set)
    for key, text in items:
        w = split(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(key))
    got = {r.doc_id: r for r in decontaminate.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(texts):
        w, hit, found = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(w) - n + 1):
                if tuple(w[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found |= windows[tuple(w[at:at + n])]
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found)), text
    assert decontaminate.find_benchmark(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_copies_and_overlap_are_judged_by_row(spark):
    """Keys that are null or shared by different texts decide nothing."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    frame = spark.createDataFrame([(None, a), (None, a), (1, b), (1, c), (2, c)], "doc_id long, text string")
    kept = simhash.keep_one(frame)
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(a, None), (b, 1), (c, 1)]
    items = spark.createDataFrame([("i", a), ("j", b)], "item_id string, text string")
    clean = decontaminate.drop_contaminated(frame, items)
    assert clean.columns == frame.columns and sorted((r.text, r.doc_id) for r in clean.collect()) == [(c, 1), (c, 2)]


def test_mix_meets_targets_and_repeats(docs, rows, none):
    documents, taken = mixture.mix_sources(docs, block_words=16, shard_blocks=8)
    size, got = {r.row: r for r in documents.collect()}, Counter()
    for r in taken.collect():
        assert r.first_word + r.n_words <= size[r.row]["size"]
        got[r.row] += r.n_words
    assert all(got[r] <= 2 * d["size"] for r, d in size.items())
    for source in {d.source for d in size.values()}:
        own = [r for r, d in size.items() if d.source == source]
        assert abs(sum(got[r] for r in own) - size[own[0]].target) <= 1
    assert abs(sum(got.values()) - 1.5 * sum(d["size"] for d in size.values())) <= 13
    mixed = mixture.mixed_documents(docs, block_words=16, shard_blocks=8)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.encode().split()) for r in mixed.collect()) == sum(got.values())
    assert mixture.mixed_documents(none).count() == 0


def test_mix_takes_rows_with_equal_or_null_keys_one_by_one(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(5 + 9 * i)) for i in range(8)]
    frame = spark.createDataFrame([(None if i < 4 else 7, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    mixed = mixture.mixed_documents(frame, weights=(1,), share=2, max_passes=2, block_words=16)
    assert Counter((r.doc_id, w) for r in mixed.collect() for w in r.text.split()) == {
        (None if i < 4 else 7, w): 2 for i, t in enumerate(texts) for w in t.split()}


def test_permutation_visits_every_index_once():
    for n in (1, 2, 3, 17, 1000):
        found = mixture.permute(np.arange(n, dtype=np.uint64), np.full(n, n, np.uint64), np.full(n, 9, np.uint64))
        assert sorted(found.tolist()) == list(range(n))


def test_wavelet_matrix_answers_like_a_list():
    values = np.random.default_rng(3).integers(0, 37, 3000).astype("<u2")
    matrix = WaveletMatrix.build(values, 6)
    assert (matrix.values("<u2") == values).all()
    places = np.flatnonzero(values == 5)
    assert [matrix[i] for i in (0, 511, 512, 2999)] == values[[0, 511, 512, 2999]].tolist()
    assert matrix.count(5) == len(places) and matrix.count(5, 100, 900) == ((places >= 100) & (places < 900)).sum()
    assert [matrix.find(5, k) for k in range(len(places))] == places.tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, rows, none, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    token_store.write_tokens(docs, file, 1, f"{scratch}/tokens", shard_tokens=2000)
    got = sorted(token_store.read_documents(spark, f"{scratch}/tokens").collect())
    for r, (i, text, *_) in zip(got, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (i, start, len(ids), ids)
        start += len(ids)
    token_store.write_tokens(none, file, 1, f"{scratch}/none")
    assert token_store.read_documents(spark, f"{scratch}/none").count() == 0


def test_licenses_are_found_where_they_stand(spark, docs):
    mit = dict(license_scan.LICENSE_TEXTS[:1])["MIT"]
    texts = ["Lona ri. Released under the MIT License.\nReleased under the MIT License.", mit.replace("deal", "trade"), "the license of the lake", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(x.license, x.first_word) for x in r.licenses] for r in license_scan.scan_licenses(frame).collect()}
    assert got == {0: [("MIT", 2), ("MIT", 7)], 1: [("MIT", 0)], 2: [], 3: []}
    assert license_scan.scan_licenses(docs).count() == docs.count()


def _licenses(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[(x.license, x.first_word, x.last_word) for x in r.licenses] for r in license_scan.scan_licenses(frame).orderBy("doc_id").collect()]


def test_licenses_without_their_first_words_are_found(spark):
    by_length = {name: text.replace("{", "").replace("}", "").split() for name, text in reversed(license_scan.LICENSE_TEXTS[:5])}
    for name, missing in (("MIT", 1), ("MIT", 20), ("ISC", 5), ("Apache-2.0", 1)):
        cut = " ".join(by_length[name][missing:])
        n = len(license_scan.WORD.findall(cut))
        assert _licenses(spark, [cut, f"lona ri {cut} su"]) == [[(name, 0, n - 1)], [(name, 2, n + 1)]]


def test_similar_licenses_are_told_apart(spark):
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    expected = {
        "Released under the BSD License.": [], "Distributed under the MIT License.": ["MIT"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        notice.format("General Public", 2): ["GPL-2.0"], notice.format("General Public", 3): ["GPL-3.0"],
        notice.format("Lesser General Public", 2.1): ["LGPL-2.1"],
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"], "Licensed under CC BY 3.0.": ["CC-BY-3.0"], "Licensed under CC BY 2.0.": [],
        "Licensed under CC BY-NC-SA 4.0. Licensed under CC BY 4.0.": ["CC-BY-NC-SA-4.0", "CC-BY-4.0"],
        **{text.replace("{", "").replace("}", ""): [name] for name, text in license_scan.LICENSE_TEXTS},
    }
    assert [[name for name, _, _ in found] for found in _licenses(spark, list(expected))] == list(expected.values())


PAGE = ('<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class="cookie-notice">We use cookies</div>{}'
        '<aside>More</aside><div id="comments"><p>Nice!</p></div><footer>&copy;</footer></body></html>')


def test_articles_without_the_furniture(spark):
    pages = [
        (1, "http://a.example/1", PAGE.format("<article><h1>A &amp; B</h1><p>one\n two<p>three <b>four</article>")),
        (2, "http://a.example/2", PAGE.format("<article><p>five</p></article>")),
        (3, "http://b.example/1", PAGE.format('<div class="content"><p>six</p><p>seven</p></div>')),
        (4, None, None), (5, "x", ""), (6, "http://b.example/2", "plain <text & more"),
        (7, "http://c.example/1", '<body class="has-sidebar"><div class="page with-menu"><article><header class="entry-header"><h1>eight</h1></header>'
                                  '<p>nine</p><div class="share">Share</div></article></div><div class="sidebar">More</div></body>'),
    ]
    got = {r.page_id: r.text for r in extraction.extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: got[i] for i in (1, 2, 3, 4, 5, 7)} == {
        1: "A & B\none two\nthree four", 2: "five", 3: "six\nseven", 4: "", 5: "", 7: "eight\nnine"}


def _articles(spark, pages):
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extraction.extract_articles(frame).orderBy("page_id").collect()]


def test_articles_made_of_several_containers_are_whole(spark):
    parts = '<header><h1>one</h1></header><div class="lead">two</div><section><p>three four five</p></section><section>six</section>'
    whole = "one\ntwo\nthree four five\nsix"
    assert _articles(spark, [
        ("http://a.example/1", PAGE.format(f"<article>{parts}</article><div>other</div>")),
        ("http://a.example/2", PAGE.format("<main><div>seven</div></main><div>other</div>")),
        ("http://b.example/1", PAGE.format(f'<div class="post">{parts.replace("header", "div")}</div>')),
    ]) == [whole, "seven", whole]


def test_one_class_word_does_not_drop_an_article(spark):
    widget = '<div class="elementor-widget elementor-widget-{}">{}</div>'
    built = widget.format("heading", "<h1>one</h1>") + widget.format("text-editor", "<p>two three four</p>") + widget.format("share-buttons", "Share")
    assert _articles(spark, [
        ("http://a.example/1", PAGE.format(built * 3)),
        ("http://b.example/1", PAGE.format('<article class="post comments-open"><p>five</p></article>')),
        ("http://c.example/1", f'<form id="search">{PAGE.format("<main class=widget><p>six</p></main>")}</form>'),
        ("http://d.example/1", PAGE.format('<div class="social"><article>seven</article></div><div class="ad">Buy this, buy that</div>')),
    ]) == ["\n".join(["one\ntwo three four"] * 3), "five", "six", "seven"]


def test_pages_survive_an_archive(spark, scratch):
    long = "é" * 700
    pages = [(1, "u", long), (2, None, long), (3, "w", "short"), (4, "w", "short"), (5, "v", None), (6, "v", long), (7, "v", "z" * 9000)]
    archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    got = {r.page_id: r for r in archive.read_pages(spark, f"{scratch}/warc").collect()}
    for i, url, html in pages:
        raw = (html or "").encode()
        copy = i in (1, 2)
        assert (got[i].url, got[i].payload_digest, got[i].payload_length) == (url, hashlib.sha1(raw).hexdigest(), len(raw))
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 6) if copy else ("response", None))
        assert copy or bytes(got[i].payload) == raw
    revisits = archive.read_pages(spark, f"{scratch}/warc", payload=False).where("record_type = 'revisit'")
    assert {r.page_id for r in revisits.collect()} == {1, 2}
