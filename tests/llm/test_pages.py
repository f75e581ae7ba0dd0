"""Main texts and archives of web pages, and the mix's plan, on pages made up for the tests."""

import pytest
from pyspark.sql import functions as F

from metroscope.llm import archive, extraction, mixture, warc


def _texts(spark, *pages):
    frame = spark.createDataFrame([(i, "http://a.example/x", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extraction.extract_articles(frame).orderBy("page_id").collect()]


def test_an_icon_that_closes_itself_hides_nothing(spark):
    assert _texts(spark, '<article><p>one</p><svg class="i"/><p>two</p></article>') == ["one\ntwo"]


def test_every_article_of_a_page_is_kept(spark):
    page = "<div class=left><article><p>first text</p></article></div>rest<div class=right><article><p>second</p></article></div>"
    assert _texts(spark, page, page) == ["first text\nsecond"] * 2


def test_comments_go_even_when_they_are_longer_than_the_article(spark):
    page = "<div class=story><p>short {0}</p></div><div class=comments><p>{0} a long reply by a reader, and more of it</p></div>"
    assert _texts(spark, *[page.format(i) for i in range(4)]) == [f"short {i}" for i in range(4)]


def test_text_that_a_host_repeats_is_template_but_copies_of_an_article_are_not(spark):
    strip = "<div class=q7>Home About Contact</div>"
    pages = [f"{strip}<div class=t><p>story {i}</p></div>" for i in range(6)]
    assert _texts(spark, *pages) == [f"story {i}" for i in range(6)]
    assert _texts(spark, *["<div class=t><p>the same story</p></div>"] * 6) == ["the same story"] * 6


def test_empty_tables_and_long_pages(spark):
    words = "word " * 200_000
    assert _texts(spark, f"<p>{words}</p>", None, "") == [words.strip(), "", ""]
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert extraction.extract_articles(none).count() == 0


def test_pages_with_one_key_keep_their_own_payloads(spark, scratch):
    one, two = "a" * 1500, "b" * 1500
    rows = [(1, "u", one), (1, "u", two), (2, "u", one), (3, None, None)]
    archive.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    got = sorted((r.page_id, r.record_type, r.refers_to, bytes(r.payload or b"")[:1]) for r in archive.read_pages(spark, f"{scratch}/warc").collect())
    assert got == [(1, "response", None, b"b"), (1, "revisit", 2, b""), (2, "response", None, b"a"), (3, "response", None, b"")]


@pytest.mark.parametrize("condition", [
    "record_type <> 'revisit'", "record_type = 'revisit' or url is null", "refers_to is null", "refers_to is not null",
    "url in ('u1', 'u2') and not record_type = 'revisit'", "url <=> null", "payload_length > 1000", "url like 'u%'"])
def test_filters_give_the_same_rows_with_and_without_push_down(spark, scratch, condition):
    rows = [(i, None if i == 3 else f"u{i}", "a" * 1500 if i < 3 else "b") for i in range(6)]
    archive.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    warc.register(spark)
    records = spark.read.format("warc").load(f"{scratch}/warc")
    every = spark.createDataFrame(records.collect(), records.schema)
    assert sorted(r.record_id for r in records.where(condition).collect()) == sorted(r.record_id for r in every.where(condition).collect())


def test_sources_get_their_targets_and_no_side_is_broadcast(spark):
    """Four sources with weights 3, 1, 2, 3: 150 % of 1300 words by weight, but none above twice its own."""
    sizes = {"a": 100, "b": 400, "c": 500, None: 300}
    docs = spark.createDataFrame([(i, s, " ".join(["w"] * (n // 10))) for s, n in sizes.items() for i in range(10)], "doc_id long, source string, text string")
    documents, taken = mixture.mix_sources(docs, (3, 1, 2), 1.5, 2)
    got = {r.source: r.target for r in documents.select("source", "target").distinct().collect()}
    # "a" is full at 200; of the other 1750 words the null source (weight 3 of 6) is full at 600, and b and c share 1150.
    assert got == pytest.approx({"a": 200, None: 600, "b": 1150 / 3, "c": 2 * 1150 / 3})
    assert taken.agg(F.sum("n_words")).first()[0] == pytest.approx(1950, abs=4)
    plan = taken._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [nth" in plan
