"""The corpus pipeline from start to end, on rows made up for the test."""

import random

import pytest

import corpus_pipeline

#: Columns named like those that the stages make themselves must come through unchanged.
SCHEMA = """doc_id long, text string, lang string, source string, n_chars long, number string, record int, row string,
    size string, _nth string, kept string, spans string, taken string, key string, bits string"""
EXTRA = ("a", 1, "b", "c", "d", "e", "f", "g", "h", "i")
EXTRA_NAMES = ["number", "record", "row", "size", "_nth", "kept", "spans", "taken", "key", "bits"]
LEAKED = "which of the seven old bridges over the river was the first to carry a railway"


def _prose(pick: random.Random, n_words: int) -> str:
    names = [f"{a}{b}{c}" for a in "bar cor del fin gol mar".split() for b in "a e i o".split() for c in "ton ven ris lem".split()]
    small = "the of and to in is was for with that".split()
    words = [pick.choice(small if i % 3 == 0 else names) for i in range(n_words)]
    return ". ".join(" ".join(words[i:i + 12]) for i in range(0, n_words, 12)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(3)
    clean = [_prose(pick, 240) for _ in range(30)]
    texts = [None, "", " \n", "too short", *clean, clean[0], clean[0], f"{_prose(pick, 120)} {LEAKED} {_prose(pick, 120)}", _prose(pick, 60_000)]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), *EXTRA) for i, t in enumerate(texts)]
    rows += [(None, _prose(pick, 240), None, None, None, *[None] * 10), (7, _prose(pick, 240), "en", "s1", 1, *EXTRA)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", LEAKED), ("q2", None), (None, "")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_own_work_and_keeps_the_columns(spark, folder, scratch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns
        assert docs.where("number = 'a'").select(*EXTRA_NAMES).distinct().collect() == [EXTRA]
        ids.append(sorted((r.doc_id for r in docs.collect()), key=str))
    good, single, unseen, mixed = ids
    clean = [*range(4, 34), 7, 37, None]
    assert good == sorted([*clean, 34, 35, 36], key=str)
    assert single == sorted([*clean, 36], key=str)
    assert unseen == sorted(clean, key=str)
    assert set(mixed) <= set(clean)


def test_all_stages_in_a_row(spark, folder):
    result = corpus_pipeline.run(spark, folder).collect()
    assert result and sum(r.n_tokens for r in result) == max(r.start + r.n_tokens for r in result)


def test_no_documents(spark, folder, scratch):
    for table in "documents", "benchmark":
        spark.read.parquet(f"{folder}/{table}.parquet").where("false").write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
