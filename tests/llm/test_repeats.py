"""Removal of repeated strings against a table of all strings, on small texts made up for the tests."""

import random

import pytest

from metroscope.llm import repeats

SMALLEST = -(1 << 63)


def _expected(rows, span=50):
    first = {}
    keyed = [(SMALLEST if key is None else key, (text or "").encode()) for key, text in rows]
    for key, text in keyed:
        for at in range(len(text) - span + 1):
            string = text[at:at + span]
            first[string] = min(first.get(string, key), key)
    out = []
    for (key, _), (order, text) in zip(rows, keyed):
        gone = bytearray(len(text))
        for at in range(len(text) - span + 1):
            if first[text[at:at + span]] < order:
                gone[at:at + span] = b"\1" * span
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((key, len(text), sum(gone), runs, bytes(c for c, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


def _found(docs, **options):
    rows = repeats.remove_repeats(docs, **options).collect()
    return sorted([(r.row.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows], key=str)


def _rows():
    """Invented syllables with passages that many texts share, whole copies, periodic texts and repeated keys."""
    pick = random.Random(3)

    def words(n):
        return "".join(pick.choice(["the", "of", "and", "ñon", "ti", "re"]) + pick.choice(["", "", " ", ", "]) for _ in range(n))

    passages = [words(n) for n in (20, 25, 40, 90, 300)]
    rows = [(None, words(50) + passages[3]), (7, None), (8, ""), (9, "a" * 400), (10, "a" * 333 + "b" + "a" * 70),
            (10, "other " + passages[4]), (11, "x" * 49), (12, "x" * 50), (13, "x" * 50)]
    for key in range(14, 200):
        text = words(pick.randint(1, 60))
        for _ in range(pick.randint(0, 3)):
            passage = pick.choice(passages)
            at = pick.randint(0, len(passage) // 2)
            text += passage[at:pick.randint(at, len(passage))] + words(pick.randint(0, 20))
        rows.append((key, text))
    return rows + [(key + 1000, text) for key, text in rows[20:40]] + rows[50:52]


@pytest.mark.parametrize("span", [50, 33])
def test_exactly_the_strings_of_earlier_documents_go(spark, span):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, tag int, low string").repartition(5)
    assert _found(docs, span=span) == _expected(rows, span)


def test_other_columns_stay_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(1, "a", "b")], "doc_id long, text string, place string")
    assert repeats.remove_repeats(docs).first().row.asDict() == {"doc_id": 1, "text": "a", "place": "b"}
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_a_passage_of_most_documents_stays_in_the_first(spark):
    shared = "This line of sixty bytes or so stands in every one of the texts."
    rows = [(i, f"{i} {shared} {i * 7919}") for i in range(3000)]
    got = _found(spark.createDataFrame(rows, "doc_id long, text string").repartition(6))
    assert got == _expected(rows)
    assert [r[0] for r in got if r[2] == 0] == [0]
