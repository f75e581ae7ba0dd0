"""Phrase mining against plain counts, on small texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from metroscope.llm import phrases

SCHEMA = "lang string, text string, n int, phrase string"


def _expected(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        usual = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        within = {p[i:i + k] for p, a in usual.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * count[p[i:i + k]]}
        ranked = []
        for p, a in usual.items():
            if p not in within:
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(30, 2000), (5, 20)])
def test_phrases_equal_plain_counts(spark, least, top):
    pick = random.Random(3)
    rows = [(None, None), ("en", ""), ("en", "  \t. , ?"), ("en", "word " * 5000), ("en", "x" * 3000 + " y " + "x" * 3000), ("und", "The of")]
    for _ in range(500):
        text = "".join(pick.choice(["the", "The", "of", "and\t", "ñon", "ti", "re", "a"]) + pick.choice([" ", " ", " ", "  ", ", ", ".\n", "\x0b", " ; "])
                       for _ in range(pick.randint(1, 60)))
        rows.append((pick.choice(["en", "de", None]), text + pick.choice(["", "all rights reserved by us", "q\x1fz w"])))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    assert sorted(tuple(r) for r in phrases.collocations(docs, least, top).collect()) == _expected(rows, least, top)


def test_equal_passages_give_equal_chunks(spark):
    """The dictionary holds a passage once, wherever it stands."""
    passage = " ".join(f"w{i}" for i in range(400))
    rows = [("en", f"{i} {passage}", 1, "") for i in range(50)]
    dictionary = phrases.parse(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sum(r.own * r.n for r in dictionary) == 50 * 401
    assert sum(r.own for r in dictionary if r.n == 50) > 300


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
