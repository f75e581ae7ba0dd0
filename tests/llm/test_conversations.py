"""Repair of conversations against trying all edits, on chat turns made up for the tests."""

import hashlib
import itertools
import random
import re

from metroscope.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, edits string, fault int"


def _cheapest(turns):
    """The report of one conversation, from every way to edit it with up to two insertions at a place."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", t[2] or " "))
    turns = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
    seen, faults = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    both = ("user", "assistant")
    inserted = [(), *itertools.product(both), *itertools.product(both, both)]
    choices = [["D"] if f in ("blank", "duplicate") else ["D", "K", *both] for f in faults]
    found = []
    for gaps in itertools.product(inserted, repeat=len(turns) + 1):
        for chosen in itertools.product(*choices):
            out, audit, cost = [], "", 0
            for i, gap in enumerate(gaps):
                out += [(role, "") for role in gap]
                audit, cost = audit + "I" * len(gap), cost + 3 * len(gap)
                if i == len(turns):
                    break
                edit = chosen[i]
                if edit == "D":
                    audit, cost = audit + "D", cost + 4
                    continue
                cost += 3 * (faults[i] == "truncated") + 3 * (edit != "K")
                audit += "K" if edit == "K" else "R"
                out.append((turns[i][1] if edit == "K" else edit, turns[i][2]))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in out)):
                found.append((cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()))
    numbers = [turn for turn, _, _ in turns if turn is not None]
    initials = [role[:1] for _, role, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), *min(found))


def test_reports_equal_the_cheapest_of_all_edits(spark):
    pick = random.Random(1)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    texts = ["Hi.", "Hi.", "Yes!", "no end", "", " ", None, "Ok? "]
    rows = [(conv, pick.choice([None, 0, 1, 2, 3, 5]), pick.choice(roles), pick.choice(texts), "x", 1)
            for conv in [None, *range(60)] for _ in range(pick.choice([1, 2, 3]))]
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert got == {conv: _cheapest([r[1:4] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}


def test_long_conversations_stream_across_batches(spark):
    """Twenty-five thousand sound turns but one, so that state must pass from batch to batch."""
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "", 0) for i in range(25_000) if i != 12_345]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    report = conversations.repair_report(turns).first()
    assert (report.gaps, report.illegal, report.cost, report.audit) == (1, 1, 3, "K" * 12_345 + "I" + "K" * 12_654)
    edits = conversations.repair_turns(turns)
    assert edits.count() == 25_000
    assert [(r.nth, r.role, r.text, r.turn) for r in edits.where("edit = 'I'").collect()] == [(12_345, "assistant", "", None)]


def test_no_turns_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(none).count() == 0 and conversations.repair_turns(none).count() == 0
