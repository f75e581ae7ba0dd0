"""Repairs the turns of conversations with the fewest and cheapest edits.

A sound conversation is an optional system turn, then pairs of user and assistant
turns.  Turns are kept, given another role, deleted or inserted, each at a price.

Conversations are partitioned by key and sorted by turn, so a task streams
through them and holds one batch at a time, however long a conversation is.  The
first stream runs backwards: from the cost of finishing after a turn follows the
best edit of that turn, for each of the four states that the turns before it may
leave.  These edits, two bits for each state, stay with the row, and Spark's sort
keeps them on disk where they don't fit.  The second stream runs forwards and follows them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroscope.llm.shared import WHITE_SPACE

# Edits in the order of their letters, which settles ties.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
PRICE = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: Price of a truncated turn that stays.
TRUNCATED_PRICE = 3

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
# In each only one role can be put next, and these edits complete the conversation at its end.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (2, 2, 3, 2)
MISSING_AT_END = (0, 2, 1, 0)

FAULTS = ("", "blank", "duplicate", "truncated")
EDIT_SCHEMA = "conv string, nth long, turn string, fault string, former_role string, edit string, role string, text string"
REPORT_SCHEMA = ("conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")


def _after_keeping(state: int, initial: str) -> int | None:
    """The state after a turn that stays as it is, or None where it can't stay."""
    if initial == "s":
        return 1 if state == 0 else None
    return NEXT_STATE[state] if initial == NEXT_ROLE[state][0] else None


@cache
def _decide(after: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int]:
    """The cost of finishing from each state before a turn, above the lowest of them, and the edit to begin with.

    ``after`` has the same costs behind the turn.  Costs stay within a few edits
    of each other, so few cases occur and each is worked out once.
    """
    options: list[dict[int, int]] = []
    for state in range(4):
        found = {DELETE: PRICE[DELETE] + after[state]}
        if fault not in ("blank", "duplicate"):
            stays = TRUNCATED_PRICE if fault == "truncated" else 0
            found[REROLE] = PRICE[REROLE] + stays + after[NEXT_STATE[state]]
            kept = _after_keeping(state, initial)
            if kept is not None:
                found[KEEP] = PRICE[KEEP] + stays + after[kept]
        options.append(found)
    cost = [min(found.values()) for found in options]
    for _ in range(3):
        cost = [min(c, PRICE[INSERT] + cost[NEXT_STATE[s]]) for s, c in enumerate(cost)]
    edits = 0
    for state, found in enumerate(options):
        found[INSERT] = PRICE[INSERT] + cost[NEXT_STATE[state]]
        edits |= min(found, key=lambda edit: (found[edit], edit)) << 2 * state
    return tuple(c - min(cost) for c in cost), edits


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``edits`` to rows that come with each conversation's last turn first."""
    now, cost = None, ()
    for batch in batches:
        edits = []
        for conv, role, fault in zip(batch["conv"], batch["role"], batch["fault"]):
            if conv != now:
                now, cost = conv, tuple(PRICE[INSERT] * n for n in MISSING_AT_END)
            cost, found = _decide(cost, role[:1], fault)
            edits.append(found)
        yield batch.assign(edits=edits)


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of planned rows that come in order of turn."""
    columns = [c.split()[0] for c in EDIT_SCHEMA.split(", ")]
    now, state, nth = None, 0, 0
    out: list[tuple] = []

    def insert() -> None:
        nonlocal state, nth
        out.append((now, nth, "", "", "", "I", NEXT_ROLE[state], ""))
        state, nth = NEXT_STATE[state], nth + 1

    def finish() -> None:
        for _ in range(MISSING_AT_END[state]):
            insert()

    for batch in batches:
        for conv, turn, role, text, fault, edits in zip(*(batch[c] for c in ("conv", "turn", "role", "text", "fault", "edits"))):
            if conv != now:
                finish()
                now, state, nth = conv, 0, 0
            while (edit := edits >> 2 * state & 3) == INSERT:
                insert()
            out.append((conv, nth, turn, fault, role, EDITS[edit], NEXT_ROLE[state] if edit == REROLE else role, text))
            nth += 1
            if edit == KEEP:
                state = _after_keeping(state, role[:1])
            elif edit == REROLE:
                state = NEXT_STATE[state]
        yield pd.DataFrame(out, columns=columns)
        out = []
    finish()
    yield pd.DataFrame(out, columns=columns)


class _Report:
    """Adds up one conversation as its edits come in."""

    def __init__(self, conv: str):
        self.conv, self.cost, self.illegal, self.gaps = conv, 0, 0, 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.turn: int | None = None
        self.initial: str | None = None
        self.begun = False

    def add(self, turn: str, fault: str, former_role: str, edit: str, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += PRICE[EDITS.index(edit)] + (TRUNCATED_PRICE if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode())
            self.begun = True
        if edit == "I":
            return
        self.faults[fault] += 1
        if self.initial is not None and self.initial + former_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = former_role[:1]
        if turn:
            if self.turn is not None:
                self.gaps += max(int(turn) - self.turn - 1, 0)
            self.turn = int(turn)

    def row(self) -> tuple:
        return (self.conv, self.gaps, *(self.faults[f] for f in FAULTS[1:]), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation from its edits in order."""
    columns = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
    report = None
    for batch in batches:
        out = []
        for conv, _, *edit in batch.itertuples(index=False, name=None):
            if report is None or conv != report.conv:
                if report is not None:
                    out.append(report.row())
                report = _Report(conv)
            report.add(*edit)
        yield pd.DataFrame(out, columns=columns)
    if report is not None:
        yield pd.DataFrame([report.row()], columns=columns)


def _planned(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns in order with their faults and best edits, each conversation in one partition."""
    rows = turns.select(
        # Keys travel as text, with a mark before it that tells an empty key from a null one.
        F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("conv"),
        F.col(turn).cast("long").alias("_turn"), F.coalesce(F.col(turn).cast("long").cast("string"), F.lit("")).alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    ).repartition("conv")
    # Copies lie in the partition of their conversation already, so this adds a sort but no shuffle.
    copies = Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("_turn"))
    words = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(words == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(words, -1, 1).isin(*".!?"), "truncated").otherwise("")
    )
    rows = rows.withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)
    order = ("role", "text", "copy")
    last_first = rows.sortWithinPartitions("conv", F.desc_nulls_last("_turn"), *map(F.desc, order))
    planned = last_first.mapInPandas(_plan, "conv string, _turn long, turn string, role string, text string, copy int, fault string, edits int")
    return planned.sortWithinPartitions("conv", F.asc_nulls_first("_turn"), *order)


def _key(turns: DataFrame, key: str) -> Column:
    return F.when(F.col("conv") != "", F.expr("substring(conv, 2)").cast(turns.schema[key].dataType)).alias(key)


def repair_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every edit that repairs the conversations: ``key``, its place ``nth``, ``turn``, ``fault``, ``former_role``,
    ``edit``, ``role`` and ``text``.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted, with
    an empty text); rows other than D, by ``nth``, are the repaired conversation.
    The edits of a conversation cost the least possible; of equally cheap ones
    their letters come first in ASCII order.

    A turn's ``fault`` is blank (no word), duplicate (role and text came before) or
    truncated (its words don't end in . ! or ?), or else empty.  The first two are
    always deleted.  Null roles and texts count as one space, null turn numbers
    come first, and rows with equal numbers are ordered by role and text.  Rows
    with a null key are one conversation.
    """
    edits = _planned(turns, key, turn, role, text).mapInPandas(_follow, EDIT_SCHEMA)
    return edits.select(_key(turns, key), "nth", F.expr("try_cast(turn as bigint)").alias("turn"), "fault", "former_role", "edit", "role", "text")


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation with what :func:`repair_turns` finds and does.

    ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbouring roles that don't follow
    each other), ``cost``, ``audit`` (the edits' letters) and ``repaired_sha256``,
    of the repaired turns as ``role:text`` lines.
    """
    report = _planned(turns, key, turn, role, text).mapInPandas(lambda batches: _summarise(_follow(batches)), REPORT_SCHEMA)
    return report.select(_key(turns, key), *[c.split()[0] for c in REPORT_SCHEMA.split(", ")[1:]])
