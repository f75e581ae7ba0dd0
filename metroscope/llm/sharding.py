"""Shards of nearly equal bytes whose documents resemble each other, by a k-d tree over metadata.

All documents start in one cell.  A cell is split across the dimension in which
it is widest, at the point that divides its bytes in the ratio of the shards on
either side, until each cell is one shard.  The weighted medians of a whole
level are found together: bytes are counted in bins, then again in finer bins
within the one that holds the median.  Only bounds and medians reach Spark's
driver, a few numbers for each shard.  The finished tree is a chain of
expressions over a document's metadata, so no document is moved to find its shard.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroscope.llm.shared import running_total, store_step

#: A coordinate has 60 bits: 30 of the dimension, then 20 of the text's checksum and 10 of the key, which
#: order documents that are equal in the dimension, equal texts next to each other.
BITS = 60
BIN_BITS = 15
#: A median is close enough once its bin holds this part of a shard's bytes.
CLOSE = 0.001


@dataclass
class Level:
    """One round of splits.  A cell is named by its first shard, which indexes the lists: the dimension
    and the cut of its split, and how many of its shards lie below the cut (0: not split)."""

    dimension: list[int]
    cut: list[int]
    below: list[int]


def _cell(levels: list[Level]) -> Column:
    """The cell that a row's coordinates ``at`` lead to, level by level."""
    if not levels:
        return F.lit(0)
    splits = F.array(*[F.struct(*[_list(v).alias(n) for n, v in vars(level).items()]) for level in levels])

    def down(cell: Column, level: Column) -> Column:
        below = F.get(level["below"], cell)
        high = (below > 0) & (F.get("at", F.get(level["dimension"], cell).cast("int")) >= F.get(level["cut"], cell))
        return (cell + F.when(high, below).otherwise(F.lit(0))).cast("int")

    return F.aggregate(splits, F.lit(0), down)


def _of_cell(values: list) -> Column:
    """The value for a row's cell.  A list, unlike a CASE for each cell, leaves the compiled plan the same."""
    return F.get(_list(values), F.col("cell"))


def _list(values: list) -> Column:
    kind = {int: "bigint", float: "double", bool: "boolean"}[type(values[0])]
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def _cuts(rows: DataFrame, share: list[float], close: float) -> list[int]:
    """For every cell with a ``share``, the value of ``at`` below which it has that share of its bytes."""
    n = len(share)
    cut, holds, wanted = [0] * n, [0] * n, [-1.0] * n
    todo = [s > 0 for s in share]
    for shift in range(BITS - BIN_BITS, -1, -BIN_BITS):  # ``holds``: the bin with the median, ``wanted``: its bytes below the cut
        bins = (
            rows.where(_of_cell(todo) & (F.shiftright("at", shift + BIN_BITS) == _of_cell(holds)))
            .groupBy("cell", F.shiftright("at", shift).alias("bin")).agg(F.sum("size").alias("size"))
            .withColumn("upto", F.sum("size").over(Window.partitionBy("cell").orderBy("bin")))
            .withColumn("all", F.sum("size").over(Window.partitionBy("cell")))
            .withColumn("goal", F.when(_of_cell(wanted) >= 0, _of_cell(wanted)).otherwise(F.col("all") * _of_cell(share)))
        )
        todo = [False] * n
        for r in bins.where("upto >= goal and upto - size < goal").collect():
            before = r.upto - r.size
            holds[r.cell], wanted[r.cell] = r.bin, r.goal - before
            cut[r.cell] = (r.bin if r.goal - before <= r.upto - r.goal else r.bin + 1) << shift
            todo[r.cell] = r.size > close
        if not any(todo):
            break
    return cut


def _split(rows: DataFrame, n_dimensions: int, n_shards: int, total: int) -> DataFrame:
    """``rows`` (size, at) with their shard as ``cell``."""
    shards = [n_shards] + [0] * (n_shards - 1)  # of each cell, at its first shard
    levels: list[Level] = []
    widest: list[int] = []
    while max(shards) > 1:
        below = [k // 2 for k in shards]
        whole = [F.shiftright(F.get("at", F.lit(i)), BITS // 2) for i in range(n_dimensions)]
        placed = rows.withColumn("cell", _cell(levels))
        bounds = placed.groupBy("cell").agg(*[(F.max(w) - F.min(w)).alias(str(i)) for i, w in enumerate(whole)])
        dimension = [0] * n_shards
        for cell, *width in bounds.collect():
            widest = widest or [max(w, 1) for w in width]
            relative = [w / most for w, most in zip(width, widest)]
            dimension[cell] = relative.index(max(relative))
        share = [b / k if b else 0.0 for b, k in zip(below, shards)]
        cut = _cuts(placed.select("cell", "size", F.get("at", _of_cell(dimension)).alias("at")), share, CLOSE * total / n_shards)
        levels.append(Level(dimension, cut, below))
        shards = [k - b for k, b in zip(shards, below)]  # the low half is sized below, the high half begins after it
        low = {i: b for i, b in enumerate(below) if b}
        high = {i + b: shards[i] for i, b in low.items()}
        for i, k in {**low, **high}.items():
            shards[i] = k
    return rows.withColumn("cell", _cell(levels))


def shard_documents(
    docs: DataFrame, n_shards: int | None = None, target_bytes: int | None = None, overhead: int = 16,
    key: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("source", "lang"),
) -> DataFrame:
    """Every document's ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0.

    ``size`` is the text's bytes in UTF-8 plus ``overhead``.  Give the number of
    shards or the bytes that one should reach.  Dimensions are the columns in
    ``groups`` and the size.  Shards differ in bytes by no more than the documents
    at their borders and a thousandth for each split, even when most documents
    are equal.  Copies of a text with equal ``groups`` share a shard unless a border
    falls among them, so each border parts at most one such set of copies; copies
    that differ in ``groups`` may lie in different shards.  One row per input row, repeated rows included; a null text has no
    bytes, null metadata is a value like any other.
    """
    by_value = [F.shiftright(F.crc32(F.coalesce(F.col(g).cast("string"), F.lit(""))), 2) for g in groups]
    by_size = F.floor(F.log2(F.col("size") + 1) * (1 << 24)).cast("long")
    names = [f"by_{i}" for i in range(len(groups) + 1)]
    tie = F.shiftleft(F.shiftright("text_crc32", 12), 10).bitwiseOR(F.pmod(F.xxhash64("key"), F.lit(1 << 10)))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"), *[c.alias(n) for c, n in zip(by_value, names)],
    ).withColumn(names[-1], by_size)
    rows = store_step(rows.select("key", "size", "text_crc32", F.array(*[
        F.shiftleft(F.col(n), BITS // 2).bitwiseOR(tie) for n in names]).alias("at")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    if n_shards is None:
        n_shards = max(round(total / target_bytes), 1)
    placed = _split(rows, len(names), n_shards, total).select(
        "key", "size", "text_crc32", F.col("cell").alias("shard"), F.lit(1).alias("one"))
    return running_total(placed, "one", ["shard"], ["key", "text_crc32"], "slot", F.struct("key", "text_crc32")).select(
        F.col("key").alias(key), "size", "text_crc32", "shard", "slot")
