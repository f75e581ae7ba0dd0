"""Mixes sources to target weights, in blocks of a fixed number of words.

Each source's words form one long stream that is cut into blocks.  A source
gives its target in whole passes over its blocks and, at the end, a part of a
pass.  For every output shard the number of blocks from each source is drawn at
random, from a multinomial distribution over the shards; a source's draws add up
to its target exactly.  A pass takes blocks in a pseudorandom order: the k-th
slot's block is found by a permutation of the indices, so nothing is sorted or
shuffled for it, and the slots fetch their blocks in one join on the index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroscope.llm.shared import dealt_out, numbered, running_total, store_step, word_count
from metroscope.llm.word_hashes import mix as scramble

WORD = re.compile(r"[^ \t-\r]+")
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096


def permute(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 ... n - 1 for each ``key``, one index at a time.

    Every index must be below its n.  Four Feistel rounds permute the smallest square power of two that holds n;
    results outside the range go through again until they fall inside.
    """
    half = np.zeros(len(n), np.uint64)
    while True:
        small = (np.uint64(1) << (np.uint64(2) * half)) < n
        if not small.any():
            break
        half += small
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.copy(), np.arange(len(n))
    while len(todo):
        left, right, m = out[todo] >> half[todo], out[todo] & mask[todo], mask[todo]
        for turn in range(4):
            left, right = right, left ^ (scramble(right + key[todo] + np.uint64(turn * 0x632BE59BD9B4E019 & (1 << 64) - 1)) & m)
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= n[todo]]
    return out


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_passes: int) -> DataFrame:
    """``sizes`` (source, words) with ``nth``, the source's rank by code point (null last), and ``target``.

    Sources take the weights in turn.  Together they get ``share`` times all
    words, by weight; none gets more than ``max_passes`` times its own words, and
    what it leaves goes to the others by weight.  So for one level x every source
    gets min(weight * x, max_passes * words): with the sources in order of the
    level at which they are full, x follows from running sums.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", "nth")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("nth", F.lit(len(weights))) + 1).cast("int"))
    return (
        sizes.withColumn("nth", F.row_number().over(ranked) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("words") * F.lit(float(max_passes)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("words").over(everything) * F.lit(float(share))
                    - F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.col("most"))))
        .select("source", "nth", "words", "target")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_passes: int = 2,
    block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 42,
    key: str = "doc_id", text: str = "text", source: str = "source", carry: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """The mix as two tables.

    The first has a row for each document: ``key``, ``row`` (its number in this
    mix), ``size`` in words, ``source``, ``source_size``, ``target`` and the
    columns of ``docs`` named in ``carry``.  The second lists what the mix takes: output ``shard``, ``slot`` in it, ``pass``,
    ``row``, and the piece of the document, ``first_word`` and ``n_words``.

    Repeated rows are documents of their own.  Null is a source like any other.
    Texts that are null or have no words are in no piece.  Equal inputs and seeds
    give the same mix.
    """
    sized = store_step(docs.select(
        F.col(key), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("crc"), *carry,
    ), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("words")), weights, share, max_passes)
    targets = store_step(targets, "targets")
    placed = sized.join(
        targets.select(F.col("source").alias("_source"), "nth", F.col("words").alias("source_size"), "target"),
        F.col("source").eqNullSafe(F.col("_source")),
    ).drop("_source")
    placed = store_step(running_total(
        placed, "size", ["nth"], [key, "crc"], "start", F.struct(F.col(key), F.col("crc")),
    ).withColumn("row", F.monotonically_increasing_id()), "streams")

    size = F.lit(block_words)
    pieces = (
        placed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / size), F.floor((F.col("start") + F.col("size") - 1) / size))))
        .withColumn("from", F.greatest(F.col("start"), F.col("block") * size))
        .withColumn("to", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * size))
        .select("nth", "block", "row", (F.col("from") - F.col("start")).alias("first_word"),
                (F.col("from") - F.col("block") * size).alias("at"), (F.col("to") - F.col("from")).alias("n"))
    )

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for nth, slots, shards in zip(batch["nth"], batch["slots"], batch["shards"]):
                drawn = np.random.default_rng([seed, nth]).multinomial(slots, np.full(shards, 1 / shards))
                yield pd.DataFrame({"nth": nth, "shard": np.arange(shards), "first": np.cumsum(drawn) - drawn, "drawn": drawn})

    @F.arrow_udf("long")
    def order(index: pa.Array, n: pa.Array, key: pa.Array) -> pa.Array:
        found = permute(*(x.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for x in (index, n, key)))
        return pa.array(found.view(np.int64))

    goal = F.round("target").cast("long")
    plan = (
        targets.where("words > 0").withColumn("goal", goal)
        .withColumn("blocks", F.ceil(F.col("words") / size))
        .withColumn("passes", F.floor(F.col("goal") / F.col("words")))
        .withColumn("rest", F.col("goal") - F.col("passes") * F.col("words"))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / size))
        .withColumn("shards", F.greatest(F.ceil(F.sum("slots").over(
            Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) / shard_blocks), F.lit(1)))
        .select("nth", "words", "blocks", "passes", "rest", "slots", "shards")
    )
    counts = plan.select("nth", "slots", "shards").mapInPandas(draw, "nth int, shard int, first long, drawn long").where("drawn > 0")
    # The last block of a stream may be short.  It is the last of each pass, so that all other slots are full.
    slots = (
        dealt_out(counts.join(plan, "nth"), "nth", "shard")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("drawn") - 1)))
        .withColumn("index", F.col("first") + F.col("slot"))
        .withColumn("pass", F.floor(F.col("index") / F.col("blocks")).cast("int"))
        .withColumn("index", F.col("index") % F.col("blocks"))
        .withColumn("wanted", F.least(size, F.when(F.col("pass") < F.col("passes"), F.col("words")).otherwise(F.col("rest")) - F.col("index") * size))
        .withColumn("block", F.when(F.col("index") == F.col("blocks") - 1, F.col("index")).otherwise(
            order(F.least("index", F.greatest(F.col("blocks") - 2, F.lit(0))), F.greatest(F.col("blocks") - 1, F.lit(1)), F.xxhash64(F.lit(seed), "nth", "pass"))))
        .select("shard", "nth", "slot", "pass", "block", "wanted")
    )
    # Both sides grow with the corpus, though slots look small until they are expanded: never broadcast one.
    taken = slots.join(pieces.hint("merge"), ["nth", "block"]).where("at < wanted").select(
        "shard", F.struct("nth", "slot").alias("slot"), "pass", "row", "first_word", F.least("n", F.col("wanted") - F.col("at")).alias("n_words"))
    return placed.select(key, "row", "size", "source", "source_size", "target", *carry), taken


@F.arrow_udf(T.StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The parts of each text that lie in its spans of words, apart by line feeds."""
    out = []
    for text, pieces in zip(texts.to_pylist(), spans.to_pylist()):
        at = [m.span() for m in WORD.finditer(text)]
        joined: list[list[int]] = []
        for p in pieces:
            if joined and joined[-1][1] == p["first_word"]:
                joined[-1][1] += p["n_words"]
            else:
                joined.append([p["first_word"], p["first_word"] + p["n_words"]])
        out.append("\n".join(text[at[a][0]:at[b - 1][1]] for a, b in joined))
    return pa.array(out, pa.string())


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_passes: int = 2,
    key: str = "doc_id", text: str = "text", source: str = "source", n_chars: str = "n_chars", **options,
) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row for each pass that takes words of a document.

    Its text is what the pass takes, unchanged where that is all of it; ``n_chars``,
    if there is such a column, is set anew.  Rows with equal or null keys are
    documents of their own.
    """
    rows = numbered(docs)
    record = F.col("record")
    documents, taken = mix_sources(
        rows.select("number", record[key].alias("key"), record[text].alias("text"), record[source].alias("source")),
        weights, share, max_passes, key="key", carry=["number"], **options)
    passes = taken.groupBy("row", "pass").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("spans"), F.sum("n_words").alias("taken")
    ).join(documents.select("row", "number", "size"), "row").select("number", "size", "spans", "taken")
    found = rows.join(passes, "number")
    whole = F.col("taken") == F.col("size")
    parts = found.where(~whole).withColumn("text", _cut(record[text], F.col("spans")))
    found = found.where(whole).withColumn("text", record[text]).unionByName(parts)
    made = {text: F.col("text"), n_chars: F.length("text").cast("long")}
    return found.select(*[made.get(c, record[c]).alias(c) for c in docs.columns])
