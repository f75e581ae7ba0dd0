"""Finds passages of benchmark items inside training documents, by winnowing.

A passage counts when it shares ``window`` consecutive words with an item.  Of
every such window the smallest hash of ``gram`` consecutive words is kept as a
fingerprint, on both sides.  Equal windows keep equal fingerprints, so a join on
fingerprints misses no shared window; each hit is then extended word by word to
the left and right, and counts only when at least ``window`` words agree.

Items of fewer words than a window are one window each and are looked for as a
whole: their fingerprint is the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroscope.llm.shared import store_step
from metroscope.llm.word_hashes import gram_hashes, slices, word_hashes

WINDOW = 10
GRAM = 5
#: Bits of the fixed-size filter that spares most documents the join: 2 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 24

SEED = "struct<print: bigint, at: int, span: int, left: array<bigint>, right: array<bigint>>"


def _chosen(words: np.ndarray, ends: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that winnowing keeps and their fingerprints; ``ends`` has each word's end of text."""
    grams = gram_hashes(words, gram)
    starts = len(words) - window + 1
    if starts <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    span = window - gram + 1
    low = grams[:starts].copy()
    for i in range(1, span):
        np.minimum(low, grams[i:starts + i], out=low)
    whole = np.arange(starts) + window <= ends[:starts]
    kept = np.zeros(len(grams), bool)
    for i in range(span):
        kept[i:starts + i] |= whole & (grams[i:starts + i] == low)
    at = np.flatnonzero(kept)
    return at, grams[at]


def _around(words: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, step: int, n: int,
            none: int) -> np.ndarray:
    """Hashes of the ``n`` words from ``at + first`` on in direction ``step``; ``none`` outside the text."""
    where = at[:, None] + first + step * np.arange(n)[None, :]
    outside = (where < starts[:, None]) | (where >= ends[:, None])
    found = words[np.where(outside, 0, where)].view(np.int64)
    return np.where(outside, none, found)


def _seeds(texts: pa.Array, window: int, gram: int, short: Sequence[int], wanted: np.ndarray | None, none: int
           ) -> tuple[np.ndarray, pa.Array]:
    """Word counts and fingerprints of ``texts``.

    ``short``: lengths of whole items that are shorter than a window.  ``wanted``:
    the filter, or None to keep all.  ``none``: marks places outside the text.
    """
    words, counts = word_hashes(texts)
    bounds = np.r_[0, np.cumsum(counts)]
    start, end = np.repeat(bounds[:-1], counts), np.repeat(bounds[1:], counts)
    found = [(*_chosen(words, end, window, gram), window)]
    for n in short:
        grams = gram_hashes(words, n)
        at = np.flatnonzero(np.arange(len(grams)) + n <= end[:len(grams)])
        found.append((at, grams[at] + np.uint64(n), n))
    ats, prints, spans = [], [], []
    for at, print_, span in found:
        if wanted is not None:
            slot = print_ & np.uint64(len(wanted) * 8 - 1)
            pass_ = wanted[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
            at, print_ = at[pass_], print_[pass_]
        ats.append(at)
        prints.append(print_)
        spans.append(np.full(len(at), span, np.int32))
    at, print_, span = (np.concatenate(x) for x in (ats, prints, spans))
    order = np.argsort(at, kind="stable")
    at, print_, span = at[order], print_[order], span[order]
    reach = window - gram
    left = _around(words, at, start[at], end[at], -1, -1, reach, none)
    right = _around(words, at, start[at], end[at], gram, 1, reach, none)
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel(), pa.int64()), reach).cast(pa.list_(pa.int64())) for x in (left, right)]
    seeds = pa.StructArray.from_arrays(
        [pa.array(print_.view(np.int64)), pa.array((at - start[at]).astype(np.int32)), pa.array(span), *lists],
        ["print", "at", "span", "left", "right"])
    offsets = np.searchsorted(at, bounds)
    return counts, pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), seeds)


def _fingerprinted(rows: DataFrame, key: str, text: str, window: int, gram: int, short: Sequence[int], none: int,
                   wanted: bytes | None = None) -> DataFrame:
    """``key``, ``n_words`` and ``seeds``, the fingerprints with the words around them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.frombuffer(wanted.value, np.uint8)
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                counts, seeds = _seeds(texts, window, gram, short, bits, none)
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(counts, pa.int64()), seeds],
                                      ["id", "n_words", "seeds"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(
        scan, f"id {kind}, n_words long, seeds array<{SEED}>")


def find_benchmark(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM,
    key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Every document's ``key``, ``n_words``, the word ranges ``spans`` that occur in benchmark items
    (start, end; sorted and apart), ``n_hit``, the number of words in them, and ``items``, the keys of
    the items hit, as text in code-point order.

    One row per input row, repeated rows included.  Null and empty texts have no
    words and hit nothing, nor do empty items.  Repeated items count once.
    """
    spark = docs.sparkSession
    sized = _fingerprinted(items, item_key, item_text, window, gram, (), -1)
    short = sorted(r[0] for r in sized.where(F.col("n_words").between(1, window - 1)).select("n_words").distinct().collect())
    prints = (
        _fingerprinted(items, item_key, item_text, window, gram, short, -1)
        .select(F.col("id").cast("string").alias("item"), "n_words", F.explode("seeds").alias("s"))
        .where("s.span = least(n_words, %d)" % window)
        .select("item", "s.print", F.col("s.span").alias("span"), F.col("s.left").alias("item_left"), F.col("s.right").alias("item_right"))
        .distinct()
    )
    prints = store_step(prints, "benchmark-fingerprints")
    slots = prints.select((F.col("print").bitwiseAND(F.lit(FILTER_BITS - 1))).alias("slot")).distinct()
    bits = np.zeros(FILTER_BITS, np.uint8)  # at most FILTER_BITS slots reach the driver
    bits[np.array([r[0] for r in slots.toLocalIterator()], np.int64)] = 1
    wanted = spark.sparkContext.broadcast(np.packbits(bits, bitorder="little").tobytes())

    scanned = _fingerprinted(docs, key, text, window, gram, short, -2, wanted)
    scanned = store_step(scanned.withColumn("_row", F.monotonically_increasing_id()), "document-fingerprints")
    agree = "coalesce(nullif(array_position(zip_with({0}, item_{0}, (a, b) -> a = b), false), 0) - 1, size({0}))"
    hits = (
        scanned.where("size(seeds) > 0").select("_row", F.explode("seeds").alias("s"))
        .select("_row", "s.*").join(prints, ["print", "span"])
        .withColumn("before", F.when(F.col("span") < window, 0).otherwise(F.expr(agree.format("left"))))
        .withColumn("after", F.when(F.col("span") < window, F.col("span") - gram).otherwise(F.expr(agree.format("right"))))
        .where((F.col("before") + gram + F.col("after")) >= F.col("span"))
        .select("_row", "item", F.struct(
            (F.col("at") - F.col("before")).cast("int").alias("start"),
            (F.col("at") + gram + F.col("after")).cast("int").alias("end")).alias("span"))
    )
    merged = """
        aggregate(sort_array(spans), cast(array() as array<struct<start: int, end: int>>), (done, s) ->
          case when size(done) > 0 and s.start <= element_at(done, -1).end
               then concat(slice(done, 1, size(done) - 1), array(named_struct(
                      'start', element_at(done, -1).start, 'end', greatest(s.end, element_at(done, -1).end))))
               else concat(done, array(s)) end)
    """
    found = hits.groupBy("_row").agg(F.collect_set("span").alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    found = found.withColumn("spans", F.expr(merged))
    none = "cast(array() as {})"
    return scanned.select("_row", F.col("id").alias(key), "n_words").join(found, "_row", "left").select(
        key, "n_words",
        F.coalesce("spans", F.expr(none.format("array<struct<start: int, end: int>>"))).alias("spans"),
        F.expr("coalesce(aggregate(spans, 0L, (a, s) -> a + s.end - s.start), 0L)").alias("n_hit"),
        F.coalesce("items", F.expr(none.format("array<string>"))).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no window with an item, each judged by its own text."""
    # Equal texts share their verdict, so a digest of the text finds a row again without a stored copy of all rows.
    rows = docs.select(F.md5(text).alias("digest"), F.struct("*").alias("record"))
    texts = rows.select("digest", F.col("record")[text].alias("text"))
    # As a stored table its size is known, so Spark shuffles the texts only where the list is too long to broadcast.
    hit = store_step(find_benchmark(texts, items, window, key="digest").where("n_hit > 0").select("digest").distinct(), "contaminated")
    return rows.join(hit, "digest", "left_anti").select("record.*")
