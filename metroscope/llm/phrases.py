"""Finds phrases whose words occur together more often than apart, by prefix-free parsing.

Texts are cut into chunks where a word's hash says so, so equal passages give
equal chunks wherever they stand.  The distinct chunks with their frequencies
are the dictionary; phrases are counted in each distinct chunk once, times its
frequency.  A chunk also holds the first words of the next one, so that no
phrase is cut; a phrase counts in the chunk that it starts in.

A phrase is frequent only if all pairs of words in it are.  So pairs are counted
first, and longer phrases only where their pairs pass a filter of fixed size.
The filter may let others through, never the reverse: counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroscope.llm.shared import store_step
from metroscope.llm.word_hashes import BASE, STEP, mix

LONGEST = 4
#: One word in so many ends a chunk.
CHUNK_WORDS = 16
#: Bits of the filter: 16 MB, whatever the corpus.
FILTER_BITS = 1 << 27
#: Phrases added up in a task before they go to Spark.
HELD = 1 << 22
TEXT_BYTES = 1 << 22

# Tabs part words like spaces; these and line ends part the pieces that phrases lie in.
_PLAIN = bytes.maketrans(b"\t.,;:!?\n\x0b\f\r", b" " + b"\n" * 10)
_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def plain(text: bytes) -> bytes:
    """The text in lower case (A-Z), with one space between words and line feeds between pieces."""
    text = text.lower().translate(_PLAIN)
    for odd, even in ((b"  ", b" "), (b" \n", b"\n"), (b"\n ", b"\n"), (b"\n\n", b"\n")):
        while odd in text:
            text = text.replace(odd, even)
    return text.strip(b" \n")


class Words:
    """The words of many plain texts: where each starts and stops in ``data``, its ``hash``, ``text`` and ``piece``."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        self.data = data
        gap = (data == 32) | (data == 10)
        inside = np.r_[False, ~gap, False]
        change = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.stop = change[::2], change[1::2]
        before = np.r_[np.uint8(10), data][self.start]
        self.piece = np.cumsum(before == 10)
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.start, "right")
        self.hash = self._hashes()

    def __len__(self) -> int:
        return len(self.start)

    def _hashes(self) -> np.ndarray:
        out = np.zeros(len(self), np.uint64)
        at, live, n = self.start.copy(), np.arange(len(self)), 0
        while len(live) and n < 24:  # byte by byte over all words at once; few are long
            out[live] = out[live] * np.uint64(BASE) + _VALUE[self.data[at[live]]]
            at[live] += 1
            n += 1
            live = live[at[live] < self.stop[live]]
        for i in live.tolist():
            rest = self.data[at[i]:self.stop[i]].tobytes()
            out[i] = (int(out[i]) * BASE + xxhash.xxh64_intdigest(rest)) & (1 << 64) - 1
        return mix(out)

    def ends_of(self, group: np.ndarray) -> np.ndarray:
        """For each word, the first word behind its group, from sorted group numbers."""
        return np.searchsorted(group, group, "right")

    def strings(self, first: np.ndarray, n: np.ndarray | int) -> list[bytes]:
        """The ``n`` words from each of ``first`` on, as they stand in the text."""
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.start[first].tolist(), self.stop[first + n - 1].tolist())]


def _text_parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``TEXT_BYTES`` of text."""
    upto = np.cumsum(np.array([len(t.as_buffer()) for t in texts.cast(pa.large_binary())], np.int64))
    at = 0
    while at < len(texts):
        end = max(int(np.searchsorted(upto, (upto[at - 1] if at else 0) + TEXT_BYTES)), at + 1)
        yield at, end
        at = end


def parse(docs: DataFrame, text: str = "text", group: str = "lang", longest: int = LONGEST) -> DataFrame:
    """The dictionary: distinct ``chunk`` of each ``lang`` with ``n``, its frequency, and ``own``, the words before the overlap."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _text_parts(batch.column(1)):
                words = Words([plain(t) for t in batch.column(1).slice(a, b - a).cast(pa.large_binary()).to_pylist()])
                if not len(words):
                    continue
                first = words.hash % np.uint64(CHUNK_WORDS) == 0
                first[0] = True
                first[1:] |= words.text[1:] != words.text[:-1]
                first = np.flatnonzero(first)
                own = np.diff(np.r_[first, len(words)])
                whole = np.minimum(own + longest - 1, words.ends_of(words.text)[first] - first)
                yield pa.record_batch({"lang": batch.column(0).slice(a, b - a).take(pa.array(words.text[first])),
                                       "chunk": pa.array(words.strings(first, whole), pa.binary()), "own": pa.array(own, pa.int64())})

    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(cut, "lang string, chunk binary, own long").groupBy("lang", "chunk", "own").agg(F.count("*").alias("n"))


def _phrases(batch: pa.RecordBatch, sizes: range, pairs: np.ndarray | None) -> Iterator[tuple[Words, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All phrases of some dictionary rows: (words, size, first words, hashes, frequencies, rows), for each size.

    ``pairs``: a filter that every two neighbouring words of a phrase must pass.
    """
    names = batch.column(0).dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(x.encode()) for x in names.dictionary.to_pylist()], np.uint64)[names.indices.to_numpy()]
    own, n = batch.column(2).to_numpy(), batch.column(3).to_numpy()
    for a, b in _text_parts(batch.column(1)):
        words = Words(batch.column(1).slice(a, b - a).to_pylist())
        row = words.text + a
        place = np.arange(len(words)) - np.searchsorted(words.text, words.text)
        starts = np.flatnonzero(place < own[row])
        left = words.ends_of(words.piece) - np.arange(len(words))
        good = None
        if pairs is not None:
            both = mix(words.hash[:-1] * np.uint64(BASE) + words.hash[1:] ^ seeds[row[:-1]])
            good = np.r_[_passes(pairs, both), False]
        for size in range(1, sizes.stop):
            starts = starts[left[starts] >= size]
            if good is not None and size > 1:
                starts = starts[good[starts + size - 2]]
            if size in sizes:
                hashes = words.hash[starts]
                for i in range(1, size):
                    hashes = hashes * np.uint64(BASE) + words.hash[starts + i]
                yield words, size, starts, mix(hashes ^ seeds[row[starts]]), n[row[starts]], row[starts]


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64(FILTER_BITS - 1)
    return bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1


def _summed(hashes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    return hashes[first], np.add.reduceat(n, first)


def _counts(dictionary: DataFrame, sizes: range, least: int, pairs=None) -> DataFrame:
    """``hash`` and ``n`` of the phrases of these sizes that occur at least ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            hashes, n = _summed(*(np.concatenate(x) for x in zip(*held)))
            held.clear()
            return pa.record_batch({"hash": pa.array(hashes.view(np.int64)), "n": pa.array(n)})

        for batch in batches:
            for _, _, _, hashes, n, _ in _phrases(batch, sizes, None if pairs is None else np.frombuffer(pairs.value, np.uint8)):
                if len(hashes):
                    held.append((hashes, n))
                if sum(len(h) for h, _ in held) >= HELD:
                    yield flush()
        if held:
            yield flush()

    return dictionary.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _filter(frequent: DataFrame):
    """A broadcast bit for each slot that a frequent phrase falls into, put together in the executors."""
    slot = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = bytearray(FILTER_BITS // 8)
    for row in parts.toLocalIterator():  # at most FILTER_BITS / 32768 rows of 4 KB
        bits[(row.part - 1) * 4096:row.part * 4096] = row.bits
    return frequent.sparkSession.sparkContext.broadcast(bytes(bits))


def frequent_phrases(docs: DataFrame, least: int = 30, text: str = "text", group: str = "lang", longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times: ``lang``, ``phrase``, ``size``, ``n``;
    and each lang's number of words, ``lang`` and ``words``."""
    dictionary = store_step(parse(docs, text, group, longest), "phrase-dictionary")
    short = store_step(_counts(dictionary, range(1, 3), least), "short-phrases")
    long = store_step(_counts(dictionary, range(3, longest + 1), least, _filter(short)), "long-phrases")
    frequent = short.unionByName(long)
    wanted = _filter(frequent)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted.value, np.uint8)
        for batch in batches:
            for words, size, starts, hashes, _, row in _phrases(batch, range(1, longest + 1), bits):
                hashes, at = np.unique(hashes, return_index=True)
                passed = _passes(bits, hashes)
                hashes, at = hashes[passed], at[passed]
                yield pa.record_batch({
                    "hash": pa.array(hashes.view(np.int64)), "lang": batch.column(0).take(pa.array(row[at])),
                    "phrase": pa.array(words.strings(starts[at], size), pa.binary()).cast(pa.string()), "size": pa.array(np.full(len(at), size, np.int32))})

    names = dictionary.mapInArrow(name, "hash long, lang string, phrase string, size int").groupBy("hash").agg(
        F.first("lang").alias("lang"), F.first("phrase").alias("phrase"), F.first("size").alias("size"))
    words = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("words"))
    return store_step(frequent.join(names, "hash").select("lang", "phrase", "size", "n"), "frequent-phrases"), words


def collocations(
    docs: DataFrame, least: int = 30, top: int = 2000, text: str = "text", group: str = "lang", longest: int = LONGEST,
) -> DataFrame:
    """Each lang's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has two to ``longest`` words between punctuation marks and occurs
    ``a`` times, at least ``least``.  Cut in two, its parts occur ``l`` and ``r``
    times; ``score`` is 2,000,000 a / (l + r), rounded down, at the cut where it is
    lowest (of equal ones the first).  ``n`` counts the lang's words.  Phrases that
    mostly (80 %) occur inside a longer one are left out.  Equal scores rank by
    ``a``, then by phrase.  A null lang is "und", a null text is empty.
    """
    frequent, words = frequent_phrases(docs, least, text, group, longest)
    split = F.split("phrase", " ")
    part = F.expr("explode(sequence(1, size - 1))")
    cuts = frequent.where("size > 1").withColumn("w", split).withColumn("k", part).select(
        "lang", "phrase", F.col("n").alias("a"), "k",
        F.array_join(F.slice("w", 1, F.col("k")), " ").alias("left"), F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right"))
    side = frequent.select("lang", F.col("phrase").alias("side"), "n")
    scored = (
        cuts.join(side.select("lang", F.col("side").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(side.select("lang", F.col("side").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = (
        frequent.where("size > 2").withColumn("w", split)
        .withColumn("len", F.expr("explode(sequence(2, size - 1))")).withColumn("at", F.expr("explode(sequence(1, size - len + 1))"))
        .groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("len")), " ").alias("phrase")).agg(F.max("n").alias("longer"))
    )
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.expr("longer is null or cast(longer as decimal(20, 0)) * 5 < cast(a as decimal(20, 0)) * 4"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), F.col("cut.score").alias("score"))
