"""Removes passages that an earlier document already has, byte by byte, by sorting suffixes.

A byte goes when a string of ``span`` bytes around it also starts in a document
with a smaller key.  Such strings are found by sorting: the strings that start
at neighbouring places and share their lowest gram travel together as one piece
of text, and equal strings have equal lowest grams, so they meet in one bucket.

A bucket is sorted in two ways, as suffix arrays are: a multikey quicksort
orders the strings by their first bytes, four at a time; the groups that still
agree then go into blind tries, which look only at places where the members of
a group differ.  Strings that reach a leaf together are equal.

Pieces that occur in several documents of one task are settled there, and
grams that are frequent in the corpus are chosen last, so a passage that a large
part of the corpus shares does not fill a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroscope.llm.shared import dealt_out
from metroscope.llm.word_hashes import mix

SPAN = 50
GRAM = 8
#: Words of four bytes by which all strings are sorted before tries take over.
SHALLOW = 4
#: Text handled at a time in a task, and text of pieces in a bucket.
PART_BYTES = 1 << 25
BUCKET_BYTES = 1 << 24
BLOCK = 1 << 16
#: Grams fall into this many slots; slots above this share of the corpus count as frequent.
SLOTS = 1 << 20
FREQUENT = 2e-5
SAMPLE = 0.01
WINDOWS = 1 << 21
NO_KEY = -(1 << 63)


def _load(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The four bytes from each place on, as numbers that sort like the bytes."""
    return np.ndarray(len(data) - 3, ">u4", data, 0, (1,))[at].astype(np.uint64)


def _split(rows: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts rows and numbers the groups of equal keys; rows whose key no other has drop out."""
    order = np.argsort(key)
    rows, key = rows[order], key[order]
    new = np.ones(len(rows), bool)
    new[1:] = key[1:] != key[:-1]
    size = np.diff(np.r_[np.flatnonzero(new), len(rows)])
    several = np.repeat(size > 1, size)
    return rows[several], (np.cumsum(new, dtype=np.uint64) - np.uint64(1))[several]


def equal_strings(data: np.ndarray, at: np.ndarray, length: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strings that occur more than once in their group, sorted, with a number for each distinct one.

    String i has ``length[i]`` bytes, at least four, from place ``at[i]`` on; a
    group's strings have one length.
    """
    def word(rows: np.ndarray, nth: np.ndarray | int) -> np.ndarray:
        return _load(data, at[rows] + np.minimum(4 * nth, length[rows] - 4))

    n_words = -(-int(length.max(initial=4)) // 4)
    high = np.uint64(32)
    rows, group = _split(np.arange(len(at)), group)
    for nth in range(min(SHALLOW, n_words)):
        rows, group = _split(rows, group << high | word(rows, nth))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    total = 0
    while len(rows):
        new = np.r_[True, group[1:] != group[:-1]]
        first, of = np.flatnonzero(new), np.cumsum(new) - 1
        branch = np.full(len(first), n_words)  # where a group's members first differ
        for nth in reversed(range(SHALLOW, n_words)):
            words = word(rows, nth)
            branch[np.logical_or.reduceat(words != words[first][of], first)] = nth
        leaf = (branch == n_words)[of]
        found.append((rows[leaf], of[leaf] + total))
        total += len(first)
        rows, of = rows[~leaf], of[~leaf]
        rows, group = _split(rows, of.astype(np.uint64) << high | word(rows, branch[of]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _later(rows: np.ndarray, string: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Those of the sorted ``rows`` whose string is also in a document with a smaller key."""
    if not len(rows):
        return rows
    order = np.argsort(string, kind="stable")
    rows, string = rows[order], string[order]
    new = np.r_[True, string[1:] != string[:-1]]
    lowest = np.minimum.reduceat(doc[rows], np.flatnonzero(new))
    return rows[doc[rows] > lowest[np.cumsum(new) - 1]]


class Pieces:
    """Pieces of text: ``size`` strings that start at neighbouring places and share the gram ``low``.

    ``at`` is where a piece stands in ``data``, ``start`` where in its document ``doc``, ``tag``.
    """

    FIELDS = (("low", "<u4"), ("doc", "<i8"), ("tag", "<i8"), ("start", "<i4"), ("size", "<u1"))

    def __init__(self, data: np.ndarray, at: np.ndarray, **fields: np.ndarray):
        self.data, self.at, self.fields = data, at, fields
        self.__dict__.update(fields)

    def __len__(self) -> int:
        return len(self.at)

    def take(self, rows: np.ndarray | slice) -> Pieces:
        return Pieces(self.data, self.at[rows], **{n: x[rows] for n, x in self.fields.items()})

    def shared(self) -> np.ndarray:
        """Pieces, sorted by gram, whose gram several documents have."""
        order = np.argsort(self.low)
        if not len(order):
            return order
        low, doc = self.low[order], self.doc[order]
        first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
        return order[np.repeat(several, np.diff(np.r_[first, len(order)]))]

    def copies(self, span: int) -> np.ndarray:
        """Pieces that a document with a smaller key has as a whole."""
        kind = self.low.astype(np.int64) << 8 | self.size
        return _later(*equal_strings(self.data, self.at, self.size.astype(np.int64) + span - 1, kind), self.doc)

    def overlaps(self, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of which strings are in a document with a smaller key, and the first and last such string of each."""
        size = self.size.astype(np.int64)
        piece = np.repeat(np.arange(len(self)), size)
        nth = np.arange(len(piece)) - np.repeat(np.cumsum(size) - size, size)
        found = np.sort(_later(*equal_strings(
            self.data, self.at[piece] + nth, np.full(len(piece), span), self.low[piece].astype(np.int64)), self.doc[piece]))
        piece, nth = piece[found], nth[found]
        first = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]]) if len(piece) else piece
        return piece[first], nth[first], nth[np.r_[first[1:], len(piece)] - 1] if len(piece) else nth

    def pack(self, span: int) -> bytes:
        """The pieces with their text as compressed bytes; numbers stand byte by byte, which packs better."""
        raw, size = self.data.tobytes(), self.size.tolist()
        text = b"".join([raw[a:a + n + span - 1] for a, n in zip(self.at.tolist(), size)])
        head = b"".join(self.fields[n].astype(kind).view(np.uint8).reshape(len(self), -1).T.tobytes() for n, kind in self.FIELDS)
        body = len(self).to_bytes(4, "little") + head + text
        return len(body).to_bytes(8, "little") + pa.Codec("zstd", compression_level=5).compress(body, asbytes=True)

    @classmethod
    def unpack(cls, packed: list[bytes], span: int) -> Pieces:
        parts: dict[str, list[np.ndarray]] = {n: [] for n, _ in cls.FIELDS}
        texts = []
        for p in packed:
            body = np.frombuffer(pa.decompress(p[8:], int.from_bytes(p[:8], "little"), "zstd", asbytes=True), np.uint8)
            n, at = int(body[:4].view("<u4")[0]), 4
            for name, kind in cls.FIELDS:
                width = np.dtype(kind).itemsize
                parts[name].append(body[at:at + n * width].reshape(width, n).T.copy().view(kind)[:, 0])
                at += n * width
            texts.append(body[at:])
        fields = {n: np.concatenate(x) for n, x in parts.items()}
        length = fields["size"].astype(np.int64) + span - 1
        return cls(np.concatenate([*texts, np.zeros(8, np.uint8)]), np.cumsum(length) - length, **fields)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the eight bytes from every place on."""
    return mix(np.ndarray(len(data) - GRAM + 1, "<u8", data, 0, (1,)).astype(np.uint64))


def _pieces(data: np.ndarray, ends: np.ndarray, span: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and lowest gram of the pieces of texts that end at ``ends``."""
    starts = np.r_[0, ends[:-1]]
    stops = np.maximum(ends - span + 1, starts)  # the first places too late for a whole string
    edges = np.unique(np.r_[starts, stops])
    width = span - GRAM + 1
    at, low = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
        b = min(a + BLOCK, int(ends[-1]))
        grams = _grams(data[a:b + span - 1])
        grams = grams >> np.uint64(1) | frequent[(grams & np.uint64(SLOTS - 1)).astype(np.int64)]
        step = 1
        while 2 * step <= width:
            grams = np.minimum(grams[:-step], grams[step:])
            step *= 2
        if step < width:
            grams = np.minimum(grams[:step - width], grams[width - step:])
        new = np.ones(b - a, bool)
        new[1:] = grams[1:] != grams[:-1]
        new[edges[np.searchsorted(edges, a):np.searchsorted(edges, b)] - a] = True
        found = np.flatnonzero(new)
        at.append(found + a)
        low.append(grams[found])
    at, low = np.concatenate(at), np.concatenate(low)
    size = np.diff(np.r_[at, ends[-1] if len(ends) else 0])
    whole = at < stops[np.searchsorted(ends, at, "right")] if len(at) else np.zeros(0, bool)
    at, low, size = at[whole], low[whole], size[whole]
    times = -(-size // width)  # periodic text: a gram may stay the lowest for longer than a string
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return np.repeat(at, times) + nth * width, np.minimum(np.repeat(size, times) - nth * width, width), np.repeat(low, times)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in parts of about ``PART_BYTES`` with their text (last column) as one array and each text's end in it."""
    texts = batch.column(batch.num_columns - 1).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        upto = max(int(np.searchsorted(offsets, offsets[at] + PART_BYTES, "right")) - 1, at + 1)
        part = np.concatenate([data[offsets[at]:offsets[upto]], np.zeros(SPAN * 2, np.uint8)])
        yield batch.slice(at, upto - at), part, offsets[at + 1:upto + 1] - offsets[at]
        at = upto


def frequent_grams(texts: DataFrame, sample: float = SAMPLE) -> np.ndarray:
    """A mark for each slot of grams that make up much of the corpus: at most 1 / ``FREQUENT`` slots have one.

    A sample is enough, as marks only decide which bucket compares a string.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, ends in _parts(batch):
                seen = np.zeros(SLOTS, np.int64)
                for a in range(0, int(ends[-1]), BLOCK):
                    grams = _grams(data[a:min(a + BLOCK, int(ends[-1])) + GRAM - 1])
                    seen += np.bincount((grams & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
                slots = np.flatnonzero(seen > max(FREQUENT / 8 * seen.sum(), 1))
                yield pa.record_batch({"slot": pa.array(np.r_[-1, slots]), "n": pa.array(np.r_[seen.sum(), seen[slots]])})

    counts = texts.select("text").sample(sample, 7).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    everything = counts.where("slot = -1").select("n").scalar()
    marks = np.zeros(SLOTS, np.uint64)
    marks[[r.slot for r in counts.where((F.col("slot") >= 0) & (F.col("n") > FREQUENT * everything)).collect()]] = 1 << 63
    return marks


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN) -> DataFrame:
    """Where documents repeat earlier ones: ``id``, ``tag`` and ``place``, ranges of bytes that may overlap.

    A range is start * 2^32 + end.  ``id`` and ``tag`` are those of :func:`identified`.
    """
    if not 2 * GRAM <= span <= 2 * SPAN:
        raise ValueError(f"span must be from {2 * GRAM} to {2 * SPAN}")
    spark = docs.sparkSession
    rows = identified(docs, key, text).select("id", "tag", _bytes(text).alias("text"))
    marks = spark.sparkContext.broadcast(frequent_grams(rows))
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = 1 + 3 * n_bytes // BUCKET_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, ends in _parts(batch):
                at, size, low = _pieces(data, ends, span, marks.value)
                row = np.searchsorted(ends, at, "right")
                low = mix(low) >> np.uint64(32)
                pieces = Pieces(data, at, low=low, size=size, start=at - np.r_[0, ends[:-1]][row],
                                doc=part.column(0).to_numpy()[row], tag=part.column(1).to_numpy()[row])
                shared = pieces.shared()
                settled = np.zeros(len(pieces), bool)
                settled[shared[pieces.take(shared).copies(span)]] = True
                done = pieces.take(settled)
                yield from _ranges(done, 0, done.size.astype(np.int64) - 1, span)
                order = np.flatnonzero(~settled)
                order = order[np.argsort(low[order])]
                bucket = (low[order] * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
                first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else bucket
                for a, b in zip(first.tolist(), [*first[1:].tolist(), len(order)]):
                    yield _row(bucket=int(bucket[a]), body=pieces.take(order[a:b]).pack(span))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for bucket, body, ids, tags, places in zip(*(c.to_pylist() if i < 2 else c for i, c in enumerate(batch.columns))):
                if body is None:
                    yield pa.record_batch([ids.values, tags.values, places.values], ["id", "tag", "place"])
                    continue
                if bucket != now:
                    yield from _compared(held, span)
                    now, held = bucket, []
                held.append(body)
        yield from _compared(held, span)

    kind = "bucket long, body binary, ids array<long>, tags array<long>, places array<long>"
    return dealt_out(rows.mapInArrow(cut, kind), "bucket").sortWithinPartitions("bucket").mapInArrow(compare, "id long, tag long, place long")


def _row(bucket: int, body: bytes | None = None, *lists: np.ndarray) -> pa.RecordBatch:
    lists = [pa.array([x], pa.list_(pa.int64())) for x in lists] or [pa.nulls(1, pa.list_(pa.int64()))] * 3
    return pa.record_batch([pa.array([bucket], pa.int64()), pa.array([body], pa.binary()), *lists], ["bucket", "body", "ids", "tags", "places"])


def _places(pieces: Pieces, first: np.ndarray | int, last: np.ndarray, span: int) -> np.ndarray:
    start = pieces.start.astype(np.int64)
    return (start + first) << 32 | (start + last + span)


def _ranges(done: Pieces, first: np.ndarray | int, last: np.ndarray, span: int) -> Iterator[pa.RecordBatch]:
    """Ranges that are settled already, dealt over all buckets."""
    places = _places(done, first, last, span)
    for a in range(0, len(done), 4096):
        b = a + 4096
        yield _row(int(done.low[a]), None, done.doc[a:b], done.tag[a:b], places[a:b])


def _compared(packed: list[bytes], span: int) -> Iterator[pa.RecordBatch]:
    """The ranges of a bucket's pieces that documents with smaller keys have."""
    if not packed:
        return
    pieces = Pieces.unpack(packed, span)
    pieces = pieces.take(pieces.shared())
    copies = np.zeros(len(pieces), bool)
    copies[pieces.copies(span)] = True
    found = [(pieces.take(copies), 0, pieces.size[copies].astype(np.int64) - 1)]
    rest = pieces.take(~copies)
    upto = np.cumsum(rest.size, dtype=np.int64)
    last = np.flatnonzero(np.r_[rest.low[1:] != rest.low[:-1], True]) + 1 if len(rest) else np.zeros(0, np.int64)
    a = 0
    while a < len(rest):  # whole groups, about ``WINDOWS`` strings at a time
        b = int(last[np.searchsorted(last, min(max(int(np.searchsorted(upto, upto[a] + WINDOWS)), a + 1), len(rest)))])
        part = rest.take(slice(a, b))
        rows, low, high = part.overlaps(span)
        found.append((part.take(rows), low, high))
        a = b
    for part, low, high in found:
        yield pa.record_batch([pa.array(part.doc), pa.array(part.tag), pa.array(_places(part, low, high, span))], ["id", "tag", "place"])


def identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` as ``id``, ``tag`` and ``row``, its own columns.

    A null key is the smallest.  Where keys repeat, ``tag`` tells their texts apart.
    """
    repeated = docs.groupBy(key).count().where("count > 1").limit(1).count()
    return docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"),
        (F.xxhash64(F.coalesce(F.col(text), F.lit(""))) if repeated else F.lit(0).cast("long")).alias("tag"), F.struct(*docs.columns).alias("row"))


def _bytes(text: str) -> Column:
    """The text of an identified row; null is empty."""
    return F.coalesce(F.col("row")[text], F.lit("")).cast("binary")


KEPT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])


@F.arrow_udf(KEPT)
def _without(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Each text without its ranges, the bytes removed and the number of runs that they form."""
    kept, removed, spans = [], [], []
    for text, ranges in zip(texts, places):
        text = text.as_py()
        at, parts, runs = 0, [], 0
        if ranges.is_valid:
            for place in np.sort(ranges.values.to_numpy()).tolist():
                start, end = place >> 32, place & 0xFFFFFFFF
                if start > at or not runs:
                    parts.append(text[at:start])
                    runs += 1
                at = max(at, end)
        parts.append(text[at:])
        kept.append(b"".join(parts))
        removed.append(len(text) - len(kept[-1]))
        spans.append(runs)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed), pa.array(spans)], ["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN) -> DataFrame:
    """The columns of ``docs`` in the struct ``row``, with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` holds the UTF-8 bytes of the text without those that lie in a string
    of ``span`` bytes which also starts in a document with a smaller key; it may
    begin or end within a character.  Repeats inside one document stay.  Keys are
    integers, null the smallest; rows with equal keys do not affect each other.
    Null and short texts lose nothing.
    """
    places = find_repeats(docs, key, text, span).groupBy("id", "tag").agg(F.collect_list("place").alias("places"))
    cut = _without(_bytes(text), "places")
    return identified(docs, key, text).join(places, ["id", "tag"], "left").select(
        "row", F.octet_length(_bytes(text)).cast("long").alias("n_bytes"), cut.alias("cut")).select("row", "n_bytes", "cut.*")
