"""Near-duplicate documents by SimHash fingerprints.

Every text is summarised in 64 bits; texts whose fingerprints differ in at most
``radius`` bits are linked, and linked texts form groups.

Equal fingerprints are first reduced to one.  Two fingerprints within the
radius agree on at least two of ``radius + 2`` blocks of bits, so only
fingerprints that share two blocks are compared.  The comparison is bit-sliced:
up to 64 fingerprints stand side by side as the bits of machine words, one word
for each bit position, and counters built from the same words add up 64
distances at a time.  A set of 64 is given up as soon as all of its distances
exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroscope.llm.components import connected_components
from metroscope.llm.shared import numbered, store_step

BITS = 64
SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Fingerprints that one comparison task holds at once; larger sets are cut into parts of this size.
PART = 2048


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is 1 when set in over half the shingles' hashes.

    Words are separated by ASCII white space and A-Z count as a-z.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    grams = zip(*(words[i:n + i] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((digest(join(g), SEED) for g in grams), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``bits``, the fingerprint as a signed 64-bit integer; a null text counts as empty."""

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        found = (fingerprint(t.as_py() or b"", shingle) for t in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return docs.select(key, bits(F.col(text)).alias("bits"))


def _planes(prints: np.ndarray, of: np.ndarray, lane: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints written vertically: word [b, k] holds bit b of the up to 64 members of block k."""
    square = np.zeros((n, BITS, BITS), np.uint8)
    square[of, :, lane] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(square, axis=2, bitorder="little").view("<u8")[:, :, 0].T.copy()


def _near(planes: np.ndarray, block: np.ndarray, query: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of a block and a query fingerprint: the pair's index and a word whose bits mark near members.

    The counters start so that they run over exactly when a distance exceeds the radius.
    """
    width = max(int(radius).bit_length(), 1)
    spare = (1 << width) - 1 - radius
    alive = np.arange(len(block))
    counters = [np.full(len(block), ALL if spare >> i & 1 else 0, np.uint64) for i in range(width)]
    over = np.zeros(len(block), np.uint64)
    for bit in range(BITS):
        wanted = (query >> np.uint64(bit)) & np.uint64(1)
        carry = planes[bit, block] ^ (np.uint64(0) - wanted)
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if bit % 8 == 7:
            keep = over != ALL
            if not keep.all():
                alive, block, query, over = alive[keep], block[keep], query[keep], over[keep]
                counters = [c[keep] for c in counters]
    return alive, ~over


def _linked(group: np.ndarray, node: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its part) among the members of each group; ``group`` is sorted."""
    n = len(group)
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    size = np.diff(np.r_[first, n])
    place = np.arange(n) - np.repeat(first, size)
    blocks = (size + BITS - 1) // BITS
    first_block = np.cumsum(blocks) - blocks
    of, lane = np.repeat(first_block, size) + place // BITS, place % BITS
    planes = _planes(prints, of, lane, int(blocks.sum()))
    start = np.zeros(int(blocks.sum()), np.int64)
    start[of[::-1]] = (np.arange(n) - lane)[::-1]
    members = np.bincount(of)
    valid = np.where(members == BITS, ALL, (np.uint64(1) << (members % BITS).astype(np.uint64)) - np.uint64(1))

    label = np.arange(n)
    pairs = np.repeat(blocks, size)
    ends = np.cumsum(pairs)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    at = 0
    while at < n:  # a bounded number of (member, block) pairs at a time
        upto = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (1 << 16), "right")), at + 1)
        who = np.repeat(np.arange(at, upto), pairs[at:upto])
        nth = np.arange(len(who)) - np.repeat(ends[at:upto] - pairs[at:upto] - (ends[at - 1] if at else 0), pairs[at:upto])
        block = np.repeat(first_block, size)[who] + nth
        found, near = _near(planes, block, prints[who], radius)
        near &= valid[block[found]]
        some = near != 0
        found, near = found[some], near[some]
        row, bit = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = who[found[row]], start[block[found[row]]] + bit
        a, b = a[a > b], b[a > b]
        links.append((a, b))
        at = upto
    a, b = (np.concatenate(x) for x in zip(*links))
    while True:  # smallest member that each one reaches
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    moved = label != np.arange(n)
    return node[moved], node[label[moved]]


def near_links(prints: DataFrame, radius: int = 3, part: int = PART) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``radius`` bits, from distinct (node, bits).

    Within each compared set a group of m near fingerprints gives m - 1 links,
    not all its pairs.  A set of more than ``part`` fingerprints is cut into
    parts and every two parts meet in a task of their own.
    """
    cuts = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    masks = [sum(1 << b for k in two for b in range(cuts[k], cuts[k + 1])) for two in combinations(range(radius + 2), 2)]
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    shared = prints.select("node", "bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(masks)
    ])).alias("k")).select("node", "bits", "k.*")
    sizes = shared.groupBy("table", "shared").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / part).cast("int")
    own = F.pmod(F.xxhash64("bits"), parts).cast("int")
    sets = (
        shared.join(sizes, ["table", "shared"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("node", "bits", F.xxhash64("table", "shared", F.least("own", "other"), F.greatest("own", "other")).alias("set"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rest = rows if rest is None else pa.concat_tables([rest, rows])
            group = rest.column("set").to_numpy()
            whole = int(np.searchsorted(group, group[-1]))  # the last set may go on in the next batch
            if whole:
                yield _link_rows(rest.slice(0, whole), radius)
                rest = rest.slice(whole)
        if rest is not None and len(rest):
            yield _link_rows(rest, radius)

    return (
        sets.repartition("set").sortWithinPartitions("set")
        .mapInArrow(link, "a long, b long").distinct()
    )


def _link_rows(rows: pa.Table, radius: int) -> pa.RecordBatch:
    """Links among the members of each set; ``rows`` are sorted by ``set`` and hold whole sets."""
    a, b = _linked(
        rows.column("set").to_numpy(), rows.column("node").to_numpy(), rows.column("bits").to_numpy().view(np.uint64), radius)
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Every document's ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key that can be reached over links between
    fingerprints at most ``radius`` bits apart; a document without neighbours is
    its own component.  One row per input row, repeated rows included; null and
    empty texts have fingerprint 0 and are linked like any other.  Rows with a
    null key link nothing themselves but are given the component of their
    fingerprint, if it has one.
    """
    prints = store_step(with_fingerprints(docs, shingle, key, text), "fingerprints")
    nodes = prints.where(F.col(key).isNotNull()).groupBy("bits").agg(F.min(key).cast("long").alias("node"))
    nodes = store_step(nodes, "nodes")
    roots = connected_components(near_links(nodes, radius))
    named = nodes.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(named, "bits", "left").select(
        key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest key.

    Rows with equal or null keys are documents of their own; a null key counts as the largest.
    """
    rows = numbered(docs)
    texts = rows.select("number", F.col("record")[text].alias("text"))
    groups = store_step(near_duplicates(texts, shingle, radius, "number").select("number", "component_id"), "groups")
    first = F.min(F.struct(F.col("key").isNull(), F.col("key"), F.col("number")))["number"]
    kept = groups.join(rows.select("number", F.col("record")[key].alias("key")), "number").groupBy("component_id").agg(first.alias("number"))
    # As a stored table its size is known, so Spark shuffles the texts only where the list is too long to broadcast.
    copies = store_step(groups.select("number").join(kept, "number", "left_anti"), "copies")
    return rows.join(copies, "number", "left_anti").select("record.*")
