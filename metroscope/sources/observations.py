"""Validation and de-duplication of the monthly observations.

The observations are the fact table: one row per (series, year, period), but
published with exact repeats, revised figures for the same key, padded ids and
the odd unreadable value.  ``validate`` splits readable rows from a
quarantine; ``keep_lowest`` reduces each key to one row.

Both are narrow or partially aggregated, so they run as a single shuffle keyed
by (series_id, year, period): fine-grained keys that stay balanced even when
one metro holds a large share of the rows.  Jobs over a whole table deal its
rows out by key first (``deal``), so that the memory of a task follows from the
number of rows dealt to it and not from the size of the files that it reads.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroscope.functions.text import MISSING_MARK, clean, decimal_value, is_readable_value
from metroscope.sources.tables import check_columns

KEY = ("series_id", "year", "period")
VALID_COLUMNS = ("series_id", "year", "period", "value_text", "value", "missing", "footnote_codes")


class ObservationLoad(NamedTuple):
    valid: DataFrame
    """Readable rows, trimmed and typed, not yet de-duplicated."""
    quarantine: DataFrame
    """Unreadable rows, kept whole as they were read."""


def validate(raw: DataFrame) -> ObservationLoad:
    """Trim the text fields and split readable rows from unreadable ones.

    A value is readable when it is '-' or a decimal number that fits
    decimal(18,4); everything else goes to the quarantine, unchanged.
    """
    check_columns(raw, "sm_observations")
    value_text = clean("value")
    value = decimal_value(value_text)
    readable = F.coalesce(is_readable_value(value_text) & value.isNotNull(), F.lit(False))
    valid = raw.where(readable).select(
        clean("series_id").alias("series_id"),
        F.col("year").cast("int").alias("year"),
        clean("period").alias("period"),
        value_text.alias("value_text"),
        value.alias("value"),
        (value_text == MISSING_MARK).alias("missing"),
        F.col("footnote_codes"),
    )
    quarantine = raw.where(~readable)
    return ObservationLoad(valid, quarantine)


def deal(rows: DataFrame, n_rows: int, *by: str) -> DataFrame:
    """``rows``, about ``n_rows`` of them, dealt out by key (or the columns ``by``) in parts of bounded size.

    A grouping by these columns that follows needs no other shuffle, and holds one
    part in memory instead of all that a task reads.  A part has up to 250,000 rows;
    beyond 200 parts, which a shuffle writes without gathering rows in memory, parts
    first grow to 2,000,000 rows.
    """
    parts = max(min(200, -(-n_rows // 250_000)), -(-n_rows // 2_000_000), 1)
    return rows.repartition(parts, *(by or KEY))


def keep_lowest(
    rows: DataFrame,
    key: tuple[str, ...] = KEY,
    carry: tuple[str, ...] = ("value", "value_text", "missing", "footnote_codes"),
) -> DataFrame:
    """One row per ``key``: the one with the lowest value ('-' counts as 0).

    Ties are broken by the remaining ``carry`` columns in order (nulls first),
    so the result does not depend on row order.  ``min`` over a struct is an
    ordinary aggregate: Spark combines map-side before the shuffle, so a key
    that repeats many times costs no more than one row per map task.
    """
    best = F.min(F.struct(*[F.col(c) for c in carry])).alias("_best")
    return rows.groupBy(*key).agg(best).select(
        *key, *[F.col(f"_best.{c}").alias(c) for c in carry]
    )


def load(raw: DataFrame) -> DataFrame:
    """The validated observation table: one row per (series_id, year, period)."""
    return keep_lowest(validate(raw).valid).select(*VALID_COLUMNS)


def settle(raw: DataFrame) -> DataFrame:
    """One pass that holds all results of a load, to be stored and then read by the functions below.

    There is one row per key of the readable rows, with the ``best`` of them and
    how many ``rows`` it stands for, and one per unreadable row, kept whole in
    ``rejected``.  Each unreadable row has its own number in the grouping, so that
    many of them under one key spread over all tasks.  The rows are counted first,
    which reads no column, to deal them out in parts of bounded size.
    """
    check_columns(raw, "sm_observations")
    value_text = clean("value")
    value = decimal_value(value_text)
    readable = F.coalesce(is_readable_value(value_text) & value.isNotNull(), F.lit(False))
    best = F.struct(value.alias("value"), value_text.alias("value_text"),
                    (value_text == MISSING_MARK).alias("missing"), F.col("footnote_codes"))
    rows = raw.select(
        clean("series_id").alias("series_id"), F.col("year").cast("int").alias("year"), clean("period").alias("period"),
        F.when(readable, best).alias("best"),
        F.when(~readable, F.struct(*[F.col(f"`{c}`") for c in raw.columns])).alias("rejected"),
        F.when(~readable, F.monotonically_increasing_id()).alias("reject"),
    )
    return deal(rows, raw.count(), *KEY, "reject").groupBy(*KEY, "reject").agg(
        F.min("best").alias("best"), F.first("rejected").alias("rejected"), F.count(F.lit(1)).alias("rows"))


def settled_valid(settled: DataFrame) -> DataFrame:
    """The validated observations, as ``load`` returns them."""
    return settled.where(F.col("reject").isNull()).select(*KEY, "best.*").select(*VALID_COLUMNS)


def settled_quarantine(settled: DataFrame) -> DataFrame:
    """The unreadable rows as they were read."""
    return settled.where(F.col("reject").isNotNull()).select("rejected.*")


def settled_counts(settled: DataFrame) -> DataFrame:
    """The counts of the load, as ``load_counts`` returns them."""
    valid = F.col("reject").isNull()
    return _measures(settled.agg(
        F.sum("rows").alias("read"),
        F.sum(F.when(~valid, F.col("rows"))).alias("quarantined"),
        F.sum(F.when(valid, F.col("rows"))).alias("valid"),
        F.count(F.when(valid, F.lit(1))).alias("kept"),
    ))


def load_counts(raw: DataFrame) -> DataFrame:
    """Counts of one load: rows read, quarantined, valid, kept, and merged away as repeats.

    One pass: rows are dealt out by trimmed key in parts of bounded size,
    reduced per key, then totalled.  Returned long-form as (measure, rows).
    """
    check_columns(raw, "sm_observations")
    value_text = clean("value")
    readable = F.coalesce(
        is_readable_value(value_text) & decimal_value(value_text).isNotNull(), F.lit(False)
    )
    rows = raw.select(
        clean("series_id").alias("series_id"), "year", clean("period").alias("period"), readable.cast("long").alias("valid")
    )
    per_key = deal(rows, raw.count()).groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), F.sum("valid").alias("valid"))
    return _measures(per_key.agg(
        F.sum("rows").alias("read"),
        F.sum(F.col("rows") - F.col("valid")).alias("quarantined"),
        F.sum("valid").alias("valid"),
        F.sum((F.col("valid") > 0).cast("long")).alias("kept"),
    ))


def _measures(totals: DataFrame) -> DataFrame:
    """One row of totals as (measure, rows), 0 where there was nothing to add up."""
    counts = {m: F.coalesce(F.col(m), F.lit(0)).cast("long") for m in ("read", "quarantined", "valid", "kept")}
    counts["merged"] = counts["valid"] - counts["kept"]
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), n.alias("rows")) for m, n in counts.items()
    ])).alias("_m")).select("_m.measure", "_m.rows")
