"""Growth measures over long metric tables.

All windows are partitioned by the series key (metric, area), so each task
sorts only the handful of years of its own areas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroscope.functions.growth import pct_change


def _window(keys: Sequence[str], year: str):
    return Window.partitionBy(*keys).orderBy(year)


def yearly_growth(
    df: DataFrame,
    keys: Sequence[str] = ("area_code",),
    value: str = "value",
    year: str = "year",
    out: str = "yearly_growth_pct",
) -> DataFrame:
    """Year-over-year growth in percent.

    The previous value is that of the previous available year, even across a
    gap.  The first year of a series is 0.0; a zero or missing previous value
    gives null.
    """
    w = _window(keys, year)
    prev = F.lag(value).over(w)
    return df.withColumn(
        out, F.when(F.row_number().over(w) == 1, F.lit(0.0)).otherwise(pct_change(F.col(value), prev))
    )


def cumulative_growth(
    df: DataFrame,
    keys: Sequence[str] = ("area_code",),
    value: str = "value",
    year: str = "year",
    out: str = "cumulative_growth_pct",
) -> DataFrame:
    """Growth in percent since the series' earliest year; null when that base is 0."""
    w = _window(keys, year).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = F.first(value).over(w)
    return df.withColumn(out, pct_change(F.col(value), base))


def first_to_last(value: str, year: str = "year") -> Column:
    """Aggregate: growth in percent from the group's first year to its last."""
    return pct_change(F.max_by(value, year), F.min_by(value, year))


def total_growth(
    df: DataFrame,
    keys: Sequence[str] = ("area_code",),
    value: str = "value",
    year: str = "year",
) -> DataFrame:
    """First-to-last growth per series: one aggregate, combined map-side."""
    return (
        df.groupBy(*keys)
        .agg(
            F.min(year).cast("int").alias("first_year"),
            F.max(year).cast("int").alias("last_year"),
            first_to_last(value, year).alias("total_growth_pct"),
        )
    )


def rank_growth(
    totals: DataFrame,
    partition: Sequence[str] = (),
    growth: str = "total_growth_pct",
    tie: str = "area_code",
) -> DataFrame:
    """Adds ``rank_top`` (fastest first) and ``rank_bottom`` (slowest first).

    Nulls rank last on both sides and ties go to the lower area code.  The
    input holds one row per area, so a partition is as large as the number
    of areas of one metric, never the raw data.
    """
    top = Window.partitionBy(*partition).orderBy(F.desc_nulls_last(growth), F.asc(tie))
    bottom = Window.partitionBy(*partition).orderBy(F.asc_nulls_last(growth), F.asc(tie))
    return totals.withColumn("rank_top", F.row_number().over(top).cast("int")).withColumn(
        "rank_bottom", F.row_number().over(bottom).cast("int")
    )


def top_bottom(
    totals: DataFrame,
    n: int,
    growth: str = "total_growth_pct",
    tie: str = "area_code",
) -> DataFrame:
    """The ``n`` fastest ('top') and ``n`` slowest ('bottom') rows with their rank.

    Each side is a top-k (``orderBy().limit()``, planned as
    TakeOrderedAndProject: every task keeps its own best ``n`` and only those
    reach the final merge), so the cost does not depend on sorting all areas.
    Ranks are then numbered over the at most ``n`` rows kept.  Nulls rank last
    and ties go to the lower ``tie`` value.
    """
    out = None
    for side, order in (
        ("top", [F.desc_nulls_last(growth), F.asc(tie)]),
        ("bottom", [F.asc_nulls_last(growth), F.asc(tie)]),
    ):
        best = totals.orderBy(*order).limit(n)
        numbered = best.select(
            F.lit(side).alias("side"),
            F.row_number().over(Window.partitionBy(F.lit(side)).orderBy(*order)).cast("int").alias("rank"),
            "*",
        )
        out = numbered if out is None else out.unionByName(numbered)
    return out


def sort_by_growth(df: DataFrame, ascending: bool, growth: str = "total_growth_pct", tie: str = "area_code") -> DataFrame:
    """Order a report by total growth (nulls last), ties by area code."""
    order = F.asc_nulls_last(growth) if ascending else F.desc_nulls_last(growth)
    return df.orderBy(order, F.asc(tie))
