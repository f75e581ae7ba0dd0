"""Measures over monthly series: recoveries, gaps, seasons and breaks of trend.

A monthly series is a table with one row per series key and ``month`` (a date, the first
of the month).  Each series is a few hundred rows at most, so windows over one are small
however many series there are.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.functions.text import MISSING_MARK, scaled_whole
from metroscope.operators.metrics import relevant_rows
from metroscope.operators.series import employment_series

MONTHS = "^M(0[1-9]|1[0-2])$"
KEYS = ("measure", "area_code")


def month_number(month: str | Column) -> Column:
    """Months since year 0, so that calendar distances are differences."""
    return F.year(month) * 12 + F.month(month)


def monthly_jobs(raw_observations: DataFrame, wanted: DataFrame) -> DataFrame:
    """Jobs by month of the ``wanted`` series, in all years, with the columns of ``wanted``.

    '-' and unreadable text are no values.  Repeated rows are kept for the
    caller to aggregate by month, so that one aggregation settles them.
    """
    rows = relevant_rows(raw_observations, wanted, replace(DEFAULT, start_year=-9999, end_year=9999))
    return rows.where(F.col("readable") & (F.col("_value_text") != MISSING_MARK) & F.col("_period").rlike(MONTHS)).select(
        *[F.col("_sid" if c == "series_id" else c).alias(c) for c in wanted.columns],
        F.make_date("year", F.substring("_period", 2, 2).cast("int"), F.lit(1)).alias("month"),
        scaled_whole("_value", 1000).alias("jobs"),
    )


def monthly_home_values(home_values: DataFrame) -> DataFrame:
    """``area_code``, ``month`` and ``value``: the lowest single-family value dated on the month's last day."""
    return (
        home_values.where((F.col("date") == F.last_day("date")) & F.col("area_code").isNotNull() & F.col("zhvi_single_family").isNotNull())
        .groupBy("area_code", F.trunc("date", "month").alias("month")).agg(F.min("zhvi_single_family").alias("value"))
    )


def monthly_measures(home_values: DataFrame, series: DataFrame, raw_observations: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Home values and jobs of all areas: ``measure``, ``area_code``, ``month``, ``value``."""
    jobs = monthly_jobs(raw_observations, employment_series(series, config)).groupBy("area_code", "month").agg(F.min("jobs").alias("value"))
    parts = [("home_value", monthly_home_values(home_values)), ("employment", jobs)]
    tagged = [df.select(F.lit(name).alias("measure"), F.col("area_code").cast("int").alias("area_code"), "month",
                        F.col("value").cast("long").alias("value")) for name, df in parts]
    return tagged[0].unionByName(tagged[1])


def recoveries(values: DataFrame, last_peak: datetime.date = datetime.date(2008, 12, 1), keys: Sequence[str] = KEYS) -> DataFrame:
    """The fall of each series from its peak up to ``last_peak``, and its recovery.

    The peak is the latest month with the highest value up to then.  The series
    recovers in the first later month that reaches it.  The trough is the earliest
    month with the lowest value between the two.  Series that begin later are left out.
    """
    series = Window.partitionBy(*keys)
    point = F.struct("value", "month")
    peak = F.max(F.when(F.col("month") <= F.lit(last_peak), point)).over(series)
    later = F.col("month") > F.col("peak.month")
    marked = values.withColumn("peak", peak).where("peak is not null").withColumn(
        "recovered", F.min(F.when(later & (F.col("value") >= F.col("peak.value")), F.col("month"))).over(series))
    fallen = later & (F.col("recovered").isNull() | (F.col("month") < F.col("recovered")))
    found = marked.groupBy(*keys, "peak", "recovered").agg(F.min(F.when(fallen, point)).alias("trough"))
    high, low = F.col("peak.value"), F.col("trough.value")
    fall = F.when(high == 0, None).when(low.isNull(), 0.0).otherwise((high - low).cast("double") * 100.0 / high)
    return found.select(
        *keys, F.col("peak.month").alias("peak_month"), high.alias("peak_value"), F.col("trough.month").alias("trough_month"),
        low.alias("trough_value"), fall.alias("fall_pct"), F.col("recovered").alias("recovered_month"),
        (month_number("recovered") - month_number("peak.month")).cast("int").alias("months_to_recover"),
    )


def fill_months(values: DataFrame, keys: Sequence[str] = ("area_code",)) -> DataFrame:
    """Adds the months that a series lacks between two others, on the straight line between them, as ``is_filled``."""
    order = Window.partitionBy(*keys).orderBy("month")
    following = F.lead(F.struct("month", "value")).over(order)
    gap = F.coalesce(month_number("next.month") - month_number("month"), F.lit(1))
    steps = values.withColumn("next", following).withColumn("gap", gap).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
    line = F.col("value") + (F.col("next.value") - F.col("value")).cast("double") * F.col("step") / F.col("gap")
    return steps.select(
        *keys, F.add_months("month", F.col("step")).alias("month"),
        F.when(F.col("step") == 0, F.col("value").cast("double")).otherwise(line).alias("value"), (F.col("step") > 0).alias("is_filled"))


def seasonally_adjusted(values: DataFrame, key: str = "series_id", value: str = "jobs") -> DataFrame:
    """Adds ``adjusted``: each value without the usual share of its calendar month.

    The trend is a centred mean over a year, the months at both ends counting half.
    A calendar month's factor is its mean ratio to the trend, relative to the mean
    of all twelve.  A series in which a month has no ratio, or no positive factor, has
    no adjusted values.
    """
    series = Window.partitionBy(key)
    near = series.orderBy("_nth")
    year, inner = near.rangeBetween(-6, 6), near.rangeBetween(-5, 5)
    trend = F.when(F.count(value).over(year) == 13, (F.sum(value).over(year) + F.sum(value).over(inner)) / F.lit(24.0))
    means = F.array(*[F.avg(F.when(F.month("month") == m, F.col("_ratio"))).over(series) for m in range(1, 13)])
    usual = F.aggregate("_means", F.lit(0.0), lambda total, mean: total + mean) / 12
    usable = F.forall("_means", lambda mean: F.coalesce(mean > 0, F.lit(False)))
    return (
        values.withColumn("_nth", month_number("month")).withColumn("_trend", trend)
        .withColumn("_ratio", F.when(F.col("_trend") > 0, F.col(value) / F.col("_trend"))).withColumn("_means", means)
        .withColumn("adjusted", F.when(usable, F.col(value) / (F.get("_means", F.month("month") - 1) / usual)))
        .drop("_nth", "_trend", "_ratio", "_means")
    )


def _line(n: Column, x: Column, y: Column, xx: Column, xy: Column, yy: Column) -> tuple[Column, Column]:
    """Slope and squared error of the least-squares line through points with these sums."""
    sxy, sxx = xy - x * y / n, xx - x * x / n
    return sxy / sxx, F.greatest(yy - y * y / n - sxy * sxy / sxx, F.lit(0.0))


def trend_breaks(values: DataFrame, least: int = 24, keys: Sequence[str] = KEYS) -> DataFrame:
    """Where each series changes its rate of growth most, and its growth before and after.

    Lines are fitted to the logarithm of positive values.  Running sums give the
    lines on both sides of every possible break, so no fit is repeated.  Both
    parts have at least ``least`` values; of breaks that are equally good to within
    1e-9 the earliest counts.
    """
    series = Window.partitionBy(*keys)
    before = series.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    x, y = month_number("month").cast("double"), F.log("value")
    # Sums about the mean lose no digits to large squares.
    points = (
        values.where("value > 0").withColumn("x", x - F.avg(x).over(series)).withColumn("y", y - F.avg(y).over(series))
        .withColumn("one", F.lit(1.0))
    )
    terms = {"n": F.col("one"), "x": F.col("x"), "y": F.col("y"), "xx": F.col("x") ** 2, "xy": F.col("x") * F.col("y"), "yy": F.col("y") ** 2}
    sums = points.select(
        *keys, "month", *[F.sum(t).over(series).alias(f"all_{c}") for c, t in terms.items()],
        *[F.coalesce(F.sum(t).over(before), F.lit(0.0)).alias(f"old_{c}") for c, t in terms.items()])
    possible = (F.col("old_n") >= least) & (F.col("all_n") - F.col("old_n") >= least)
    old, whole = ([F.col(f"{side}_{c}") for c in terms] for side in ("old", "all"))
    old_slope, old_error = _line(*old)
    new_slope, new_error = _line(*[a - b for a, b in zip(whole, old)])
    tried = (
        sums.withColumn("single", F.when(F.col("all_n") >= 2 * least, _line(*whole)[1]))
        .withColumn("fit", F.when(possible, F.struct((old_error + new_error).alias("error"), old_slope.alias("before"), new_slope.alias("after"))))
        .withColumn("lowest", F.min("fit.error").over(series))
    )
    best = F.min(F.when(F.col("fit.error") <= F.col("lowest") + 1e-9, F.struct("month", "fit")))
    found = tried.groupBy(*keys).agg(F.count("*").alias("months"), F.max("single").alias("single"), best.alias("best"))
    clear = F.col("single") >= 1e-9

    def growth(slope: str) -> Column:
        return F.when(clear, (F.exp(F.lit(12) * F.col(slope)) - 1) * 100)

    return found.select(
        *keys, "months", F.when(clear, F.col("best.month")).alias("break_month"),
        growth("best.fit.before").alias("growth_before_pct"), growth("best.fit.after").alias("growth_after_pct"),
        F.when(clear, (F.col("single") - F.col("best.fit.error")) * 100 / F.col("single")).alias("error_cut_pct"))
