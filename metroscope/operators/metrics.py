"""The four yearly metrics, each as a long table (area_code, year, value).

* employment  - average monthly total non-farm jobs,
* median pay  - median across industries of annual average hourly pay,
* home value  - single-family home value index on 30 June,
* population  - 1 July resident population estimate.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.functions.text import (
    METRO_SUFFIX,
    MISSING_MARK,
    cents,
    clean,
    decimal_value,
    digits_to_int,
    is_readable_value,
    scaled_whole,
)
from metroscope.operators.reshape import explode_series
from metroscope.operators.series import employment_series, pay_series, year_range
from metroscope.sources.tables import check_columns

RAW_OBSERVATION_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes")


class SeriesValues(NamedTuple):
    values: DataFrame
    """series_id, area_code, year, period, value, missing: one row per key."""
    rejects: DataFrame
    """Raw observation rows of the wanted series and years that are unreadable."""


def lowest_values(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per ``key`` with its lowest ``value`` and whether that row was '-'.

    Only the number matters to the metrics, so this is a plain ``min`` (hash
    aggregation, combined map-side) rather than a whole-row reduction.  A
    '-' counts as 0 and sorts before any other text of value 0, so the kept
    row is a missing mark exactly when the minimum is 0 and a '-' is present.
    """
    return rows.groupBy(*key).agg(
        F.min("value").alias("value"), F.bool_or("missing").alias("_any_missing")
    ).select(*key, "value", ((F.col("value") == 0) & F.col("_any_missing")).alias("missing"))


def relevant_rows(
    raw_observations: DataFrame,
    wanted: DataFrame,
    config: StudyConfig = DEFAULT,
    annual_only: bool | Column = False,
) -> DataFrame:
    """Raw observation rows of the ``wanted`` series in the study years, decoded.

    Keeps the raw columns (for reject reports) beside the trimmed id and
    period, the decoded value and a ``readable`` flag.  The year test runs
    on the raw column, so it reaches the Parquet scan; the join to the small
    series selection is broadcast when Spark's size estimate allows, else
    shuffled.  ``annual_only`` may be a column over ``wanted``'s columns to
    require period M13 for some series only.
    """
    check_columns(raw_observations, "sm_observations")
    value_text = clean("value")
    value = decimal_value(value_text)
    readable = F.coalesce(is_readable_value(value_text) & value.isNotNull(), F.lit(False))
    rows = year_range(raw_observations, config.start_year, config.end_year).select(
        *[F.col(c) for c in RAW_OBSERVATION_COLUMNS],
        clean("series_id").alias("_sid"),
        clean("period").alias("_period"),
        value_text.alias("_value_text"),
        value.alias("_value"),
        readable.alias("readable"),
    )
    joined = rows.join(wanted.withColumnRenamed("series_id", "_sid"), "_sid")
    annual = F.lit(annual_only) if isinstance(annual_only, bool) else annual_only
    return joined.where(~annual | (F.col("_period") == "M13"))


def values_and_rejects(relevant: DataFrame, extra: list[str]) -> SeriesValues:
    """Split :func:`relevant_rows` output into de-duplicated values and rejects."""
    valid = relevant.where("readable").select(
        F.col("_sid").alias("series_id"),
        *extra,
        F.col("year").cast("int").alias("year"),
        F.col("_period").alias("period"),
        F.col("_value").alias("value"),
        (F.col("_value_text") == MISSING_MARK).alias("missing"),
    )
    values = lowest_values(valid, key=("series_id", *extra, "year", "period"))
    rejects = relevant.where(~F.col("readable")).select(*RAW_OBSERVATION_COLUMNS)
    return SeriesValues(values, rejects)


def series_values(
    raw_observations: DataFrame,
    wanted: DataFrame,
    config: StudyConfig = DEFAULT,
    annual_only: bool | Column = False,
) -> SeriesValues:
    """De-duplicated observations of the ``wanted`` series, and their rejects."""
    extra = [c for c in wanted.columns if c != "series_id"]
    return values_and_rejects(relevant_rows(raw_observations, wanted, config, annual_only), extra)


def study_series(series: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Employment and pay series in one selection, tagged by ``metric``."""
    emp = employment_series(series, config).select(
        "series_id", "area_code", F.lit(None).cast("int").alias("supersector_code"),
        F.lit("employment").alias("metric"),
    )
    pay = pay_series(series).select(
        "series_id", "area_code", "supersector_code", F.lit("pay").alias("metric")
    )
    return emp.unionByName(pay)


STUDY_EXTRA = ["area_code", "supersector_code", "metric"]


def study_rows(series: DataFrame, raw_observations: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Relevant raw rows of both the employment and the pay series, in one pass."""
    return relevant_rows(
        raw_observations, study_series(series, config), config, annual_only=F.col("metric") == "pay"
    )


def study_values(
    series: DataFrame, raw_observations: DataFrame, config: StudyConfig = DEFAULT
) -> SeriesValues:
    """Employment and pay values from a single pass over the observations.

    The observation table is by far the largest input; reading it once and
    splitting by ``metric`` afterwards halves the scan and the shuffle.
    """
    return values_and_rejects(study_rows(series, raw_observations, config), STUDY_EXTRA)


def employment_from(values: DataFrame) -> DataFrame:
    """Yearly employment from de-duplicated employment values."""
    jobs = scaled_whole("value", 1000)
    return (
        values.groupBy("area_code", "year")
        .agg(F.sum(jobs).alias("_total"))
        .select("area_code", "year", F.expr("_total div 12").alias("employment"))
    )


def employment_and_pay(values: DataFrame) -> DataFrame:
    """Employment and median pay per (area, year) from :func:`study_values` output.

    One aggregation computes both: the conditional sum and the conditional
    median each ignore the other metric's rows.  ``employment`` is null where
    the area-year has no employment values, ``median_pay`` where it has no pay.
    """
    is_emp = F.col("metric") == "employment"
    jobs = F.when(is_emp, scaled_whole("value", 1000))
    dollars = F.when(~is_emp, F.col("value").cast("long"))
    agg = values.groupBy("area_code", "year").agg(
        F.sum(jobs).alias("_jobs"),
        F.count(jobs).alias("_emp_rows"),
        F.percentile(dollars, 0.5).alias("_pay"),
        F.count(dollars).alias("_pay_rows"),
    )
    return agg.select(
        "area_code",
        "year",
        F.when(F.col("_emp_rows") > 0, F.expr("_jobs div 12")).alias("employment"),
        F.when(F.col("_pay_rows") > 0, F.col("_pay").cast("long")).alias("median_pay"),
    )


def annual_employment(
    series: DataFrame, raw_observations: DataFrame, config: StudyConfig = DEFAULT
) -> SeriesValues:
    """Yearly employment per area: sum over the year's periods, integer-divided by 12.

    Values are thousands of jobs, decoded exactly (16.3 -> 16300).  A short
    year is understated and a '-' counts as 0, as in the published method.
    Returns ``area_code, year, employment`` plus the rejected rows.
    """
    sv = series_values(raw_observations, employment_series(series, config), config)
    return SeriesValues(employment_from(sv.values), sv.rejects)


def annual_employment_months_present(
    series: DataFrame, raw_observations: DataFrame, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Yearly employment averaged over the months actually reported.

    Only M01-M12 count.  '-' rows are ignored before repeated rows are settled, so
    a month that was missing at first and revised later counts; the average is truncated.
    """
    wanted = employment_series(series, config)
    stated = relevant_rows(raw_observations, wanted, config).where(F.col("_value_text") != MISSING_MARK)
    sv = values_and_rejects(stated, [c for c in wanted.columns if c != "series_id"])
    months = sv.values.where(F.col("period").rlike("^M(0[1-9]|1[0-2])$"))
    jobs = scaled_whole("value", 1000)
    return (
        months.groupBy("area_code", "year")
        .agg(F.sum(jobs).alias("_total"), F.count(F.lit(1)).alias("months"))
        .select(
            "area_code",
            "year",
            F.expr("_total div months").alias("employment"),
            F.col("months").cast("int").alias("months"),
        )
    )


def annual_pay(
    series: DataFrame, raw_observations: DataFrame, config: StudyConfig = DEFAULT
) -> SeriesValues:
    """Annual average hourly pay (period M13) of every industry pay series.

    Returns ``series_id, area_code, supersector_code, year, value, missing``.
    """
    return series_values(raw_observations, pay_series(series), config, annual_only=True)


def median_pay(
    pay: DataFrame, keys: tuple[str, ...] = ("area_code", "year"), skip_missing: bool = False
) -> DataFrame:
    """Median of whole-dollar pay per group; an even count truncates the mean.

    A '-' counts as 0, as published; ``skip_missing`` leaves such values out.

    ``percentile`` keeps a value->count map per group and merges partial maps,
    so a metro with very many industry series is combined map-side instead of
    being gathered into one list.
    """
    dollars = F.col("value").cast("long")
    if skip_missing:
        pay = pay.where(~F.col("missing"))
    return pay.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("series_count"),
        F.percentile(dollars, 0.5).cast("long").alias("median_pay"),
    )


def median_pay_cents(
    pay: DataFrame, keys: tuple[str, ...] = ("area_code", "year"), skip_missing: bool = False
) -> DataFrame:
    """Exact median of pay in dollars and cents per group.

    Computed on whole cents so the mean of two middle values is exact before
    the single division back to dollars.  ``skip_missing`` leaves '-' out
    instead of counting it as 0.
    """
    if skip_missing:
        pay = pay.where(~F.col("missing"))
    return pay.groupBy(*keys).agg(
        (F.percentile(cents("value"), 0.5) / F.lit(100.0)).alias("median_pay"),
        F.count(F.lit(1)).alias("series_count"),
    )


def metro_names(crosswalk: DataFrame) -> DataFrame:
    """Distinct metros of the county crosswalk: one name per trimmed code.

    The lowest trimmed name (binary order) wins when a metro is spelled two
    ways.  Returns ``cbsa_code, cbsa_name, county_count``.
    """
    named = crosswalk.where(F.col("cbsa_code").isNotNull() & F.col("cbsa_name").isNotNull())
    return named.groupBy(clean("cbsa_code").alias("cbsa_code")).agg(
        F.min(clean("cbsa_name")).alias("cbsa_name"),
        F.count(F.lit(1)).alias("county_count"),
    )


def snapshot_dates(config: StudyConfig = DEFAULT) -> list:
    """The snapshot day (30 June by default) of every study year."""
    import datetime

    return [
        datetime.date(y, config.snapshot_month, config.snapshot_day) for y in config.years
    ]


def june_rows(home_values: DataFrame, names: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Home values on the snapshot day of each study year, for named metros.

    ``home_values`` is the cleaned table (with ``area_code``).  The date test
    is an IN-list on the raw column, which Parquet can use to skip row groups.
    Returns ``area_code, year, home_value`` with possible repeats.
    """
    rows = home_values.where(
        F.col("date").isin(snapshot_dates(config))
        & F.col("area_code").isNotNull()
        & F.col("zhvi_single_family").isNotNull()
    )
    named = rows.join(
        names.select(F.col("cbsa_code").alias("region_name")), "region_name", "left_semi"
    )
    return named.select(
        "area_code", F.year("date").alias("year"), F.col("zhvi_single_family").alias("home_value")
    )


def complete_years(
    rows: DataFrame, value: str, config: StudyConfig = DEFAULT, keep: str = "min"
) -> DataFrame:
    """Lowest value per (area, year), for areas that have every study year.

    One aggregation keyed by area computes all years at once (one column per
    year, combined map-side), checks that none is missing, and unpivots back.
    No window or second shuffle is needed for the completeness test.
    """
    agg = F.min if keep == "min" else F.max
    per_year = [agg(F.when(F.col("year") == y, F.col(value))).alias(f"y{y}") for y in config.years]
    wide = rows.groupBy("area_code").agg(*per_year)
    complete = wide.where(
        F.lit(True) if not config.years else
        F.expr(" AND ".join(f"y{y} IS NOT NULL" for y in config.years))
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"y{y}").alias(value)) for y in config.years])
    ).alias("_s")
    return complete.select("area_code", stacked).select("area_code", "_s.year", f"_s.{value}")


def june_home_value(
    home_values: DataFrame, crosswalk: DataFrame, config: StudyConfig = DEFAULT
) -> DataFrame:
    """June home value of each named metro that has all study years."""
    rows = june_rows(home_values, metro_names(crosswalk), config)
    return complete_years(rows, "home_value", config)


def population_metric(raw_population: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Yearly population of metro areas from the wide estimates table.

    Narrow only: filter the metro rows with a complete record, then stack the
    year columns.  Also returns the area's display name without ' Metro Area'.
    """
    year_cols = [f"respop7{y}" for y in config.years]
    code = digits_to_int(clean("gc_target_geo_id2"))
    kept = raw_population.where(
        F.col("gc_display_label2").contains(" Metro Area")
        & F.col("gc_display_label").contains("United States - ")
        & F.col("gc_target_geo_id2").isNotNull()
        & F.col("gc_display_label2").isNotNull()
        & code.isNotNull()
    )
    for c in year_cols:
        kept = kept.where(F.col(c).isNotNull())
    by_year = kept.select(
        code.alias("area_code"),
        F.replace(F.col("gc_display_label2"), F.lit(METRO_SUFFIX), F.lit("")).alias("area_name"),
        F.array(*[F.col(c).cast("long") for c in year_cols]).alias("populations"),
    )
    return explode_series(by_year, ["area_code", "area_name"], "populations", config.start_year, "population")
