"""Data-quality audits of the raw inputs and of how they reach the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.functions.text import MISSING_MARK, clean, is_decimal_text, is_digits
from metroscope.operators.metrics import median_pay, metro_names as crosswalk_names, snapshot_dates
from metroscope.plans.metrics import pay_values
from metroscope.sources import catalog
from metroscope.sources.tables import read_table


def observation_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, distinct keys, exact repeats, conflicting keys, missing
    and unreadable values, and padded ids.

    Three reducing aggregations (distinct row -> key -> series), each combined
    map-side, instead of several COUNT(DISTINCT) that would expand every row.
    """
    raw = read_table(spark, data_dir, "sm_observations")
    value = clean("value")
    rows = raw.select(
        clean("series_id").alias("series_id"),
        F.col("year"),
        clean("period").alias("period"),
        value.alias("value"),
        clean("footnote_codes").alias("footnote"),
        (F.col("series_id") != clean("series_id")).cast("long").alias("padded"),
        (value == MISSING_MARK).cast("long").alias("missing"),
        (~((value == MISSING_MARK) | is_decimal_text(value))).cast("long").alias("unreadable"),
    )
    distinct_rows = rows.groupBy("series_id", "year", "period", "value", "footnote").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("padded").alias("padded"),
        F.sum("missing").alias("missing"),
        F.sum("unreadable").alias("unreadable"),
    )
    keys = distinct_rows.groupBy("series_id", "year", "period").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.min("value") != F.max("value")).cast("long").alias("conflicting"),
        F.sum("padded").alias("padded"),
        F.sum("missing").alias("missing"),
        F.sum("unreadable").alias("unreadable"),
    )
    return keys.groupBy("series_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("exact_repeats"),
        F.sum("conflicting").cast("long").alias("conflicting_keys"),
        F.sum("missing").cast("long").alias("missing"),
        F.sum("unreadable").cast("long").alias("unreadable"),
        F.sum("padded").cast("long").alias("padded_ids"),
    )


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation series that the series catalog does not describe.

    Aggregates per series first, so the anti-join sees one row per series.
    """
    per_series = read_table(spark, data_dir, "sm_observations").groupBy(
        clean("series_id").alias("series_id")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )
    known = catalog.series_catalog(read_table(spark, data_dir, "sm_series")).select("series_id")
    return per_series.join(known, "series_id", "left_anti")


def crosswalk_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro codes listed under more than one (trimmed) name."""
    cw = read_table(spark, data_dir, "county_crosswalk")
    named = cw.where(F.col("cbsa_code").isNotNull() & F.col("cbsa_name").isNotNull())
    per_code = named.groupBy(clean("cbsa_code").alias("cbsa_code")).agg(
        F.array_sort(F.collect_set(clean("cbsa_name"))).alias("names"),
        F.count(F.lit(1)).alias("county_count"),
    )
    return per_code.where(F.size("names") >= 2)


def unmatched_housing_regions(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Home value regions that never reach the June home value metric, and why.

    The reason is the first that applies: not an all-digit code, no crosswalk
    name, or fewer than all study years with a 30 June value.
    """
    hv = catalog.home_values(read_table(spark, data_dir, "home_values"))
    names = crosswalk_names(read_table(spark, data_dir, "county_crosswalk"))
    named = names.select(F.col("cbsa_code").alias("region_name"), F.lit(True).alias("_named"))
    # Whether each study year has a value: per region, then over the named regions that share a code.
    days = {f"_y{day.year}": day for day in snapshot_dates(config)}
    regions = hv.groupBy("region_name", "area_code").agg(*[
        F.bool_or((F.col("date") == day) & F.col("zhvi_single_family").isNotNull()).alias(y) for y, day in days.items()
    ])
    same_code = Window.partitionBy(F.coalesce(F.col("area_code").cast("string"), F.col("region_name")))
    joined = regions.join(named, "region_name", "left").select(
        "region_name", "area_code", "_named",
        *[F.bool_or(F.col("_named") & F.col(y)).over(same_code).alias(y) for y in days],
    )
    complete = F.coalesce(F.forall(F.array(*days), lambda has: has), F.lit(False))
    reason = (
        F.when(~is_digits("region_name") | F.col("area_code").isNull(), F.lit("not_a_code"))
        .when(F.col("_named").isNull(), F.lit("no_name"))
        .when(~complete, F.lit("incomplete"))
    )
    return joined.select("region_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def pay_spread_by_area_year(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Minimum, quartiles and maximum of annual hourly pay per metro and year.

    Quartiles interpolate linearly between sorted values; computed on whole
    cents with Spark's exact ``percentile`` (value->count maps merged across
    tasks), then turned back into dollars.
    """
    pay = pay_values(spark, data_dir, config).values
    c = (F.col("value") * 100).cast("long")
    q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = pay.groupBy("area_code", "year").agg(
        F.count(F.lit(1)).alias("n"), F.min(c).alias("_min"), F.max(c).alias("_max"), q.alias("_q")
    )
    return stats.select(
        "area_code", "year", "n",
        (F.col("_min") / 100.0).alias("min_pay"),
        (F.col("_q")[0] / 100.0).alias("p25"),
        (F.col("_q")[1] / 100.0).alias("p50"),
        (F.col("_q")[2] / 100.0).alias("p75"),
        (F.col("_max") / 100.0).alias("max_pay"),
    )


def supersector_pay_by_year(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Median whole-dollar pay per supersector and year across all metros, and its growth."""
    from metroscope.operators.growth import yearly_growth

    pay = pay_values(spark, data_dir, config).values
    med = median_pay(pay, keys=("supersector_code", "year"))
    return yearly_growth(med, keys=("supersector_code",), value="median_pay").select(
        "supersector_code", "year", "series_count", "median_pay", "yearly_growth_pct"
    )
