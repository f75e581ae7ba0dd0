"""The yearly metrics as jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.operators import metrics as m
from metroscope.sources import catalog
from metroscope.sources.tables import read_table


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.series_catalog(read_table(spark, data_dir, "sm_series"))


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sm_observations")


def employment_values(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> m.SeriesValues:
    """De-duplicated employment values and rejected rows of the employment series."""
    return m.annual_employment(_series(spark, data_dir), _observations(spark, data_dir), config)


def study_values(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> m.SeriesValues:
    """Employment and pay values (tagged by ``metric``) from one observation scan."""
    return m.study_values(_series(spark, data_dir), _observations(spark, data_dir), config)


def employment_and_pay(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Employment and median pay per (area, year), from one observation scan."""
    return m.employment_and_pay(study_values(spark, data_dir, config).values)


def annual_employment(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Yearly total non-farm employment per metro, study years only."""
    return employment_values(spark, data_dir, config).values


def employment_rejects(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Unreadable observation rows of the employment series in the study years."""
    return employment_values(spark, data_dir, config).rejects


def annual_employment_months_present(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Yearly employment averaged over the months reported, skipping '-'."""
    return m.annual_employment_months_present(
        _series(spark, data_dir), _observations(spark, data_dir), config
    )


def pay_values(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> m.SeriesValues:
    """De-duplicated annual pay values and rejected rows of the industry pay series."""
    return m.annual_pay(_series(spark, data_dir), _observations(spark, data_dir), config)


def median_hourly_pay(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Median across industries of whole-dollar annual hourly pay, per metro and year."""
    return m.median_pay(pay_values(spark, data_dir, config).values).select(
        "area_code", "year", "median_pay"
    )


def pay_rejects(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Unreadable annual pay rows of the pay series in the study years."""
    return pay_values(spark, data_dir, config).rejects


def median_hourly_pay_cents(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Exact median annual hourly pay in dollars and cents, per metro and year."""
    return m.median_pay_cents(pay_values(spark, data_dir, config).values).select(
        "area_code", "year", "median_pay", "series_count"
    )


def metro_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct metro codes of the county crosswalk, one name each."""
    return m.metro_names(read_table(spark, data_dir, "county_crosswalk"))


def june_home_value(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """30 June single-family home value of each named metro with all study years."""
    hv = catalog.home_values(read_table(spark, data_dir, "home_values"))
    return m.june_home_value(hv, read_table(spark, data_dir, "county_crosswalk"), config)


def population_with_names(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Metro population by year with each metro's display name."""
    return m.population_metric(read_table(spark, data_dir, "pop_estimates"), config)


def population_metric(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Yearly resident population of each metro with a complete record."""
    return population_with_names(spark, data_dir, config).select("area_code", "year", "population")


def all_metrics(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """The three growth metrics as one long table (metric, area_code, year, value)."""
    parts = [
        ("employment", annual_employment(spark, data_dir, config), "employment"),
        ("home_value", june_home_value(spark, data_dir, config), "home_value"),
        ("population", population_metric(spark, data_dir, config), "population"),
    ]
    out = None
    for name, df, col in parts:
        part = df.select(
            F.lit(name).alias("metric"), "area_code", "year", F.col(col).cast("long").alias("value")
        )
        out = part if out is None else out.unionByName(part)
    return out


def rent_to_price_by_metro(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Gross rental yield per named metro and study year, from the 30 June row.

    ``rent_to_price_pct`` = 12 x monthly rent index / all-homes value index x
    100, for metro-years whose snapshot row has both indexes (repeated rows
    keep the lowest of each).  Unlike the June home value metric, an area need
    not have every year.
    """
    hv = catalog.home_values(read_table(spark, data_dir, "home_values"))
    names = m.metro_names(read_table(spark, data_dir, "county_crosswalk"))
    rows = hv.where(
        F.col("date").isin(m.snapshot_dates(config))
        & F.col("area_code").isNotNull()
        & F.col("zri_all_homes").isNotNull()
        & F.col("zhvi_all_homes").isNotNull()
    ).join(names.select(F.col("cbsa_code").alias("region_name")), "region_name", "left_semi")
    per_year = rows.groupBy("area_code", F.year("date").alias("year")).agg(
        F.min("zri_all_homes").alias("rent_index"), F.min("zhvi_all_homes").alias("value_index")
    )
    ratio = F.when(
        F.col("value_index") != 0,
        F.col("rent_index").cast("double") * F.lit(12.0) * F.lit(100.0) / F.col("value_index").cast("double"),
    )
    return per_year.select("area_code", "year", "rent_index", "value_index", ratio.alias("rent_to_price_pct"))
