"""The three growth studies: employment, housing and population.

Each study ranks areas by total growth over the study years, reports the
fastest and slowest ``n`` with their yearly levels and growth, and, for a
user's list of areas, the same figures for just those areas.  ``*_outputs``
functions return every result of a study by name, for the writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.functions.text import area_label, code_from_label, digits_to_int, is_digits
from metroscope.operators import growth as g
from metroscope.operators.metrics import metro_names as crosswalk_names
from metroscope.operators.reshape import collect_series, regroup_by_year
from metroscope.operators.series import select_areas
from metroscope.plans.loads import load_area_names, load_area_selection
from metroscope.plans.metrics import (
    employment_values,
    june_home_value,
    population_with_names,
)
from metroscope.session import cut_lineage
from metroscope.sources.tables import read_table

REPORT_COLUMNS = ("side", "rank", "area_code", "label", "total_growth_pct")


# ---------------------------------------------------------------- names


def employment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area names of the employment study (the area catalog)."""
    return load_area_names(spark, data_dir)


def housing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro names by integer code, from the crosswalk's all-digit codes."""
    names = crosswalk_names(read_table(spark, data_dir, "county_crosswalk"))
    return (
        names.where(is_digits("cbsa_code"))
        .groupBy(digits_to_int("cbsa_code").alias("area_code"))
        .agg(F.min("cbsa_name").alias("area_name"))
    )


def population_names(pop: DataFrame) -> DataFrame:
    """One display name per metro code (the lowest, should two rows share a code)."""
    return pop.groupBy("area_code").agg(F.min("area_name").alias("area_name"))


# ---------------------------------------------------------------- ranking


def _once(metric: DataFrame) -> DataFrame:
    """Materialise a yearly metric that a report reads in several branches.

    The metric holds one row per area and year, so it is small; storing it in
    the checkpoint folder means the raw inputs behind it are read once rather
    than once per branch (top list, bottom list, yearly rows).
    """
    return cut_lineage(metric)


def _ranked(metric: DataFrame, value: str, names: DataFrame, config: StudyConfig) -> DataFrame:
    totals = g.total_growth(metric, value=value)
    sides = g.top_bottom(totals, config.top_n)
    named = sides.join(names, "area_code")
    return named.select(
        "side", "rank", "area_code", area_label("area_name", "area_code").alias("label"), "total_growth_pct"
    )


def _ranked_yearly(report: DataFrame, metric: DataFrame, value: str, with_cumulative: bool) -> DataFrame:
    """Yearly level and growth of the ranked areas (growth over each full series)."""
    areas = metric.join(report.select("area_code").distinct(), "area_code", "left_semi")
    grown = g.yearly_growth(areas, value=value)
    if with_cumulative:
        grown = g.cumulative_growth(grown, value=value)
    return report.select("side", "rank", "area_code", "label").join(grown, "area_code")


def _selected(metric: DataFrame, value: str, names: DataFrame | None, picks: DataFrame, extra: str) -> DataFrame:
    """Levels and growth of the picked areas; without ``names`` the metric has its own ``area_name``."""
    area = Window.partitionBy("area_code")
    grown = g.cumulative_growth(g.yearly_growth(select_areas(metric, picks), value=value), value=value)
    if extra == "total":  # the growth reached in the last year
        total = F.max_by("cumulative_growth_pct", "year").over(area)
        grown = grown.withColumn("total_growth_pct", total).drop("cumulative_growth_pct")
    if names is None:
        named = grown.withColumn("area_name", F.min("area_name").over(area))
    else:
        named = grown.join(names, "area_code")
    return named.withColumn("label", area_label("area_name", "area_code")).drop("area_name")


# ---------------------------------------------------------------- employment


def employment_report(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Five fastest- and slowest-growing employment areas.

    Areas are ranked before names are attached, so a ranked area missing from
    the area catalog drops and a side can hold fewer than ``n`` rows.
    """
    emp = _once(employment_values(spark, data_dir, config).values)
    return _ranked(emp, "employment", employment_names(spark, data_dir), config)


def employment_ranked_yearly(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Yearly employment with yearly and cumulative growth of the ranked areas."""
    emp = _once(employment_values(spark, data_dir, config).values)
    report = _ranked(emp, "employment", employment_names(spark, data_dir), config)
    return _ranked_yearly(report, emp, "employment", True).select(
        "side", "rank", "area_code", "label", "year", "employment",
        "yearly_growth_pct", "cumulative_growth_pct",
    )


def employment_growth_by_year(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Per side and year, the ranked areas' yearly and cumulative growth side by side."""
    yearly = employment_ranked_yearly(spark, data_dir, config)
    return regroup_by_year(
        yearly, ("side", "year"), ("label", "yearly_growth_pct", "cumulative_growth_pct")
    )


def employment_area_series(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Each area's employment as an ordered list of (year, employment)."""
    emp = employment_values(spark, data_dir, config).values
    return collect_series(emp, ("area_code",), ("year", "employment"))


def employment_selected_report(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Employment levels and growth of the areas the user lists."""
    emp = employment_values(spark, data_dir, config).values
    out = _selected(emp, "employment", employment_names(spark, data_dir),
                    load_area_selection(spark, data_dir), "cumulative")
    return out.select("area_code", "label", "year", "employment", "yearly_growth_pct", "cumulative_growth_pct")


# ---------------------------------------------------------------- housing


def housing_report(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Five fastest- and slowest-rising June home values among complete metros."""
    home = _once(june_home_value(spark, data_dir, config))
    return _ranked(home, "home_value", housing_names(spark, data_dir), config)


def housing_ranked_yearly(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """June home value and yearly growth of the ranked housing metros, per year."""
    home = _once(june_home_value(spark, data_dir, config))
    report = _ranked(home, "home_value", housing_names(spark, data_dir), config)
    return _ranked_yearly(report, home, "home_value", False).select(
        "side", "rank", "area_code", "label", "year", "home_value", "yearly_growth_pct"
    )


def housing_selected_report(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """June home values, yearly and total growth of the areas the user lists."""
    home = june_home_value(spark, data_dir, config)
    out = _selected(home, "home_value", housing_names(spark, data_dir),
                    load_area_selection(spark, data_dir), "total")
    return out.select("area_code", "label", "year", "home_value", "yearly_growth_pct", "total_growth_pct")


# ---------------------------------------------------------------- population


def population_report(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Five fastest- and slowest-growing metro populations."""
    pop = _once(population_with_names(spark, data_dir, config))
    return _ranked(pop.drop("area_name"), "population", population_names(pop), config)


def population_ranked_yearly(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Population and yearly growth of the ranked metros, per year."""
    pop = _once(population_with_names(spark, data_dir, config))
    metric = pop.drop("area_name")
    report = _ranked(metric, "population", population_names(pop), config)
    return _ranked_yearly(report, metric, "population", False).select(
        "side", "rank", "area_code", "label", "year", "population", "yearly_growth_pct"
    )


def population_selected_report(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Populations, yearly and total growth of the areas the user lists."""
    pop = population_with_names(spark, data_dir, config)
    out = _selected(pop, "population", None, load_area_selection(spark, data_dir), "total")
    return out.select("area_code", "label", "year", "population", "yearly_growth_pct", "total_growth_pct")


# ---------------------------------------------------------------- across studies


def area_labels(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Readable 'Name(code)' labels of each source, and the code parsed back."""
    sources = [
        ("employment", employment_names(spark, data_dir)),
        ("housing", housing_names(spark, data_dir)),
        ("population", population_names(population_with_names(spark, data_dir, config))),
    ]
    out = None
    for source, names in sources:
        part = names.select(
            F.lit(source).alias("source"),
            "area_code",
            area_label("area_name", "area_code").alias("label"),
        ).withColumn("code_from_label", code_from_label("label"))
        out = part if out is None else out.unionByName(part)
    return out


def top_bottom_overlap(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Areas among the best or worst growers in at least two of the three metrics."""
    reports = [
        ("employment", employment_report(spark, data_dir, config)),
        ("home_value", housing_report(spark, data_dir, config)),
        ("population", population_report(spark, data_dir, config)),
    ]
    rows = None
    for metric, rep in reports:
        part = rep.select("area_code", "side", F.lit(metric).alias("metric"))
        rows = part if rows is None else rows.unionByName(part)
    per_area = rows.groupBy("area_code").agg(
        F.count_distinct("metric").alias("_metrics"),
        F.array_sort(F.collect_set(F.when(F.col("side") == "top", F.col("metric")))).alias("top_metrics"),
        F.array_sort(F.collect_set(F.when(F.col("side") == "bottom", F.col("metric")))).alias("bottom_metrics"),
    )
    return per_area.where(F.col("_metrics") >= 2).select("area_code", "top_metrics", "bottom_metrics")
