"""The area-by-year panel and the analyses built directly on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.operators.panel import MEASURES, panel_from, panel_growth
from metroscope.plans.metrics import (
    annual_employment,
    june_home_value,
    median_hourly_pay,
    employment_and_pay,
    population_metric,
)


def metrics_panel(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """One row per (metro, year) that has home value, employment, population and pay."""
    return panel_from([
        (june_home_value(spark, data_dir, config), {"home_value": "median_single_home"}),
        (employment_and_pay(spark, data_dir, config),
         {"employment": "total_employment", "median_pay": "median_hourly_income"}),
        (population_metric(spark, data_dir, config), {"population": "total_population"}),
    ])


def panel_with_growth(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """The panel with the yearly growth of each of its four measures."""
    return panel_growth(metrics_panel(spark, data_dir, config))


def employment_per_resident(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Jobs per resident per metro and year, and its change since the previous panel year."""
    panel = metrics_panel(spark, data_dir, config)
    ratio = F.when(
        F.col("total_population") != 0, F.col("total_employment") / F.col("total_population")
    )
    w = Window.partitionBy("metro_code").orderBy("year")
    with_ratio = panel.select("metro_code", "year", ratio.alias("jobs_per_resident"))
    return with_ratio.withColumn(
        "change", F.col("jobs_per_resident") - F.lag("jobs_per_resident").over(w)
    )


def cross_metric_correlation_by_year(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Pearson correlation across metros of each pair of panel measures, per year.

    Each panel row is expanded into its six measure pairs, then one grouped
    aggregation computes all correlations.  A constant measure or fewer than
    two rows gives null.
    """
    panel = metrics_panel(spark, data_dir, config)
    names = sorted(MEASURES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    expanded = panel.select(
        "year",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                        F.col(a).alias("a"), F.col(b).alias("b"),
                    )
                    for a, b in pairs
                ]
            )
        ).alias("_p"),
    ).select("year", "_p.*")
    stats = expanded.groupBy("year", "measure_a", "measure_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("a", "b").alias("_c"),
        F.stddev_pop("a").alias("_sa"),
        F.stddev_pop("b").alias("_sb"),
        (F.min("a") == F.max("a")).alias("_ca"),
        (F.min("b") == F.max("b")).alias("_cb"),
    )
    corr = F.when(
        (F.col("n") >= 2) & ~F.col("_ca") & ~F.col("_cb"),
        F.col("_c") / (F.col("_sa") * F.col("_sb")),
    )
    return stats.select("year", "measure_a", "measure_b", "n", corr.alias("corr"))


def metric_coverage_audit(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Per area, study years present in each metric and in the panel.

    The four metrics are stacked as (area, year, measure) rows - employment
    and pay from one observation pass - and reduced twice: per (area, year),
    which measures are present (a panel row is one with all four, as in the
    panel's inner join), then per area, the counts.  One scan of each input,
    no joins.
    """
    emp_pay = employment_and_pay(spark, data_dir, config)
    measure = F.explode(F.filter(F.array(
        F.when(F.col("employment").isNotNull(), F.lit("employment")),
        F.when(F.col("median_pay").isNotNull(), F.lit("pay")),
    ), lambda t: t.isNotNull())).alias("measure")
    stacked = (
        emp_pay.select("area_code", "year", measure)
        .unionByName(june_home_value(spark, data_dir, config).select(
            "area_code", "year", F.lit("home_value").alias("measure")))
        .unionByName(population_metric(spark, data_dir, config).select(
            "area_code", "year", F.lit("population").alias("measure")))
    )
    names = ["employment", "home_value", "population", "pay"]
    per_year = stacked.groupBy("area_code", "year").agg(
        *[F.max((F.col("measure") == n).cast("int")).alias(n) for n in names]
    ).withColumn("panel", F.least(*[F.col(n) for n in names]))
    return per_year.groupBy("area_code").agg(
        *[F.sum(n).cast("int").alias(f"{n}_years") for n in names],
        F.sum("panel").cast("int").alias("panel_years"),
    )


# Hours in a full-time working year, used to turn hourly pay into annual pay.
FULL_TIME_HOURS = 2080


def housing_affordability(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Home value in years of full-time pay at the metro's median hourly rate.

    ``price_to_pay`` = median_single_home / (median_hourly_income * 2080),
    null when pay is 0; ``yearly_change_pct`` is its growth since the metro's
    previous panel year (0.0 in the first, null from a zero base).
    """
    from metroscope.operators.growth import yearly_growth

    p = metrics_panel(spark, data_dir, config)
    annual_pay = F.col("median_hourly_income") * F.lit(float(FULL_TIME_HOURS))
    ratio = F.when(annual_pay != 0, F.col("median_single_home") / annual_pay)
    rows = p.select("metro_code", "year", ratio.alias("price_to_pay"))
    return yearly_growth(rows, keys=("metro_code",), value="price_to_pay", out="yearly_change_pct")


def jobs_population_growth_gap(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Per metro, total job growth minus total population growth over its panel years.

    Both growths run from the metro's first to its last panel year, so they
    cover the same span.  A positive gap means jobs grew faster than people.
    """
    from metroscope.operators.growth import first_to_last

    both = metrics_panel(spark, data_dir, config).groupBy("metro_code").agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        first_to_last("total_employment").alias("employment_growth_pct"),
        first_to_last("total_population").alias("population_growth_pct"),
    )
    return both.withColumn(
        "gap_pct", F.col("employment_growth_pct") - F.col("population_growth_pct")
    )
