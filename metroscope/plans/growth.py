"""Growth rates and growth rankings of the three headline metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metroscope.config import DEFAULT, StudyConfig
from metroscope.operators import growth as g
from metroscope.plans.metrics import all_metrics, annual_employment


def yearly_growth_all(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Year-over-year growth of employment, June home value and population."""
    return g.yearly_growth(all_metrics(spark, data_dir, config), keys=("metric", "area_code")).select(
        "metric", "area_code", "year", "value", "yearly_growth_pct"
    )


def cumulative_employment_growth(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Employment growth of each area since its first study year."""
    emp = annual_employment(spark, data_dir, config)
    return g.cumulative_growth(emp, value="employment").select(
        "area_code", "year", "employment", "cumulative_growth_pct"
    )


def total_growth_ranked(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Total growth per metric and area, ranked from the top and from the bottom."""
    totals = g.total_growth(all_metrics(spark, data_dir, config), keys=("metric", "area_code"))
    return g.rank_growth(totals, partition=("metric",)).select(
        "metric", "area_code", "first_year", "last_year", "total_growth_pct", "rank_top", "rank_bottom"
    )


def growth_rank_agreement(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Each area's top-down growth rank in all three metrics, and the largest gap."""
    from pyspark.sql import functions as F

    ranked = total_growth_ranked(spark, data_dir, config)
    wide = ranked.groupBy("area_code").agg(
        *[
            F.max(F.when(F.col("metric") == m, F.col("rank_top"))).alias(f"{m}_rank")
            for m in ("employment", "home_value", "population")
        ]
    )
    ranks = [F.col(f"{m}_rank") for m in ("employment", "home_value", "population")]
    return wide.where(" AND ".join(f"{m}_rank IS NOT NULL" for m in ("employment", "home_value", "population"))).select(
        "area_code",
        *ranks,
        (F.greatest(*ranks) - F.least(*ranks)).cast("int").alias("max_rank_gap"),
    )
