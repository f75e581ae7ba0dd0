"""Approximate statistics for very large groups.

These trade exactness for bounded memory: a quantile sketch or a
HyperLogLog register set per group, merged across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.functions.text import clean
from metroscope.plans.metrics import june_home_value, pay_values
from metroscope.sources.tables import read_table

# Sketch accuracy: rank error at most n / ACCURACY.
ACCURACY = 10000


def approx_median_pay(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Approximate median pay (dollars and cents) per metro and year, with exact n."""
    pay = pay_values(spark, data_dir, config).values
    c = (F.col("value") * 100).cast("long")
    return pay.groupBy("area_code", "year").agg(
        F.count(F.lit(1)).alias("n"),
        (F.percentile_approx(c, 0.5, ACCURACY) / 100.0).alias("approx_median"),
    )


def approx_home_value_deciles(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Deciles of June home value across metros, per year.

    The input holds one value per metro and year, so a year's group is as
    large as the number of metros.  Each decile is the value at the nearest
    rank to q*n/10, picked with a rank window per year.
    """
    home = june_home_value(spark, data_dir, config)
    w = Window.partitionBy("year").orderBy("home_value", "area_code")
    ranked = home.select(
        "year", "home_value",
        F.row_number().over(w).alias("_r"),
        F.count(F.lit(1)).over(Window.partitionBy("year")).alias("n"),
    )
    deciles = ranked.select(
        "year", "home_value", "_r", "n",
        F.explode(F.sequence(F.lit(1), F.lit(9))).alias("decile"),
    )
    target = F.greatest(F.lit(1), F.round(F.col("decile") * F.col("n") / 10.0, 0).cast("long"))
    return deciles.where(F.col("_r") == target).select(
        "year", F.col("decile").cast("int").alias("decile"), "n", F.col("home_value").alias("value")
    )


def approx_series_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of distinct series per area code embedded in the ids.

    HyperLogLog++ registers per area are merged across tasks, so an area with
    a very large number of series never gathers its ids in one place.
    """
    raw = read_table(spark, data_dir, "sm_observations")
    sid = clean("series_id")
    rows = raw.where(F.length(sid) >= 20).select(
        F.substring(sid, 6, 5).try_cast("int").alias("area_code"), sid.alias("series_id")
    )
    return rows.where(F.col("area_code").isNotNull()).groupBy("area_code").agg(
        F.approx_count_distinct("series_id", 0.01).alias("approx_series")
    )
