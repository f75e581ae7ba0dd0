"""Monthly studies of metros: recoveries, filled gaps, seasons, breaks of trend, and a choice of metros to study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.operators import monthly
from metroscope.plans.growth import total_growth_ranked
from metroscope.session import cut_lineage
from metroscope.sources import catalog
from metroscope.sources.tables import read_table


def _measures(spark: SparkSession, data_dir: str, config: StudyConfig) -> DataFrame:
    return monthly.monthly_measures(
        catalog.home_values(read_table(spark, data_dir, "home_values")), catalog.series_catalog(read_table(spark, data_dir, "sm_series")),
        read_table(spark, data_dir, "sm_observations"), config)


def recovery_report(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """How far home values and jobs fell in each metro after their peak up to 2008, and how long recovery took."""
    return monthly.recoveries(_measures(spark, data_dir, config))


def trend_breaks(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """When home values and jobs of each metro changed course, and their growth before and after."""
    return monthly.trend_breaks(_measures(spark, data_dir, config))


def home_values_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly home values of each area, with the months that it lacks on the line between their neighbours."""
    values = monthly.monthly_home_values(catalog.home_values(read_table(spark, data_dir, "home_values")))
    return monthly.fill_months(values).select("area_code", "month", F.col("value").alias("home_value"), "is_filled")


def seasonally_adjusted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unadjusted monthly jobs series without its seasonal pattern, beside the published adjusted figures.

    A series and its published counterpart, whose id has an S in place of the U, are
    read in one pass and meet in one aggregation by month.
    """
    series = catalog.series_catalog(read_table(spark, data_dir, "sm_series"))
    own = series.where("data_type_code = 1 and seasonal = 'U'").select("series_id").distinct()
    wanted = own.select("series_id", F.col("series_id").alias("of"), F.lit(False).alias("published")).unionByName(
        own.select(F.overlay("series_id", F.lit("S"), 3, 1).alias("series_id"), F.col("series_id").alias("of"), F.lit(True).alias("published")))
    months = monthly.monthly_jobs(read_table(spark, data_dir, "sm_observations"), wanted).groupBy(F.col("of").alias("series_id"), "month").agg(
        F.min(F.when(~F.col("published"), F.col("jobs"))).alias("jobs"), F.min(F.when(F.col("published"), F.col("jobs"))).alias("published_jobs"))
    return monthly.seasonally_adjusted(months.where("jobs is not null")).select(
        "series_id", "month", "jobs", F.col("adjusted").alias("adjusted_jobs"), "published_jobs")


FACTORS = ("home_value_fall_pct", "employment_growth_pct", "population_growth_pct")


def spread_picks(metros: DataFrame, n: int = 10) -> DataFrame:
    """Picks ``n`` metros that span the others, and gives each metro its nearest pick and the ``distance`` to it.

    Each pick is the metro farthest from those before it, which keeps the greatest
    distance within twice the smallest that ``n`` picks could reach.  A pick costs one
    aggregation over the stored table, and only the picks reach the driver.
    Factors count in units of their standard deviation; constant ones don't.
    """
    spread = metros.agg(*[F.when(F.min(f) != F.max(f), F.stddev_pop(f)).alias(f) for f in FACTORS]).first()
    used = [f for f in FACTORS if spread[f]]
    metros = cut_lineage(metros)

    def distance(pick) -> F.Column:
        return F.sqrt(sum([((F.col(f) - F.lit(pick[f])) / F.lit(spread[f])) ** 2 for f in used], F.lit(0.0)))

    picks = []
    while len(picks) < n:
        rest = metros.where(~F.col("area_code").isin([p.area_code for p in picks]))
        far = F.least(*[distance(p) for p in picks], F.lit(float("inf"))) if picks else F.lit(0.0)
        found = rest.agg(F.max_by(F.struct(*metros.columns), F.struct(far, -F.col("area_code"))).alias("m")).first().m
        if found is None:
            break
        picks.append(found)
    if not picks:
        return metros.select("area_code", F.lit(None).cast("int").alias("pick_code"), F.lit(None).cast("double").alias("distance"), *FACTORS)
    own = [F.when(F.col("area_code") == p.area_code, F.lit(-1.0)).otherwise(distance(p)) for p in picks]
    nearest = F.array_min(F.array(*[F.struct(d.alias("distance"), F.lit(p.area_code).alias("code")) for d, p in zip(own, picks)]))
    return metros.withColumn("nearest", nearest).select(
        "area_code", F.col("nearest.code").alias("pick_code"), F.greatest("nearest.distance", F.lit(0.0)).alias("distance"), *FACTORS)


def study_metro_mix(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Ten metros that span all others by their fall in the housing crash and their growth in jobs and population."""
    homes = monthly.monthly_home_values(catalog.home_values(read_table(spark, data_dir, "home_values")))
    fall = monthly.recoveries(homes, keys=("area_code",)).select("area_code", F.col("fall_pct").alias(FACTORS[0]))
    growth = total_growth_ranked(spark, data_dir, config).groupBy("area_code").agg(*[
        F.max(F.when(F.col("metric") == metric, F.col("total_growth_pct"))).alias(f"{metric}_growth_pct") for metric in ("employment", "population")])
    return spread_picks(fall.join(growth, "area_code").na.drop().select(F.col("area_code").cast("int").alias("area_code"), *FACTORS))
