"""Jobs by industry.  Industries nest, so their jobs are compared with each other but never summed across levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.functions.growth import pct_change
from metroscope.functions.text import MISSING_MARK, scaled_whole
from metroscope.operators.metrics import relevant_rows, values_and_rejects
from metroscope.operators.series import employment_series

# Groups of industries that share no leading digits: the first two digits of the parts, and the whole.
GROUPS = {15000000: ("10", "20"), 30000000: ("31", "32"), 40000000: ("41", "42", "43")}


def industry_series(series: DataFrame) -> DataFrame:
    """Unadjusted job counts by industry of every metro: ``series_id``, ``area_code``, ``supersector_code``, ``industry_code``."""
    return series.where(
        (F.col("data_type_code") == 1) & (F.col("seasonal") == "U") & (F.col("area_code") != 0)
        & (F.col("supersector_code") > 0) & (F.col("industry_code") > 0)
    ).select("series_id", "area_code", "supersector_code", "industry_code")


def job_shares(series: DataFrame, raw_observations: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Each supersector's share of an area's jobs in a year: ``area_code``, ``year``, ``supersector_code``, ``share``.

    A supersector's jobs are the highest annual figure among its series, which is
    its published total where there is one.  Annual employment comes from the same
    pass over the observations.  Areas without employment, or with none, are left out.
    """
    total = employment_series(series, config).select("series_id", "area_code", F.lit(None).cast("int").alias("supersector_code"))
    wanted = total.unionByName(industry_series(series).drop("industry_code"))
    rows = relevant_rows(raw_observations, wanted, config, annual_only=F.col("supersector_code").isNotNull())
    # A '-' counts as no jobs in the total, as in annual employment, but says nothing about an industry.
    rows = rows.where(F.col("supersector_code").isNull() | (F.col("_value_text") != MISSING_MARK))
    jobs = scaled_whole("value", 1000)
    yearly = values_and_rejects(rows, ["area_code", "supersector_code"]).values.groupBy("area_code", "year", "supersector_code").agg(
        F.max(jobs).alias("jobs"), F.sum(jobs).alias("months"))
    year = Window.partitionBy("area_code", "year")
    employment = F.max(F.when(F.col("supersector_code").isNull(), F.expr("months div 12"))).over(year)
    return yearly.withColumn("employment", employment).where("supersector_code is not null and employment <> 0").select(
        "area_code", "year", "supersector_code", (F.col("jobs") * 100.0 / F.col("employment")).alias("share"))


def yearly_industry_jobs(series: DataFrame, raw_observations: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Annual jobs by industry, total non-farm (0) included: ``area_code``, ``year``, ``industry_code``, ``jobs``.

    Supersectors 5 to 8 regroup others and are left out.
    """
    chosen = series.where(
        (F.col("data_type_code") == 1) & (F.col("seasonal") == "U") & (F.col("area_code") != 0)
        & ((F.col("supersector_code") > 0) & (F.col("industry_code") > 0) & ~F.col("supersector_code").between(5, 8)
           | (F.col("supersector_code") == 0) & (F.col("industry_code") == 0))
    ).select("series_id", "area_code", "industry_code")
    rows = relevant_rows(raw_observations, chosen, config, annual_only=True).where(F.col("_value_text") != MISSING_MARK)
    return values_and_rejects(rows, ["area_code", "industry_code"]).values.groupBy("area_code", "year", "industry_code").agg(
        F.max(scaled_whole("value", 1000)).alias("jobs"))


def totals_against_parts(jobs: DataFrame) -> DataFrame:
    """Every industry that has parts, with the sum of their jobs and the gap in percent.

    An industry is part of the narrowest one around it that has jobs in the same
    area and year.  Each row therefore looks for itself under all codes that may
    hold it, narrowest first, and rows meet by code in one shuffle.
    """
    code = F.lpad(F.col("industry_code").cast("string"), 8, "0")
    wider = [F.rpad(F.substring(code, 1, n), 8, "0").cast("int") for n in range(8, 1, -1)]
    group = F.lit(None).cast("int")
    for whole, parts in GROUPS.items():
        group = F.when(F.substring(code, 1, 2).isin(*parts), F.lit(whole)).otherwise(group)
    places = F.array(F.col("industry_code"), *wider, group, F.lit(0))
    own = F.col("place") == 0
    same = Window.partitionBy("area_code", "year", "code")
    placed = (
        jobs.withColumn("industry_code", F.col("industry_code").cast("int"))
        .select("area_code", "year", "industry_code", "jobs", F.posexplode(places).alias("place", "code"))
        .where(F.col("code").isNotNull() & (own | (F.col("code") != F.col("industry_code"))))
        .withColumn("around", F.max(F.when(own, F.col("jobs"))).over(same))
        .where(~own & F.col("around").isNotNull())
    )
    parents = placed.groupBy("area_code", "year", "industry_code", "jobs").agg(F.min(F.struct("place", "code", "around")).alias("parent"))
    whole = F.col("parent.around")
    return parents.groupBy("area_code", "year", F.col("parent.code").alias("industry_code"), whole.alias("whole")).agg(
        F.count("*").alias("parts"), F.sum("jobs").alias("parts_jobs")
    ).select(F.col("area_code").cast("int").alias("area_code"), "year", "industry_code", F.col("whole").alias("jobs"), "parts", "parts_jobs",
             (-pct_change(F.col("parts_jobs"), F.col("whole"))).alias("gap_pct"))
