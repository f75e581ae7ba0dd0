"""Choosing the series behind each metric, and area-list filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig


def year_range(df: DataFrame, start: int, end: int, column: str = "year") -> DataFrame:
    """Rows whose year lies in [start, end]; a plain comparison Parquet can use."""
    return df.where(F.col(column).between(start, end))


def annual_rows(df: DataFrame, column: str = "period") -> DataFrame:
    """Rows of the annual figure (period exactly 'M13' after trimming)."""
    return df.where(F.trim(F.col(column)) == "M13")


def exclude_areas(df: DataFrame, codes, column: str = "area_code") -> DataFrame:
    """Rows whose area is not in ``codes`` (a short fixed list, tested inline)."""
    return df.where(~F.col(column).isin(list(codes)))


def employment_series(series: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Seasonally adjusted total non-farm job counts, one series per metro.

    Keeps industry 0, supersector 0, data type 1 (all employees), seasonal 'S',
    drops statewide rows (area 0) and the excluded areas.  Where an area has
    several such series the lowest id wins.  Returns ``series_id, area_code``.
    """
    chosen = exclude_areas(
        series.where(
            (F.col("industry_code") == 0)
            & (F.col("supersector_code") == 0)
            & (F.col("data_type_code") == 1)
            & (F.col("seasonal") == "S")
            & (F.col("area_code") != 0)
        ),
        config.excluded_employment_areas,
    )
    return chosen.groupBy("area_code").agg(F.min("series_id").alias("series_id"))


def pay_series(series: DataFrame) -> DataFrame:
    """Unadjusted average hourly earnings by industry, for every metro.

    Keeps industry > 0, supersector > 0, data type 3, seasonal 'U', area != 0.
    Returns ``series_id, area_code, supersector_code``.
    """
    return series.where(
        (F.col("industry_code") > 0)
        & (F.col("supersector_code") > 0)
        & (F.col("data_type_code") == 3)
        & (F.col("seasonal") == "U")
        & (F.col("area_code") != 0)
    ).select("series_id", "area_code", "supersector_code")


def select_areas(df: DataFrame, keys: DataFrame, column: str = "area_code") -> DataFrame:
    """Rows of ``df`` whose area is in ``keys``; repeats and unknown keys do nothing."""
    return df.join(keys.select(F.col("area_code").alias(column)), column, "left_semi")
