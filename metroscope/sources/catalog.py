"""Typed views of the catalog-like raw tables.

Each function takes the raw DataFrame and returns the cleaned, typed one.
None of them merges or drops rows unless its docstring says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroscope.config import DEFAULT, StudyConfig
from metroscope.functions.text import clean, digits_to_int
from metroscope.sources.tables import check_columns

SERIES_TEXT = ("series_id", "seasonal", "footnote_codes", "begin_period", "end_period")
SERIES_COLUMNS = (
    "series_id", "state_code", "area_code", "supersector_code", "industry_code",
    "data_type_code", "seasonal", "benchmark_year", "footnote_codes",
    "begin_year", "begin_period", "end_year", "end_period",
)


def area_names(sm_area: DataFrame) -> DataFrame:
    """Area catalog with integer codes and trimmed names; one row per input row."""
    check_columns(sm_area, "sm_area", exact=True)
    return sm_area.select(
        F.col("area_code").cast("int").alias("area_code"),
        clean("area_name").alias("area_name"),
    )


def series_catalog(sm_series: DataFrame) -> DataFrame:
    """Series catalog with trimmed text fields and integer codes."""
    check_columns(sm_series, "sm_series")
    return sm_series.select(
        *[
            (clean(c) if c in SERIES_TEXT else F.col(c).cast("int")).alias(c)
            for c in SERIES_COLUMNS
        ]
    )


def home_values(raw: DataFrame) -> DataFrame:
    """Monthly home values with the trimmed region text and its metro code.

    ``area_code`` is null where the region is not an all-digit code, such as
    the national row.
    """
    check_columns(raw, "home_values")
    region = clean("region_name")
    return raw.select(
        "date",
        region.alias("region_name"),
        digits_to_int(region).alias("area_code"),
        "zhvi_all_homes",
        "zhvi_single_family",
        "zhvi_condo",
        "zri_all_homes",
    )


def population_long(raw: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """One row per geography and study year, before any metro filtering.

    ``is_metro`` marks rows whose short label names a Metro Area and whose long
    label starts from the United States (micro areas, the national row and
    Puerto Rico's metros are not metros here).
    """
    check_columns(raw, "pop_estimates")
    year_cols = [(y, f"respop7{y}") for y in config.years]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(y).alias("year"), F.col(c).cast("long").alias("population"))
                for y, c in year_cols
            ]
        )
    ).alias("yp")
    return raw.select(
        clean("gc_target_geo_id2").alias("geo_id"),
        F.col("gc_display_label2").alias("short_label"),
        (
            F.col("gc_display_label2").contains(" Metro Area")
            & F.col("gc_display_label").contains("United States - ")
        ).alias("is_metro"),
        stacked,
    ).select("geo_id", "short_label", "is_metro", "yp.year", "yp.population")


def area_selection(area_picks: DataFrame) -> DataFrame:
    """Distinct integer codes from a user's list of areas.

    Lines are trimmed; all-digit lines (leading zeros allowed) give a code,
    anything else is ignored.  Unknown codes are kept: later joins decide.
    """
    check_columns(area_picks, "area_picks")
    code = digits_to_int(clean("line"))
    return area_picks.select(code.alias("area_code")).where("area_code IS NOT NULL").distinct()
