"""Typed, validated views of each raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metroscope.config import DEFAULT, StudyConfig
from metroscope.sources import catalog
from metroscope.sources import observations as obs
from metroscope.sources.tables import read_table


def load_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area catalog: integer code and trimmed name, one row per catalog row."""
    return catalog.area_names(read_table(spark, data_dir, "sm_area"))


def load_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series catalog with trimmed text fields."""
    return catalog.series_catalog(read_table(spark, data_dir, "sm_series"))


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated observations: one row per (series, year, period), lowest value kept."""
    return obs.load(read_table(spark, data_dir, "sm_observations"))


def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows whose value is neither a number nor '-', kept whole."""
    return obs.validate(read_table(spark, data_dir, "sm_observations")).quarantine


def observation_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, quarantined, valid and kept by the observation load."""
    return obs.load_counts(read_table(spark, data_dir, "sm_observations"))


def load_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly home values with the region turned into a metro code where it is one."""
    return catalog.home_values(read_table(spark, data_dir, "home_values"))


def load_population_long(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT
) -> DataFrame:
    """Population by geography and study year, before metro filtering."""
    return catalog.population_long(read_table(spark, data_dir, "pop_estimates"), config)


def load_area_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user's list of areas as distinct integer codes."""
    return catalog.area_selection(read_table(spark, data_dir, "area_picks"))
