"""Readers for the study's inputs in their published text layouts.

The labour-market files are tab-separated with a header and are bound by
position; the home-value, crosswalk and population files are CSV bound by
header name; the area list is plain text, one code a line.  Each reader
returns the same columns and types as the corresponding Parquet table, so
every job runs on either form.  ``convert_published`` stores them as
Parquet tables in one folder, ready to be used as a job's ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AREA_SCHEMA = "area_code bigint, area_name string"
SERIES_SCHEMA = (
    "series_id string, state_code int, area_code int, supersector_code int, industry_code int, "
    "data_type_code int, seasonal string, benchmark_year int, footnote_codes string, "
    "begin_year int, begin_period string, end_year int, end_period string"
)
OBSERVATION_SCHEMA = "series_id string, year int, period string, value string, footnote_codes string"

# Header names of the published CSV files, mapped to table columns and types.
HOME_VALUE_HEADERS = {
    "Date": ("date", "date"),
    "RegionName": ("region_name", "string"),
    "ZHVI_AllHomes": ("zhvi_all_homes", "bigint"),
    "ZHVI_SingleFamilyResidence": ("zhvi_single_family", "bigint"),
    "ZHVI_Condominum": ("zhvi_condo", "bigint"),
    "ZRI_AllHomes": ("zri_all_homes", "bigint"),
}
CROSSWALK_HEADERS = {
    "CountyRegionID_Zillow": ("county_region_id", "bigint"),
    "StateFIPS": ("state_fips", "int"),
    "CountyFIPS": ("county_fips", "int"),
    "CountyName": ("county_name", "string"),
    "StateName": ("state_name", "string"),
    "FIPS": ("fips", "string"),
    "MetroName_Zillow": ("metro_name", "string"),
    "CBSACode": ("cbsa_code", "string"),
    "CBSAName": ("cbsa_name", "string"),
}
POPULATION_HEADERS = {
    "GCtarget-geo-id2": ("gc_target_geo_id2", "string"),
    "GCdisplay-label": ("gc_display_label", "string"),
    "GCdisplay-label2": ("gc_display_label2", "string"),
    **{f"respop7{y}": (f"respop7{y}", "bigint") for y in range(2010, 2018)},
}


def _tab_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headered tab-separated file bound by position.

    Text fields are kept as written; numbers may have spaces around them, and
    anything else in their place fails the read.
    """
    fields = T.StructType.fromDDL(schema).fields
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    raw = (
        spark.read.option("sep", "\t").option("header", True).option("enforceSchema", True)
        .option("mode", "FAILFAST").schema(text).csv(path)
    )
    return raw.select(*[
        F.col(f.name) if isinstance(f.dataType, T.StringType) else F.trim(f.name).cast(f.dataType).alias(f.name) for f in fields
    ])


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    """The area catalog from its tab-separated file."""
    return _tab_file(spark, path, AREA_SCHEMA)


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """The series catalog from its tab-separated file (13 fields by position)."""
    return _tab_file(spark, path, SERIES_SCHEMA)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Observation values stay text; validation decides what is readable."""
    return _tab_file(spark, path, OBSERVATION_SCHEMA)


def _by_header(spark: SparkSession, path: str, headers: dict[str, tuple[str, str]]) -> DataFrame:
    """A headered CSV read as text, with the known columns renamed and cast.

    Columns absent from the file come back as nulls; a value that does not
    convert fails the read (ANSI casts), as a malformed measure should.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = []
    for header, (name, dtype) in headers.items():
        src = F.col(f"`{header}`") if header in raw.columns else F.lit(None)
        cols.append(src.cast(dtype).alias(name))
    return raw.select(*cols)


def read_home_values(spark: SparkSession, path: str) -> DataFrame:
    """Monthly home values from their CSV, by header name."""
    return _by_header(spark, path, HOME_VALUE_HEADERS)


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """The county crosswalk from its CSV, by header name."""
    return _by_header(spark, path, CROSSWALK_HEADERS)


def read_population(spark: SparkSession, path: str) -> DataFrame:
    """The wide population estimates from their CSV, by header name."""
    return _by_header(spark, path, POPULATION_HEADERS)


def read_selection(spark: SparkSession, path: str) -> DataFrame:
    """A user's list of areas, one line per row."""
    return spark.read.text(path).select(F.col("value").alias("line"))


READERS = {
    "sm_area": read_areas,
    "sm_series": read_series,
    "sm_observations": read_observations,
    "home_values": read_home_values,
    "county_crosswalk": read_crosswalk,
    "pop_estimates": read_population,
    "area_picks": read_selection,
}


def convert_published(spark: SparkSession, paths: dict[str, str], out_dir: str) -> dict[str, str]:
    """Store published files as the Parquet tables jobs read.

    ``paths`` maps table names (keys of ``READERS``) to file paths.  Returns
    the written table paths; ``out_dir`` can then be passed as ``data_dir``.
    """
    written = {}
    for table, path in paths.items():
        target = f"{out_dir.rstrip('/')}/{table}.parquet"
        READERS[table](spark, path).write.mode("errorifexists").parquet(target)
        written[table] = target
    return written
