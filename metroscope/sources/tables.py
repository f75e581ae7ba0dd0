"""Reading the raw tables.

Each raw table is a Parquet dataset named ``<table>.parquet`` inside one input
folder.  Readers only declare what they need; Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)

# Columns each raw table must carry, with the accepted Spark types.
RAW_COLUMNS: dict[str, dict[str, tuple[type, ...]]] = {
    "sm_area": {"area_code": INTEGRAL, "area_name": (T.StringType,)},
    "sm_series": {
        "series_id": (T.StringType,),
        "state_code": INTEGRAL,
        "area_code": INTEGRAL,
        "supersector_code": INTEGRAL,
        "industry_code": INTEGRAL,
        "data_type_code": INTEGRAL,
        "seasonal": (T.StringType,),
        "benchmark_year": INTEGRAL,
        "footnote_codes": (T.StringType,),
        "begin_year": INTEGRAL,
        "begin_period": (T.StringType,),
        "end_year": INTEGRAL,
        "end_period": (T.StringType,),
    },
    "sm_observations": {
        "series_id": (T.StringType,),
        "year": INTEGRAL,
        "period": (T.StringType,),
        "value": (T.StringType,),
        "footnote_codes": (T.StringType,),
    },
    "home_values": {
        "date": (T.DateType,),
        "region_name": (T.StringType,),
        "zhvi_all_homes": INTEGRAL,
        "zhvi_single_family": INTEGRAL,
        "zhvi_condo": INTEGRAL,
        "zri_all_homes": INTEGRAL,
    },
    "county_crosswalk": {
        "county_region_id": INTEGRAL,
        "state_fips": INTEGRAL,
        "county_fips": INTEGRAL,
        "county_name": (T.StringType,),
        "state_name": (T.StringType,),
        "fips": (T.StringType,),
        "metro_name": (T.StringType,),
        "cbsa_code": (T.StringType,),
        "cbsa_name": (T.StringType,),
    },
    "pop_estimates": {
        "gc_target_geo_id2": (T.StringType,),
        "gc_display_label": (T.StringType,),
        "gc_display_label2": (T.StringType,),
        **{f"respop7{y}": INTEGRAL for y in range(2010, 2018)},
    },
    "area_picks": {"line": (T.StringType,)},
}


class SchemaMismatch(ValueError):
    """A raw table does not have the columns or types a reader expects."""


def check_columns(df: DataFrame, table: str, exact: bool = False) -> DataFrame:
    """Fail early when ``df`` lacks a required column or has the wrong type.

    With ``exact`` the table may not carry any other column either.
    """
    wanted = RAW_COLUMNS[table]
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in wanted if c not in have]
    wrong = [
        f"{c}: {have[c].simpleString()}"
        for c, types in wanted.items()
        if c in have and not isinstance(have[c], types)
    ]
    extra = [c for c in have if c not in wanted] if exact else []
    if missing or wrong or extra:
        raise SchemaMismatch(
            f"{table}: missing {missing}, wrong types {wrong}, unexpected {extra}"
        )
    return df


def table_path(data_dir: str, table: str) -> str:
    """Where a raw table lives inside an input folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table from ``data_dir`` and check its columns."""
    df = spark.read.parquet(table_path(data_dir, table))
    return check_columns(df, table)
