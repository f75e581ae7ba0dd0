"""Nested report shapes: series as ordered lists, and by-year transposes.

Each list holds one element per year or per ranked area, so it is bounded by
the study length or the ranking size, never by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_series(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], out: str = "series"
) -> DataFrame:
    """One row per key holding its ``fields`` structs ordered by the first field."""
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(out)
    )


def regroup_by_year(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], out: str = "areas"
) -> DataFrame:
    """Transpose to one row per ``keys`` (e.g. side, year), listing ``fields``
    structs ordered by their first field."""
    return collect_series(df, keys, fields, out)


def explode_series(df: DataFrame, keys: Sequence[str], values: str, start_year: int, out: str = "value") -> DataFrame:
    """Turn a positional series (array, slot 0 = ``start_year``) into
    (keys, year, value) rows."""
    return df.select(*keys, F.posexplode(values).alias("_pos", out)).select(
        *keys, (F.col("_pos") + F.lit(start_year)).cast("int").alias("year"), out
    )
