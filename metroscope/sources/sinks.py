"""Writing results and reading stored tables back.

Writers default to ``errorifexists``: a finished output is never silently
replaced.  Tables are Parquet unless a text form is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from metroscope.operators.panel import PANEL_COLUMNS

PANEL_SCHEMA = T.StructType(
    [T.StructField("metro_code", T.IntegerType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in PANEL_COLUMNS[2:]]
)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    fmt: str = "parquet",
    order_by: Sequence[str] | None = None,
    single_file: bool = False,
) -> str:
    """Write ``df`` to ``path``.

    ``order_by`` sorts the output (a range-partitioned sort, so files are in
    order); ``single_file`` additionally gathers it into one file and is meant
    for small report tables only.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    writer = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def write_panel_csv(panel: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """The panel as one headered CSV, ordered by metro and year."""
    return write_table(
        panel.select(*PANEL_COLUMNS), path, mode=mode, fmt="csv",
        order_by=["metro_code", "year"], single_file=True,
    )


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel CSV by header with a fixed schema (no inference).

    Doubles are written in their shortest round-trip form, so they read back
    exactly.
    """
    df = spark.read.option("header", True).option("enforceSchema", False).schema(PANEL_SCHEMA).csv(path)
    return df.select(*PANEL_COLUMNS)


def read_table_at(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored table read back from ``path``."""
    return spark.read.format(fmt).load(path)


def exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a stored table can be read at ``path``."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True
