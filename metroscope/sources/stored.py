"""Stored tables that are updated by key.

``LowestValueTable`` keeps one row per key, the one with the lowest value.  A
merge only adds rows, under a folder partitioned by one column (the year for
observations), and reading reduces them.  Stored rows are never moved or
deleted, so a merge that breaks off loses nothing, its cost follows the batch
and not the history, and merging a batch again changes no result.

``write_version`` and ``read_latest`` keep a derived table current in the same
way: each batch adds the partitions that it changes, the latest of each counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.session import cut_lineage
from metroscope.sources.observations import deal, keep_lowest
from metroscope.sources.sinks import exists


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, without rows while nothing has been stored."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class LowestValueTable:
    """``schema`` gives the types of all columns of ``key`` and ``carry``."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], carry: Sequence[str], partition_by: str, schema: str
    ):
        self.spark = spark
        self.path = path
        self.key = tuple(key)
        self.carry = tuple(carry)
        self.partition_by = partition_by
        self.schema = schema
        if partition_by not in self.key:
            raise ValueError("the partition column must be part of the key")

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.carry]

    def read(self, whole: bool = False) -> DataFrame:
        """One row per key; filters on the key reach the scan.

        With ``whole``, for readers of all rows, they are counted and dealt out in parts of bounded size.
        """
        stored = _read(self.spark, self.path, self.schema).select(*self.columns)
        if whole:
            stored = deal(stored, stored.count(), *self.key)
        return keep_lowest(stored, self.key, self.carry).select(*self.columns)

    def merge(self, batch: DataFrame, n_rows: int | None = None) -> None:
        """Add ``batch`` (columns key + carry), reduced to one row per key.

        Given the number of its rows, they are dealt out in parts of bounded size.
        """
        rows = batch.select(*self.columns)
        if n_rows is not None:
            rows = deal(rows, n_rows, *self.key)
        reduced = keep_lowest(rows, self.key, self.carry)
        reduced.select(*self.columns).write.mode("append").partitionBy(self.partition_by).parquet(self.path)

    def compact(self, path: str) -> LowestValueTable:
        """A copy at ``path`` with one stored row per key, to go on with after many merges."""
        self.read().repartition(self.partition_by, *self.key).write.partitionBy(self.partition_by).parquet(path)
        return LowestValueTable(self.spark, path, self.key, self.carry, self.partition_by, self.schema)


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Store ``df`` as version ``version``; writing a version again replaces it."""
    df.write.mode("overwrite").parquet(f"{path}/version={version}")


def read_latest(spark: SparkSession, path: str, schema: str, partition_by: str = "year") -> DataFrame:
    """For each value of ``partition_by`` the rows of the latest version that has any."""
    stored = _read(spark, path, f"{schema}, version long")
    latest = stored.groupBy(partition_by).agg(F.max("version").alias("version"))
    return stored.join(latest, [partition_by, "version"], "left_semi").drop("version")


def replace_partitions(
    df: DataFrame, path: str, partition_by: str, touched: DataFrame | None = None
) -> None:
    """Overwrite the partitions of ``path`` that ``df`` holds rows for.

    When ``touched`` lists partition values that must end up empty, and some
    of them have no rows in ``df``, the whole table is rewritten instead so
    that vanished partitions are removed.
    """
    spark = df.sparkSession
    data = cut_lineage(df)
    dynamic = True
    if touched is not None and exists(spark, path):
        emptied = touched.join(data.select(partition_by).distinct(), partition_by, "left_anti")
        if not emptied.isEmpty():
            dynamic = False
            data = cut_lineage(
                spark.read.parquet(path).join(touched, partition_by, "left_anti").unionByName(data)
            )
    writer = data.write.mode("overwrite").partitionBy(partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
