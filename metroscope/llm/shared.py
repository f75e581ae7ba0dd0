"""Helpers that several text operators use: white space, stored steps, running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroscope.session import fresh_folder

# The six white-space characters that separate words: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD = "[^ \\t-\\r]+"


def store_step(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as a table in the session's shared folder and read back.

    Used where a costly result has several readers: it is computed once, and a
    lost executor costs only the tasks that were running on it.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """A stored table of ``df``'s rows, each as one ``record``, with a ``number`` that stays the same however often it is read.

    As records the rows keep all their columns, whatever their names.
    """
    return store_step(df.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("record")), "numbered", "zstd")


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` in as many partitions as shuffles have, in turn or by ``keys``.

    For few small rows that stand for much work each.  Without a stated number
    Spark would judge their partitions by size and merge them into one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def word_count(text: Column) -> Column:
    """Number of words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(
    df: DataFrame, value: str, groups: Sequence[str], order: Sequence[str], total: str, spread_by: Column,
    n_buckets: int = 256,
) -> DataFrame:
    """``df`` with ``total``: the sum of ``value`` over the group's earlier rows.

    A group may hold most of the table, so no task sorts a whole group: rows are
    dealt into ``n_buckets`` buckets by ``spread_by``, the buckets' sums are
    added up first, and each bucket then only sorts its own rows.  Rows are thus
    ordered by bucket, then by ``order``.  ``groups`` may not hold nulls.
    """
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(spread_by), F.lit(n_buckets)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*groups, "_bucket").agg(F.sum(value).alias("_sum"))
        .select(*groups, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(starts, [*groups, "_bucket"])
        .withColumn(total, F.col("_start") + F.col("_within"))
        .drop("_bucket", "_start", "_within")
    )
