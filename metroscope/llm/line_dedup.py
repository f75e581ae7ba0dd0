"""Removes lines that many sites share: menus, notices and other boilerplate.

For every distinct line a HyperLogLog sketch estimates on how many sites it
stands.  Sketches merge map-side, so a line in most documents costs no more than
a rare one.  Lines whose estimate is close to the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroscope.llm.shared import WHITE_SPACE, store_step

#: Sketches of 2^12 registers have a standard error of 1.6 %; five of those are counted exactly.
SKETCH_BITS = 12
NEAR = 0.08


def _line_id(line: Column) -> Column:
    """128 bits that stand for a line without the white space around it."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def shared_lines(docs: DataFrame, min_sites: int, text: str = "text", site: str = "source") -> DataFrame:
    """``line`` ids of the lines that stand on at least ``min_sites`` sites; blank lines are never among them."""
    lines = docs.select(
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.explode(F.array_distinct(F.split(F.col(text), "\n"))).alias("line"),
    ).where(F.btrim("line", F.lit(WHITE_SPACE)) != "").select("site", _line_id(F.col("line")).alias("line"))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    likely = store_step(spread.where(F.col("sites") >= min_sites * (1 - NEAR)), "shared-lines")
    near = likely.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    return likely.where(F.col("sites") > min_sites * (1 + NEAR)).select("line").unionByName(exact.select("line"))


def remove_shared_lines(
    docs: DataFrame, min_sites: int = 10, key: str = "doc_id", text: str = "text", site: str = "source",
) -> DataFrame:
    """Every document's ``key`` and ``text`` without lines that stand on ``min_sites`` sites or more, with
    ``n_lines``, its lines before, and ``n_removed``.

    One row per input row, repeated rows included.  A null text stays null and
    has no lines; a null site counts as one site.  Lines are equal when they
    agree but for white space at their ends.  What is left keeps its order.
    """
    docs = docs.select(F.col(key), F.col(text).alias("text"), F.col(site).alias("site"))
    boilerplate = store_step(shared_lines(docs, min_sites, "text", "site"), "boilerplate")
    own = F.struct(F.col(key).cast("string"), F.xxhash64("text")).alias("own")  # a row and its exact copies
    found = (
        docs.select(own, F.explode(F.split("text", "\n")).alias("line")).select("own", _line_id(F.col("line")).alias("line"))
        .join(boilerplate, "line").groupBy("own").agg(F.collect_set("line").alias("found"))
    )
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("found", _line_id(line)), F.lit(False)))
    return (
        docs.withColumn("own", own).join(found, "own", "left")
        .withColumn("kept", F.when(F.col("found").isNull(), lines).otherwise(kept))
        .select(key, F.array_join("kept", "\n").alias("text"),
                F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("n_removed"))
    )
