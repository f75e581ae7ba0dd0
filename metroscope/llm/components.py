"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroscope.llm.shared import store_step


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, from edges (a, b).

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours to the smallest one it knows, then its smaller neighbours.  Both
    keep the components and turn them into stars, within a number of rounds
    that grows with the logarithm of the graph.  Neighbours are never gathered:
    each round is an aggregation and a join, so a node with very many
    neighbours is no problem.  Nodes without an edge are not in the result;
    edges with a null end and loops are ignored.
    """
    stars = store_step(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "edges",
    )
    state = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e"),
        ).select("e.*").where("node <> root").distinct()
        stars = store_step(smaller, "stars")
        before, state = state, _fingerprint(stars)
        if state == before:
            return stars


def _fingerprint(stars: DataFrame) -> tuple:
    """Equal for equal sets of rows."""
    h = F.xxhash64("node", "root")
    return tuple(stars.agg(F.count("*"), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first())
