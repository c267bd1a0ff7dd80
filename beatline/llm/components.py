"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.store import stored


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (high, low) with high > low.

    Nodes never gather their neighbours: minima are pre-aggregated and joined
    back edge by edge, so a hub with very many edges spreads over tasks.
    """
    least = edges.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_least"))
    large = (edges.join(least, edges["low"] == least["_node"], "left")
             .select("high", F.least("low", "_least").alias("low")).distinct())
    small_least = large.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_least"))
    tied = large.join(small_least, large["high"] == small_least["_node"])
    return (tied.select(F.inline(F.array(
        F.struct(F.col("high").alias("high"), F.col("_least").alias("low")),
        F.struct(F.col("low").alias("high"), F.col("_least").alias("low")))))
        .where(F.col("high") > F.col("low")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); component is the least node reachable.

    Alternates large-star and small-star steps until the edges stop changing;
    each round's edges are written to the shared folder. Edges with a null end
    and loops are ignored. Without edges the result is empty.
    """
    current = stored(edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
                     .where("src is not null and dst is not null and src <> dst").distinct(), "stars")
    before = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = mark
        current = stored(_star_round(current), "stars")
