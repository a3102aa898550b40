"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanlens.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` of an undirected graph ``(src, dst)``; component = the smallest vertex id.

    Each round links every vertex's larger neighbours to its smallest
    neighbour, then its smaller ones too, until all edges point from a vertex
    to the smallest of its component. The number of rounds grows with the
    logarithm of the longest path; no round limit applies. Vertices of a
    component are never gathered: a round is a minimum and a join by vertex,
    and minima are written first, so that Spark can split a hub's edges.
    """
    keep = lambda df: written(df, "components")
    links = keep(edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = keep(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        links = keep(both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = keep(links.groupBy("u").agg(F.min("v").alias("m")))
        near = links.join(lowest, "u")
        links = keep(near.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            lowest.select("u", F.col("m").alias("v"))).distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = links.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return members.unionByName(links.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())
