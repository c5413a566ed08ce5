"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for every node of ``edges`` (a, b).

    Alternates two steps that keep the graph connected as before: every node
    links its larger neighbours, then its smaller ones, to the smallest node
    it knows.  When nothing changes, each component is a star around its
    smallest node.  Only aggregates and joins on nodes are used.
    """
    links = settle(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = settle(
            smaller.select(F.col("a"), F.col("least").alias("b"))
            .unionByName(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))).filter("a > b").distinct())
        last, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
