"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq.operators.joins import materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    """Smallest of each node ``u`` and its neighbours ``v``."""
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the component is its smallest node.

    Two steps alternate. First every node tells its larger neighbours the smallest node it knows,
    then its smaller neighbours and itself. Long chains halve with each round, so the number of rounds
    grows with the logarithm of the longest chain. No node's links meet in one group: only minima
    are aggregated, and a node with very many links is a skewed join key that adaptive execution
    splits. Each round is stored, which cuts the lineage. Links to null and loops are left out.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("a is not null and b is not null and a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (both.join(_smallest(both), "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = _smallest(larger)
        smaller = (larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = materialize(smaller, "links")
        # The links are stars once a round leaves them all as they were.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
