"""Connected components of a large graph, by joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize


def _low_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for each node of ``edges(u, v)`` but the smallest of each component.

    ``component`` is that smallest node.  Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  A component thus shrinks to a star in a
    number of rounds that grows with the logarithm of its size, and no node gathers its neighbours in one place.
    """
    edges = materialize(edges.where("u <> v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            both.join(_low_neighbour(both), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
            .distinct()
        )
        lows = _low_neighbour(larger)
        edges = materialize(
            larger.join(lows, "u")
            .where("v <> low")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(lows.select("u", F.col("low").alias("v")))
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
