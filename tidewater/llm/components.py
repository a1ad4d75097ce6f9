"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node of ``edges`` (``a``, ``b``).

    Large-star and small-star steps in turn: each node hands its neighbours the smallest id it
    knows, until every component is a star around its smallest id. That takes a number of steps
    about logarithmic in the size. The smallest ids are written before they are joined, as Spark splits
    a node with very many neighbours over several tasks only in a join of two plain tables. Edges with
    a null end are ignored; a node that only points to itself is its own component.
    """
    edges = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a IS NOT NULL AND b IS NOT NULL"), "edges")
    alone = edges.where("a = b").select(F.col("a").alias("id"), F.col("a").alias("component"))
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "least")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct())
        stars = stored(small, "stars")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component"))
    return found.union(roots).union(alone).groupBy("id").agg(F.min("component").alias("component"))
