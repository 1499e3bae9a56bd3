"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.stored import stored


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (columns a and b, any
    orderable type); root is the smallest node reachable.

    Alternates two rewirings: every node's larger neighbours, then its smaller
    ones, are hung on its smallest neighbour, until each component is a star.
    That takes a logarithmic number of rounds in practice, each a few shuffles
    of the edge table; no component is ever gathered in one place.
    """
    edges = edges.where("a <> b and a is not null and b is not null")
    stars = stored(edges.select(F.greatest("a", "b").alias("a"),
                                F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_nearest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = _nearest(larger)
        smaller = (larger.join(least, "a").where("b <> least")
                   .select(F.col("b").alias("a"), F.col("least").alias("b")))
        stars = stored(smaller.unionByName(least.select("a", F.col("least").alias("b")))
                       .distinct(), "edges")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
