"""Connected components of a large graph, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorscope.llm.common import by_merge, stored


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def connected(edges: DataFrame) -> DataFrame:
    """Smallest member of each component: rows (node, root) for every node of ``edges`` (a, b: long).

    Each round hangs all larger neighbours of a node under its smallest one, then
    all smaller ones, until every component is a star around its smallest node.
    The rounds grow with the logarithm of the longest chain. Each round's
    smallest neighbours are stored before they are joined, so Spark can spread
    the edges of a large component over many tasks. Self-loops are ignored.
    """
    now, before = stored(_larger_first(edges).distinct(), "components"), None
    while True:
        state = now.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct()
            )
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        least = stored(least.select("hub", F.least("hub", "low").alias("low")), "smallest_neighbours")
        larger = stored(
            by_merge(both.where("b > a"))
            .join(least, F.col("a") == F.col("hub"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct(),
            "larger_neighbours",
        )
        least = stored(larger.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low")), "smallest_neighbours")
        smaller = by_merge(larger).join(least, F.col("a") == F.col("hub")).select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("low").alias("b"),
        )
        now = stored(_larger_first(smaller).distinct(), "components")
