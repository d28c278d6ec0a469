"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """Map each ``node`` that has a link to ``root``, the smallest node it can reach.

    links: columns ``a`` and ``b`` of one orderable type.  Rounds of star contraction (every node
    hands its neighbours to the smallest of them) end when the links no longer change.  Each round
    is a grouped minimum and a join, so a node with very many links is never gathered in one place.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return stored(pairs.where("a > b").distinct(), job)

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before, now = None, mark(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        pairs = tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = pairs.groupBy("a").agg(F.min("b").alias("low"))
        pairs = tidy(pairs.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("pair")).select("pair.*"))
        before, now = now, mark(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
