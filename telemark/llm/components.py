"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.llm.frames import stored


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, self-links dropped."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _stars(edges: DataFrame) -> DataFrame:
    """One contraction: every node is tied to the smallest node near it."""
    both = edges.union(edges.select("b", "a"))
    nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    wide = _downward(both.join(nearest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")))
    lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
    siblings = wide.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _downward(siblings.union(lowest))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (long columns ``a``, ``b``)
    that is not itself the smallest of its component; ``root`` is the smallest.

    Only counts and checksums reach the driver.  Minima are aggregated before
    they are joined back, so a hub with a third of all links is never one group.
    """
    def seen(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(_downward(edges), "links")
    before = seen(edges)
    while before[0]:
        edges = stored(_stars(edges), "links")
        after = seen(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
