"""Connected components of a link table, worked out by joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import pin


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every linked node; the component is its smallest node.

    ``links`` has two columns of ids in either order; rows with a null are no links.  Each round hangs the larger
    neighbours of every node onto its smallest neighbour, and then the smaller ones, until the links form stars around
    the smallest nodes.  The number of rounds grows with the logarithm of the longest chain.  A node with very many
    links is only ever aggregated by a minimum and joined, never gathered.
    """
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("parent"))
    ).distinct()
    stars, before = pin(stars), None
    while (state := _state(stars)) != before:
        before = state
        both = stars.union(stars.select("parent", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
        larger = both.join(lowest, "node").filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("parent")).distinct()
        lowest = larger.groupBy("node").agg(F.min("parent").alias("low"))
        smaller = larger.join(lowest, "node")
        stars = pin(
            smaller.select("node", F.col("low").alias("parent"))
            .union(smaller.filter("parent != low").select("parent", "low"))
            .distinct()
        )
    roots = stars.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return stars.withColumnRenamed("parent", "component").union(roots)


def _state(stars: DataFrame) -> tuple:
    """Number of links and a checksum of them; both stay the same only when nothing moves any more."""
    hashed = F.xxhash64("node", "parent").cast("decimal(38,0)")
    return tuple(stars.agg(F.count("*"), F.sum(hashed)).first())
