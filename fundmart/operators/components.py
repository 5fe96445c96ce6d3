"""Connected components of a graph given as a table of links.

Large-star and small-star steps alternate: each links the neighbours of a node to the
smallest of them. The links turn into one star per component, centred on its smallest
node, after a number of rounds that grows with the logarithm of the longest path. A
node's neighbours are never gathered in one place, only their minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.session import shared_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select(F.col("node").alias("low"), F.least("node", "least").alias("least"))
    return links.join(least, "low").select("high", F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest member, for every node with a link.

    ``links`` has two columns of node ids of the same type. Links with a null end and
    links of a node to itself are ignored.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links, before = links.distinct().checkpoint(), None
    while True:
        now = links.agg(F.count("high"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    centres = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return links.toDF("node", "component").union(centres)
