"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.session import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: (node, component).

    ``links`` holds two columns of node ids; direction, repeats, nulls and self-links do not
    matter.  Nodes without a link to another node are not returned.

    Every pass hangs the larger neighbours of a node, then the node itself, under the smallest
    neighbour (alternating large and small stars), until each component is one star.  The number of
    passes grows with the logarithm of the longest path, and the links never outgrow their first count.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    state, stars = None, write_table(stars.distinct(), "links")
    while True:
        before, stars = state, write_table(_small_stars(_large_stars(stars)), "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return stars


def _large_stars(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy(F.col("node").alias("hub")).agg(F.least("hub", F.min("component")).alias("least"))
    return links.join(least, links["component"] == least["hub"]).select("node", F.col("least").alias("component"))


def _small_stars(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("node").alias("hub")).agg(F.min("component").alias("least"))
    moved = links.join(least, links["node"] == least["hub"]).select(F.col("component").alias("node"), "least")
    return (moved.where("node != least").union(least).distinct()
            .select("node", F.col("least").alias("component")))
