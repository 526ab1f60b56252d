"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.sources.workspace import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node that has a link.

    `links` has two columns of one ordered type, in any direction, repeats and
    loops allowed. Each round links the larger neighbours of every node to its
    smallest neighbour, then the smaller ones, until each component is a star
    around its smallest node; the number of rounds grows with the logarithm of
    the graph's diameter. Every round is checkpointed, so a lost executor costs
    one round at most.
    """
    first, second = links.columns
    links = freeze(links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
                   .filter("u <> v").distinct())
    known = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = freeze(large.filter("u <> v").distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = freeze(small.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == known:
            break
        known = state
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
