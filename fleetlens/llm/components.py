"""Connected components of a graph whose links are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.locations import staged


def _least_neighbours(links: DataFrame) -> DataFrame:
    """(a, least): the smallest node among each node and its neighbours ``b``.

    Read as a table, so that the join that follows can split a node with very many links.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return staged(least, "least_neighbours")


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller; loops go."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of each linked node but the smallest of each component, which names it.

    ``links`` has two columns of ids. In turn, all larger and all smaller neighbours of each node are
    hung on the smallest one, until every node hangs directly on its component's smallest node. The
    number of rounds grows with the logarithm of the graph's size, and no step gathers a node's
    neighbours: each only takes their minimum.
    """
    links = staged(_ordered(links.toDF("a", "b")), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_least_neighbours(both), "a").where("b > a")
        links = staged(_ordered(larger.select(F.col("b").alias("a"), F.col("least").alias("b"))), "links")
        least = _least_neighbours(links)
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(_ordered(smaller.union(least.select("a", F.col("least").alias("b")))), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("id", "component")
        state = now
