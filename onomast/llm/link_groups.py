"""Groups of linked ids at scale, by alternating large-star and small-star steps.

Every step replaces links by links to the smallest id in reach, so each connected group shrinks to a star around its
smallest id after a number of rounds that grows with the logarithm of its size. Each round is staged in the
shared folder. No group is gathered in one place: the smallest neighbours are written before they are joined, so that Spark
can split the links of an id that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the smallest id among the id and its neighbours."""
    both = links.select("node", "to").unionAll(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
    smallest = staged(smallest, "smallest-links")
    return both.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link an id and its smaller neighbours to the smallest of them."""
    smallest = staged(links.groupBy("node").agg(F.min("to").alias("low")), "smallest-links")
    moved = links.join(smallest, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
    return moved.unionAll(smallest.select("node", F.col("low").alias("to"))).distinct()


def link_groups(links: DataFrame) -> DataFrame:
    """Smallest id of the group of every linked id: node, to. ``links`` has the columns node and to, node > to.

    The smallest id of a group has no row of its own. Repeated links count once.
    """
    print_of = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")))
    links, before = staged(links.distinct(), "links"), None
    while (now := links.agg(print_of).first()[0]) != before:
        links, before = staged(_small_star(_large_star(links)), "links"), now
    return links
