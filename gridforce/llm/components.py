"""Connected components of a large set of links, by repeated contraction.

Each round every vertex points at the neighbour (or itself) that comes first in a hashed order, and
the links are redrawn between the vertices pointed at. Links inside one vertex vanish, so the link
table shrinks by a constant factor a round, whatever the shape of the components. Hot vertices only
meet aggregations with a map-side step and joins whose large partitions Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridforce.session import stage_table


def components(links: DataFrame) -> DataFrame:
    """Component of every vertex that has a link.

    `links` has long columns `a` and `b`; direction, repeats and loops don't matter. Returns `id` and
    `component`, the smallest id that can be reached. Vertices without links, loops apart, have no row.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))
    links = stage_table(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    member = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("n")).select(F.col("a").alias("id"), F.least("n", order("a"))["v"].alias("to"))
        first = stage_table(first, "pointers")
        if member is None:
            member = first
        else:
            moved = member.join(first.select(F.col("id").alias("to"), F.col("to").alias("next")), "to", "left")
            member = stage_table(moved.select("id", F.coalesce("next", "to").alias("to")), "members")
        for end in ("a", "b"):
            links = links.join(first.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("to", end)
        links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        links = stage_table(links.distinct(), "links")
    if member is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = member.groupBy("to").agg(F.min("id").alias("component"))
    return member.join(smallest, "to").select("id", "component")
