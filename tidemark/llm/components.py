"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as links ``(a, b)`` of longs.

    Returns ``(id, component_id)`` for every id that occurs in a link, where
    ``component_id`` is the least id that can be reached.  Null ends, loops
    and repeated links are ignored.

    Each pass moves every vertex to the neighbour (or itself) that comes
    first in a fresh hash order and keeps only the links between different
    targets.  A constant share of the vertices is expected to go per pass, so
    the number of passes grows with the logarithm of the input, also on long
    chains.  The driver sees only the count of links that are left.
    """
    links = cut_lineage(links.where("a <> b").select(F.least("a", "b").alias("a"),
                                                     F.greatest("a", "b").alias("b")).distinct(), "links")
    moved, turn = [], 0
    while not links.isEmpty():
        turn += 1
        order = F.xxhash64(F.lit(turn), "b")
        near = (links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                .groupBy(F.col("a").alias("id")).agg(F.min_by("b", order).alias("near"), F.min(order).alias("first")))
        near = cut_lineage(near.select("id", F.when(F.col("first") < F.xxhash64(F.lit(turn), "id"), F.col("near"))
                                       .otherwise(F.col("id")).alias("to")), "moves")
        moved.append(near)
        links = cut_lineage(
            links.join(near.select(F.col("id").alias("a"), F.col("to").alias("to_a")), "a")
            .join(near.select(F.col("id").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not moved:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    found = moved[0]
    for near in moved[1:]:
        found = (found.join(near.select(F.col("id").alias("to"), F.col("to").alias("next")), "to", "left")
                 .select("id", F.coalesce("next", "to").alias("to")))
    found = cut_lineage(found, "components")
    least = found.groupBy("to").agg(F.min("id").alias("component_id"))
    return found.join(least, "to").select("id", "component_id")
