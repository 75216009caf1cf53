"""The grid cells nearest to many positions, found through a tree of boxes.

The distinct cells of each tier are gathered into square bins of shrinking
size, each with the box that its cells really fill.  A position starts at the few
largest bins and descends: a bin survives while its nearest corner is no
farther than a distance within which enough cells are certain to lie.  Every
step joins on the bin's number, and a position anywhere on the globe meets a
few hundred cells rather than the whole grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

# Sides of the bins in degrees.  The globe has 120 bins of the first size.
BIN_SIDES = (25.6, 3.2, 0.4, 0.05)
BOX = ("south", "north", "west", "east", "cells")


def squared_distance(lat: str, lon: str) -> Column:
    """Planar distance in degrees to the position ``_qlat, _qlon``, squared."""
    dx, dy = (F.col(cell).cast("double") - F.col(at) for cell, at in ((lon, "_qlon"), (lat, "_qlat")))
    return dx * dx + dy * dy


def _bin(side: float) -> Column:
    return F.struct(*(F.floor(F.col(c).cast("double") / side).alias(c) for c in ("lat", "lon")))


def _levels(cells: DataFrame) -> list[DataFrame]:
    """Occupied bins per level: ``resolution, bin, parent`` and their boxes."""
    bins = [_bin(side).alias(f"bin{i}") for i, side in enumerate(BIN_SIDES)]
    finest = (cells.select("resolution", *bins, F.col("lat").cast("double").alias("y"), F.col("lon").cast("double").alias("x"))
              .groupBy("resolution", *(f"bin{i}" for i in range(len(BIN_SIDES))))
              .agg(F.min("y").alias("south"), F.max("y").alias("north"), F.min("x").alias("west"),
                   F.max("x").alias("east"), F.count("*").alias("cells")))
    finest = cut_lineage(finest, "cell-bins")
    levels = []
    for i in range(len(BIN_SIDES)):
        parent = F.col(f"bin{i - 1}") if i else F.lit(None)
        levels.append(finest.groupBy("resolution", F.col(f"bin{i}").alias("bin"), parent.alias("parent")).agg(
            F.min("south").alias("south"), F.max("north").alias("north"), F.min("west").alias("west"),
            F.max("east").alias("east"), F.sum("cells").alias("cells")))
    return levels


def _promising(found: DataFrame, position: list[str], k: int) -> DataFrame:
    """Drop bins that are farther than ``k`` cells are certain to be."""
    def axis(low: str, high: str, at: str) -> tuple[Column, Column]:
        below, above = F.col(low) - F.col(at), F.col(at) - F.col(high)
        return F.greatest(below, above, F.lit(0.0)), F.greatest(F.abs(below), F.abs(above))

    (near_y, far_y), (near_x, far_x) = axis("south", "north", "_qlat"), axis("west", "east", "_qlon")
    everyone = Window.partitionBy(*position)
    reached = F.sum("cells").over(everyone.orderBy("_far"))
    return (found.withColumn("_near", near_x * near_x + near_y * near_y)
            .withColumn("_far", far_x * far_x + far_y * far_y)
            .withColumn("_enough", F.when(reached >= k, F.col("_far")))
            .withColumn("_limit", F.min("_enough").over(everyone))
            .where(F.col("_limit").isNull() | (F.col("_near") <= F.col("_limit")))
            .select(*position, "bin"))


def nearest_cells(positions: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """The ``k`` cells nearest to every position, and all that tie with the last.

    ``positions`` holds distinct ``resolution, _qlat, _qlon``; ``cells`` holds
    distinct ``resolution, lat, lon``.  They are returned with the squared
    distance ``_d2``.  A tier with fewer cells returns them all.
    """
    position = ["resolution", "_qlat", "_qlon"]
    cells = cut_lineage(cells.select("resolution", "lat", "lon"), "cells")
    largest, *smaller = _levels(cells)
    roots = [F.struct(*(F.lit(r[c]).alias(c) for c in ("resolution", *BOX)),
                      F.struct(*(F.lit(r["bin"][c]).cast("long").alias(c) for c in ("lat", "lon"))).alias("bin"))
             for r in largest.collect()]    # bounded by the size of the globe
    if not roots:
        return positions.select(*position, *(F.lit(0.0).cast(t).alias(c) for c, t in (
            ("lat", "float"), ("lon", "float"), ("_d2", "double")))).where("false")
    found = (positions.withColumn("_root", F.explode(F.array(*roots))).where("resolution = _root.resolution")
             .select(*position, "_root.bin", *(f"_root.{c}" for c in BOX)))
    for level in smaller:
        found = _promising(found, position, k)
        found = (found.withColumnRenamed("bin", "parent")
                 .join(level.select("resolution", "parent", "bin", *BOX), ["resolution", "parent"]))
    found = _promising(found, position, k)
    near = (found.join(cells.withColumn("bin", _bin(BIN_SIDES[-1])), ["resolution", "bin"]).drop("bin")
            .withColumn("_d2", squared_distance("lat", "lon")))
    by_distance = Window.partitionBy(*position).orderBy("_d2")
    return near.withColumn("_k", F.rank().over(by_distance)).where(F.col("_k") <= k).drop("_k")
