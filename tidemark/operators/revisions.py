"""Correcting the archive with revised upstream files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rounding import with_rounded

CELL = ["resolution", "time", "lat", "lon"]


def _at_file_precision(rows: DataFrame) -> DataFrame:
    """Positions at the 5 decimals of landed files, velocities as stored."""
    rows = rows.withColumns({"_lat": F.col("lat").cast("double"), "_lon": F.col("lon").cast("double")})
    return with_rounded(rows, [("lat", "_lat", 5), ("lon", "_lon", 5)]).withColumns(
        {c: F.col(c).cast("float") for c in ("lat", "lon", "u", "v")})


def apply_revisions(archive: DataFrame, valid: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per tier, cell and hour, after the newest landed reading.

    ``valid`` holds cleaned landed readings and ``lines`` the landed lines they
    come from.  The file that landed last wins (then the greater name and
    line).  Of repeated stored rows, the least u, then v, counts.  ``change``
    is ``added``, ``revised`` or ``kept``.  Applied to its own result, every
    row is kept.
    """
    landed_at = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    stored = _at_file_precision(archive).select(*CELL, F.struct("u", "v").alias("stored"),
                                                F.lit(None).cast("struct<landed_at timestamp, file_name string,"
                                                                 " line_no int, u float, v float>").alias("landed"))
    landed = _at_file_precision(valid.join(landed_at, "file_name")).select(
        *CELL, F.lit(None).cast("struct<u float, v float>").alias("stored"),
        F.struct("landed_at", "file_name", F.col("line_no").cast("int").alias("line_no"), "u", "v").alias("landed"))
    both = stored.unionByName(landed).groupBy(*CELL).agg(F.min("stored").alias("stored"),
                                                         F.max("landed").alias("landed"))
    differs = (F.col("landed.u") != F.col("stored.u")) | (F.col("landed.v") != F.col("stored.v"))
    change = (F.when(F.col("stored").isNull(), "added")
              .when(F.col("landed").isNotNull() & differs, "revised").otherwise("kept"))
    return both.select(*CELL, F.coalesce("landed.u", "stored.u").alias("u"),
                       F.coalesce("landed.v", "stored.v").alias("v"), change.alias("change"))
