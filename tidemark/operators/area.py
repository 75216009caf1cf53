"""Bounding-box snapshots: all readings of a tier inside a box near a time.

A box matches rows of its tier with ``t - 30 min <= time <= t + 30 min`` and
position inside the closed box (stored floats compared as doubles).  At most
10,000 readings are returned per box, the first by time, lat, lon, u, v;
repeated stored rows count.  An inverted box matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.currents import to_readings
from tidemark.functions.rounding import with_rounded
from tidemark.functions.spans import within_span
from tidemark.functions.timetext import instant_range
from tidemark.operators.nearest import FULL_SNAPSHOT_ROWS, prepare
from tidemark.operators.requests import with_area_check
from tidemark.schema import MAX_AREA_READINGS

def _HALF_HOUR() -> Column:
    return F.expr("INTERVAL 30 MINUTES")

def _HOUR() -> Column:
    return F.expr("INTERVAL 1 HOUR")


# Side, in degrees, of the tiles that boxes and observations meet on when
# snapshots are too large to scan whole for every box.
TILE_DEG = 0.5

PARTIAL_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"


def area_boxes(requests: DataFrame, pad_deg: float = 0.0) -> DataFrame:
    """Valid box requests as ``request_id, south, north, west, east, t,
    resolution``; with ``pad_deg`` each side is widened and rounded to 3
    decimals, as the map page asks."""
    q = with_area_check(requests).where(F.col("error").isNull())
    q = q.select("request_id", "south", "north", "west", "east", F.col("time_utc").alias("t"),
                 "resolution")
    if pad_deg:
        q = q.withColumns({"_s": F.col("south") - pad_deg, "_n": F.col("north") + pad_deg,
                           "_w": F.col("west") - pad_deg, "_e": F.col("east") + pad_deg})
        q = with_rounded(q.drop("south", "north", "west", "east"),
                         [("south", "_s", 3), ("north", "_n", 3), ("west", "_w", 3), ("east", "_e", 3)])
        q = q.drop("_s", "_n", "_w", "_e")
    return q


def box_matches(boxes: DataFrame, obs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every (box, observation) pair: the box's tier, ``t ± 30 min`` and the
    closed box.  ``boxes`` has ``keys`` plus ``south, north, west, east, t,
    resolution``.  Returns ``keys`` plus ``resolution, time, lat, lon, u, v``.
    """
    keys = list(keys)
    b = (boxes.where((F.col("south") <= F.col("north")) & (F.col("west") <= F.col("east")))
         .withColumn("lo", F.col("t") - _HALF_HOUR()).withColumn("hi", F.col("t") + _HALF_HOUR())
         .withColumn("_hour", F.explode(F.sequence(F.date_trunc("hour", "lo"),
                                                   F.date_trunc("hour", "hi"), _HOUR()))))
    o = prepare(within_span(obs, b)).join(b.select("resolution", "_hour").distinct(), ["resolution", "_hour"],
                          "left_semi")
    on = ["resolution", "_hour"]
    largest = o.groupBy(*on).count().agg(F.max("count")).first()[0] or 0
    if largest > FULL_SNAPSHOT_ROWS:
        # Dense snapshots: boxes and observations meet on tiles; a box is
        # first clipped to its tier's extent so that huge boxes stay cheap.
        ext = o.groupBy("resolution").agg(F.min("_olat").alias("_s0"), F.max("_olat").alias("_n0"),
                                          F.min("_olon").alias("_w0"), F.max("_olon").alias("_e0"))
        b = b.join(ext, "resolution")
        tile = F.lit(TILE_DEG)

        def span(lo_c, hi_c, lo0, hi0):
            return F.sequence(F.floor(F.greatest(F.col(lo_c), F.col(lo0)) / tile),
                              F.floor(F.least(F.col(hi_c), F.col(hi0)) / tile))

        b = (b.where((F.col("north") >= F.col("_s0")) & (F.col("south") <= F.col("_n0"))
                     & (F.col("east") >= F.col("_w0")) & (F.col("west") <= F.col("_e0")))
             .withColumn("_ty", F.explode(span("south", "north", "_s0", "_n0")))
             .withColumn("_tx", F.explode(span("west", "east", "_w0", "_e0"))))
        o = (o.withColumn("_ty", F.floor(F.col("_olat") / tile))
              .withColumn("_tx", F.floor(F.col("_olon") / tile)))
        on = on + ["_ty", "_tx"]
    bq, oq = b.alias("_b"), o.alias("_o")
    cond = [F.col(f"_b.{c}") == F.col(f"_o.{c}") for c in on]
    cond += [F.col("_o.time").between(F.col("_b.lo"), F.col("_b.hi")),
             F.col("_o._olat").between(F.col("_b.south"), F.col("_b.north")),
             F.col("_o._olon").between(F.col("_b.west"), F.col("_b.east"))]
    return bq.join(oq, cond).select(*[F.col(f"_b.{k}").alias(k) for k in keys],
                                    *[F.col(f"_o.{c}").alias(c)
                                      for c in ("resolution", "time", "lat", "lon", "u", "v")])


def capped(matches: DataFrame, keys: Sequence[str], limit: int = MAX_AREA_READINGS) -> DataFrame:
    """At most ``limit`` rows per key, the first by time, lat, lon, u, v.

    Every task keeps its own first ``limit`` rows of a key before the shuffle;
    Spark does so only for limits up to a session setting.
    """
    spark = matches.sparkSession
    if int(spark.conf.get(PARTIAL_LIMIT)) < limit:
        spark.conf.set(PARTIAL_LIMIT, limit)
    w = Window.partitionBy(*keys).orderBy("time", "lat", "lon", "u", "v")
    return matches.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).drop("_rn")


def area_lookup(requests: DataFrame, obs: DataFrame, pad_deg: float = 0.0,
                limit: int = MAX_AREA_READINGS) -> DataFrame:
    """Readings for every valid box request (default tier 2km), capped."""
    m = box_matches(area_boxes(requests, pad_deg), obs, ["request_id"])
    return to_readings(capped(m, ["request_id"], limit), "request_id")


def area_capped_requests(requests: DataFrame, obs: DataFrame,
                         limit: int = MAX_AREA_READINGS) -> DataFrame:
    """Box requests whose matches exceed the cap, with the number matched."""
    m = box_matches(area_boxes(requests), obs, ["request_id"])
    return (m.groupBy("request_id").agg(F.count(F.lit(1)).alias("matched"))
            .where(F.col("matched") > limit))


def recent_map_frames(requests: DataFrame, obs: DataFrame, frames: int = 24,
                      pad_deg: float = 0.5, limit: int = MAX_AREA_READINGS) -> DataFrame:
    """For every valid viewport, its padded readings at each of the ``frames``
    most recent archive hours (the request's own time is ignored)."""
    span = instant_range(obs, "time", "time")
    if span is None:
        return to_readings(box_matches(area_boxes(requests, pad_deg), obs, ["request_id"])
                           .where(F.lit(False)).withColumn("frame_hour", F.col("time")),
                           "request_id", "frame_hour")
    latest = F.date_trunc("hour", span[1])
    hours = F.sequence(latest - F.expr(f"INTERVAL {frames - 1} HOURS"), latest, _HOUR())
    boxes = (area_boxes(requests, pad_deg).withColumn("frame_hour", F.explode(hours))
             .withColumn("t", F.col("frame_hour")))
    m = box_matches(boxes, obs, ["request_id", "frame_hour"])
    return to_readings(capped(m, ["request_id", "frame_hour"], limit), "request_id", "frame_hour")


__all__ = ["area_boxes", "box_matches", "capped", "area_lookup", "area_capped_requests",
           "recent_map_frames"]
