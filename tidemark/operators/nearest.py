"""Exact nearest-observation search for whole tables of queries.

A query asks for the observation of one tier, inside a closed time window,
that lies closest to a position (planar distance in degrees, the stored
floats widened to doubles).  There is no distance limit, so a plain solution
compares every query with every observation of its window, and its cost grows
with the product of both.  Instead:

1. Queries and observations meet in groups of one tier and a span of hours.
   The denser the grid, the shorter the span, so a group fits in memory.
2. Within a group a tree of boxes leads each query to the observations around
   it (:mod:`tidemark.operators.reading_tree`), at any density and distance.
3. Queries whose window crosses a span's end keep the best of their answers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import reading_tree
from tidemark.operators.reading_tree import HOUR_US, answer_group
from tidemark.schema import TIERS
from tidemark.session import cut_lineage

# Executors get the search by value, so they need not have this package.
cloudpickle.register_pickle_by_value(reading_tree)

# Largest snapshot (rows of one tier and hour bucket) that boxes compare
# with in full; denser snapshots are cut into tiles.
FULL_SNAPSHOT_ROWS = 20_000

# Observations and queries that a group may hold (under 100 bytes each), and its longest span.
MAX_GROUP_ROWS = 1_000_000
MAX_GROUP_QUERIES = 200_000
MAX_SPAN_HOURS = 24


def HOUR() -> Column:
    return F.expr("INTERVAL 1 HOUR")



def tier_rank(resolution: Column | str) -> Column:
    """Rank of a tier name, 0 = finest; null for an unknown name."""
    res = F.col(resolution) if isinstance(resolution, str) else resolution
    expr = F.when(res == TIERS[0], F.lit(0))
    for i, name in enumerate(TIERS[1:], start=1):
        expr = expr.when(res == name, F.lit(i))
    return expr


def tier_name(rank: Column | str) -> Column:
    r = F.col(rank) if isinstance(rank, str) else rank
    return F.get(F.array(*[F.lit(t) for t in TIERS]), r)


def prepare(obs: DataFrame) -> DataFrame:
    """Observation columns used by the search: doubles for distance and the
    hour bucket of each row."""
    return obs.select(
        "resolution", "time", "lat", "lon", "u", "v",
        F.col("lat").cast("double").alias("_olat"),
        F.col("lon").cast("double").alias("_olon"),
        F.date_trunc("hour", "time").alias("_hour"),
    )


def explode_hours(queries: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """One row per query and hour bucket that its closed window touches.
    A reversed window touches none."""
    valid = queries.where(F.col(lo) <= F.col(hi))
    return valid.withColumn("_hour", F.explode(_hours(lo, hi)))


def tier_times(obs: DataFrame) -> DataFrame:
    """Distinct ``(resolution, res_rank, time)`` pairs with their hour bucket:
    the archive's availability, far smaller than the archive itself."""
    return (obs.select("resolution", "time").distinct()
            .withColumn("res_rank", tier_rank("resolution"))
            .withColumn("_hour", F.date_trunc("hour", "time")))


def finest_tier(query_hours: DataFrame, avail: DataFrame, keys: Sequence[str],
                lo: str = "lo", hi: str = "hi", forced: str | None = None) -> DataFrame:
    """Per query key, the finest tier with any row in the closed window.

    ``query_hours`` comes from :func:`explode_hours`; ``forced``, if given, is a
    nullable column naming the only tier allowed.  Location plays no part.
    """
    j = query_hours.join(avail, "_hour").where(F.col("time").between(F.col(lo), F.col(hi)))
    if forced:
        j = j.where(F.col(forced).isNull() | (F.col(forced) == F.col("resolution")))
    return (j.groupBy(*keys).agg(F.min("res_rank").alias("res_rank"))
            .withColumn("resolution", tier_name("res_rank")))


def _largest_snapshot(o: DataFrame, base_on: list[str]) -> int:
    """Rows in the largest snapshot (tier and hour bucket) among ``o``."""
    row = o.groupBy(*base_on).count().agg(F.max("count")).first()
    return int(row[0] or 0)


def _hours(lo: str, hi: str) -> Column:
    return F.sequence(F.date_trunc("hour", lo), F.date_trunc("hour", hi), HOUR())


def nearest(queries: DataFrame, obs: DataFrame, keys: Sequence[str], *,
            lo: str = "lo", hi: str = "hi", target: str | None = None,
            levels: Sequence[float] | None = None, radius: float | None = None,
            strict: bool = False, by_tier: bool = True, forced: str | None = None,
            hourly: bool = False) -> DataFrame:
    """The closest observation for every query key.

    ``queries`` holds one row per key with ``_qlat``, ``_qlon`` and the closed
    window ``lo``..``hi`` and, when ``by_tier``, the ``resolution`` to search.
    Without ``by_tier`` all tiers are searched (optionally limited to the
    nullable ``forced`` tier) and the finest tier with a candidate wins.

    Ties break on the smaller time gap to ``target`` (when given), then the
    earlier time and the smaller lat, lon, u and v.  With ``radius`` only
    observations within it (strictly, if ``strict``) are candidates.  With
    ``hourly`` every hour of the window gets an answer of its own, told by its
    ``time``.  Returns ``keys`` plus the observation's ``resolution, time, lat,
    lon, u, v`` and ``_d2``; keys with no candidate give no row.  ``levels``,
    the cell sizes of a former search, has no effect.
    """
    keys = list(keys)
    if not by_tier and radius is None:
        # Ranking the tier before distance would search every tier in full;
        # give the tier per query instead.
        raise ValueError("searching all tiers at once needs a radius")
    tier = F.col("resolution")
    if not by_tier:
        every = F.array(*map(F.lit, TIERS))
        tier = F.explode(F.when(F.col(forced).isNull(), every).otherwise(F.array(forced)) if forced else every)
    q = cut_lineage(queries.where(F.col(lo) <= F.col(hi)).select(
        *keys, tier.alias("_tier"), F.col("_qlat").cast("double").alias("_qlat"), F.col("_qlon").cast("double").alias("_qlon"),
        F.unix_micros(lo).alias("_lo"), F.unix_micros(hi).alias("_hi"),
        F.unix_micros(target or lo).alias("_target")), "nearest-queries")

    def spans(hours: int) -> Column:
        return F.explode(F.sequence(*(F.floor(F.col(c) / (hours * HOUR_US)) for c in ("_lo", "_hi"))))

    # Only the snapshots some query touches take part: one row per tier and hour.
    touched = F.broadcast(q.select("_tier", spans(1).alias("_hour")).distinct())
    o = (obs.select(F.col("resolution").alias("_tier"), F.unix_micros("time").alias("_time"),
                    F.col("lat").cast("double").alias("_lat"), F.col("lon").cast("double").alias("_lon"), "u", "v")
         .withColumn("_hour", F.floor(F.col("_time") / HOUR_US)).join(touched, ["_tier", "_hour"], "left_semi"))
    span = max(1, min(MAX_SPAN_HOURS, MAX_GROUP_ROWS // max(1, _largest_snapshot(o, ["_tier", "_hour"]))))
    q = q.withColumn("_span", spans(span))
    o = o.withColumn("_span", F.floor(F.col("_time") / (span * HOUR_US))).drop("_hour")

    # A group with very many queries is split, each part with all its observations.
    parts = F.broadcast(q.groupBy("_tier", "_span").agg(F.ceil(F.count("*") / MAX_GROUP_QUERIES).alias("_parts")))
    group = ["_tier", "_span", "_part"]
    q = q.join(parts, group[:2]).withColumn("_part", F.pmod(F.xxhash64(*keys), "_parts")).drop("_parts")
    o = o.join(parts, group[:2]).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    most = math.inf if radius is None else radius * radius
    search = partial(answer_group, keys=keys, most=math.nextafter(most, 0) if strict else most, hourly=hourly)
    out = T.StructType([q.schema[c] for c in (*keys, "_tier", "_target")]
                       + [T.StructField("_time", T.LongType())] + [T.StructField(c, T.FloatType()) for c in ("lat", "lon", "u", "v")]
                       + [T.StructField("_d2", T.DoubleType())])
    found = q.groupBy(*group).cogroup(o.groupBy(*group)).applyInArrow(lambda asked, rows: search(asked, rows), out)
    if not hourly:
        order = ([] if by_tier else [tier_rank("_tier").alias("rank")]) + ["_d2"]
        order += [F.abs(F.col("_time") - F.col("_target")).alias("gap")] if target else []
        best = F.min(F.struct(*order, "_time", "lat", "lon", "u", "v", "_tier"))
        found = found.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*")
    return found.select(*keys, *([] if "resolution" in keys else [F.col("_tier").alias("resolution")]),
                        F.timestamp_micros("_time").alias("time"), "lat", "lon", "u", "v", "_d2")
