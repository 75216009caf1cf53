"""Dead-reckoning drift forecasts for whole tables of incidents.

Each hour a drifting object takes the current sampled at its position
(nearest reading of the finest tier with data within 35 minutes, anywhere,
chosen afresh each step; zero velocity when there is none) and moves
``v * 3600 / 111000`` degrees north and ``u * 3600 / (111000 cos(lat))``
degrees east, using the latitude before the step.

Steps are sequential within a forecast but independent across forecasts.  All
forecasts advance together through spans of a few hours.  Those in the same
span meet in groups, each with the readings of these hours alone, sorted so
that a step looks only at what lies around its position.  The denser the grid,
the shorter the span, so a group's readings fit in memory at any density.
"""

from __future__ import annotations

from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.currents import direction, haversine_nm, speed
from tidemark.functions.rounding import with_rounded
from tidemark.functions.spans import within_span
from tidemark.operators import drift_kernel, reading_tree
from tidemark.operators.drift_kernel import WINDOW_US, step_group
from tidemark.operators.fields import box_corner
from tidemark.operators.nearest import tier_name, tier_rank, tier_times
from tidemark.operators.reading_tree import HOUR_US
from tidemark.operators.requests import with_drift_check
from tidemark.session import cut_lineage

# Executors get the kernel by value, so they need not have this package.
cloudpickle.register_pickle_by_value(drift_kernel)
cloudpickle.register_pickle_by_value(reading_tree)

STEP_SCHEMA = ("request_id long, hour int, start_us long, hours int, lat double, lon double, u double, v double, "
               "res_rank int, no_data boolean, more boolean")

# Forecasts per group; a span with more is split into several groups, each with all its readings.
SEEDS_PER_GROUP = 50_000

# Readings a group may hold (about 40 bytes each), and the longest span in hours.
MAX_GROUP_ROWS = 4_000_000
MAX_SPAN_HOURS = 144


def span_hours(obs: DataFrame) -> int:
    """Hours that all forecasts advance at once: as many as a group can hold of
    the busiest hour, and one at least."""
    busiest = obs.groupBy(F.date_trunc("hour", "time")).count().agg(F.max("count")).first()[0] or 1
    return max(1, min(MAX_SPAN_HOURS, MAX_GROUP_ROWS // busiest))


def finest_readings(obs: DataFrame) -> DataFrame:
    """Readings of the finest tier at their own instant.  A window that holds
    any other reading holds these too, so no forecast ever samples the rest."""
    finest = tier_times(obs).groupBy("time").agg(F.min("res_rank").alias("res_rank"))
    finest = finest.select("time", tier_name("res_rank").alias("resolution"))
    return obs.join(F.broadcast(finest), ["time", "resolution"], "left_semi")    # one row per instant


def drift_steps(seeds: DataFrame, obs: DataFrame) -> DataFrame:
    """Unrounded trajectory rows for ``seeds`` (``request_id, lat, lon,
    time_utc, hours``): ``request_id, hour, time, lat, lon, u, v,
    resolution, no_data``."""
    live = cut_lineage(seeds.select(
        "request_id", F.lit(0).alias("hour"), F.unix_micros("time_utc").alias("start_us"), F.col("hours").cast("int").alias("hours"),
        F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"), F.lit(None).cast("double").alias("u"),
        F.lit(None).cast("double").alias("v"), F.lit(None).cast("int").alias("res_rank"), F.lit(False).alias("no_data"),
        F.lit(True).alias("more")), "drift-seeds")
    whole = live.select(F.timestamp_micros(F.col("start_us") - WINDOW_US).alias("lo"),
                        F.timestamp_micros(F.col("start_us") + F.col("hours") * HOUR_US + WINDOW_US).alias("hi"))
    obs = cut_lineage(finest_readings(within_span(obs, whole)), "drift-field")
    span_us = span_hours(obs) * HOUR_US
    passes = [live]
    while not live.isEmpty():
        passes.append(cut_lineage(_advance(live, obs, span_us), "drift-steps"))
        live = passes[-1].where("more")
    return reduce(DataFrame.unionByName, passes).select(
        "request_id", "hour", F.timestamp_micros(F.col("start_us") + F.col("hour") * HOUR_US).alias("time"),
        "lat", "lon", "u", "v", tier_name("res_rank").alias("resolution"), "no_data")


def _advance(live: DataFrame, obs: DataFrame, span_us: int) -> DataFrame:
    """Steps of all live forecasts to the end of the span that each is in."""
    def span_of(us: Column) -> Column:
        return F.floor(us / span_us)

    now = F.col("start_us") + F.col("hour") * HOUR_US
    live = live.withColumn("span", span_of(now)).withColumn("until_us", (F.col("span") + 1) * span_us)
    groups = live.groupBy("span").agg(F.ceil(F.count("*") / SEEDS_PER_GROUP).cast("int").alias("groups"))
    seeds = (live.join(F.broadcast(groups), "span")    # one row per span
             .withColumn("part", F.pmod(F.xxhash64("request_id"), F.col("groups")).cast("int")).drop("groups"))
    hours = live.select(F.timestamp_micros(now - WINDOW_US).alias("lo"), F.timestamp_micros(F.least(
        F.col("until_us"), F.col("start_us") + F.col("hours") * HOUR_US) + WINDOW_US).alias("hi"))
    time = F.unix_micros("time")
    field = (within_span(obs, hours)
             .select(time.alias("time_us"), tier_rank("resolution").alias("res_rank"),
                     F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"),
                     "u", "v",
                     F.explode(F.sequence(span_of(time - WINDOW_US), span_of(time + WINDOW_US))).alias("span"))
             .join(F.broadcast(groups), "span")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups"))
    return seeds.groupBy("span", "part").cogroup(field.groupBy("span", "part")).applyInPandas(step_group, STEP_SCHEMA)


def drift_forecast(requests: DataFrame, obs: DataFrame) -> DataFrame:
    """Trajectories for every valid drift request: ``hours + 1`` rows each,
    positions rounded to 5 decimals and the sampled current as a reading
    (zeros when nothing was sampled; nulls at hour 0)."""
    seeds = with_drift_check(requests).where(F.col("error").isNull())
    steps = drift_steps(seeds, obs).withColumns({"_sp": speed("u", "v"), "_dir": direction("u", "v")})
    out = with_rounded(steps, [("_lat5", "lat", 5), ("_lon5", "lon", 5), ("u_ms", "u", 4),
                               ("v_ms", "v", 4), ("speed_ms", "_sp", 4), ("direction_deg", "_dir", 1)])
    return out.select("request_id", F.col("hour").cast("int").alias("hour"), "time",
                      F.col("_lat5").alias("lat"), F.col("_lon5").alias("lon"), "u_ms", "v_ms",
                      "speed_ms", "direction_deg", "resolution", "no_data")


def drift_report(requests: DataFrame, trajectory: DataFrame) -> DataFrame:
    """One summary per forecast: incident, horizon, end position, net drift
    (great-circle distance from the first to the last rounded position, to 1
    decimal nautical mile; not the path length), whether the first step had
    no data, and how many steps had none."""
    seeds = with_drift_check(requests).where(F.col("error").isNull()).select(
        "request_id", F.col("time_utc").alias("incident_time"), F.col("lat").alias("incident_lat"),
        F.col("lon").alias("incident_lon"), "hours")
    first = F.min_by(F.struct("lat", "lon"), "hour")
    last = F.max_by(F.struct("lat", "lon"), "hour")
    agg = trajectory.groupBy("request_id").agg(
        first.alias("_a"), last.alias("_b"),
        F.max(F.when(F.col("hour") == 1, F.col("no_data"))).alias("warned"),
        F.count(F.when(F.col("no_data"), 1)).cast("int").alias("no_data_steps"))
    agg = agg.withColumn("_nm", haversine_nm("_a.lat", "_a.lon", "_b.lat", "_b.lon"))
    agg = with_rounded(agg, [("net_drift_nm", "_nm", 1)])
    return seeds.join(agg, "request_id").select(
        "request_id", "incident_time", "incident_lat", "incident_lon", "hours",
        F.col("_b.lat").alias("end_lat"), F.col("_b.lon").alias("end_lon"), "net_drift_nm",
        F.coalesce(F.col("warned"), F.lit(False)).alias("warned"), "no_data_steps")


NO_DATA_WARNING = "No tier has a reading within 35 minutes of the incident, so the first hour assumes still water."


def drift_records(requests: DataFrame, trajectory: DataFrame) -> DataFrame:
    """Each forecast as one nested record: incident, hours, the trajectory in
    hour order and the warnings (one when the first step had no data)."""
    seeds = with_drift_check(requests).where(F.col("error").isNull()).select(
        "request_id", F.struct(F.col("lat"), F.col("lon"), F.col("time_utc").alias("time")).alias("incident"),
        "hours")
    steps = F.struct("hour", "time", "lat", "lon", "u_ms", "v_ms", "speed_ms", "direction_deg",
                     "resolution", "no_data")
    agg = trajectory.groupBy("request_id").agg(
        F.array_sort(F.collect_list(steps)).alias("trajectory"),
        F.max(F.when(F.col("hour") == 1, F.col("no_data"))).alias("_warn"))
    warnings = F.when(F.col("_warn"), F.array(F.lit(NO_DATA_WARNING))).otherwise(
        F.array().cast("array<string>"))
    return seeds.join(agg, "request_id").select("request_id", "incident", "hours", "trajectory",
                                                warnings.alias("warnings"))


def drift_exposure(trajectory: DataFrame) -> DataFrame:
    """Per 0.125-degree box: the forecasts with an hourly position in it, the
    first hour at which one is there, and how many end in it.  Forecasts
    without data at their incident are left out."""
    blind = trajectory.where("hour = 1 AND no_data").select("request_id")
    last = trajectory.groupBy("request_id").agg(F.max("hour").alias("last_hour"))
    inside = (trajectory.join(blind, "request_id", "left_anti").join(last, "request_id")
              .where("abs(lat) < double('infinity') AND abs(lon) < double('infinity')")
              .groupBy(box_corner("lat").alias("south"), box_corner("lon").alias("west"), "request_id")
              .agg(F.min("hour").alias("hour"), F.max((F.col("hour") == F.col("last_hour")).cast("int")).alias("ended")))
    return inside.groupBy("south", "west").agg(F.count("*").alias("forecasts"), F.min("hour").alias("first_hour"),
                                               F.sum("ended").alias("ended"))
