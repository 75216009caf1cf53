"""Coverage, freshness and data-quality reports over the archive and its log.

All are aggregations; the ones that walk time in order first reduce the
archive to distinct (tier, hour) pairs, so windows never see raw rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.currents import speed
from tidemark.functions.rounding import with_rounded
from tidemark.operators.nearest import tier_name, tier_rank

def _HOUR() -> Column:
    return F.expr("INTERVAL 1 HOUR")

_US_PER_HOUR = 3_600_000_000


def _hours_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_US_PER_HOUR))


def archive_status(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog tier: earliest and latest time, stored rows (repeats
    included) and whether it has data; an empty tier still appears."""
    agg = obs.groupBy("resolution").agg(F.min("time").alias("earliest"), F.max("time").alias("latest"),
                                        F.count(F.lit(1)).alias("total_rows"))
    return status_from_totals(agg, catalog)


def status_from_totals(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Complete per-tier totals (``resolution, earliest, latest, total_rows``)
    with every catalog tier."""
    out = F.broadcast(catalog.select("resolution")).join(totals, "resolution", "left")
    return out.select("resolution", "earliest", "latest",
                      F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
                      (F.coalesce(F.col("total_rows"), F.lit(0)) > 0).alias("has_data"))


def high_water_marks(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog dataset, its greatest logged ``last_time`` (null if none)."""
    marks = log.groupBy("dataset").agg(F.max("last_time").alias("last_time"))
    return F.broadcast(catalog.select("dataset")).join(marks, "dataset", "left")


def staleness_check(log: DataFrame, catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Datasets whose newest logged data is more than 2 h but less than 7 days
    older than ``as_of`` (both strict), with the alert text."""
    marks = high_water_marks(log, catalog).where(F.col("last_time").isNotNull())
    return stale_rows(marks.withColumn("check_time", F.lit(as_of).cast("timestamp"))).drop("check_time")


def stale_rows(marks: DataFrame) -> DataFrame:
    """Alert rows for ``dataset, last_time, check_time``: age strictly
    between 2 and 168 hours, rounded to 1 decimal, and the message."""
    aged = marks.withColumn("_age", _hours_between(F.col("check_time"), F.col("last_time")))
    aged = aged.where((F.col("_age") > 2) & (F.col("_age") < 168))
    aged = with_rounded(aged, [("age_hours", "_age", 1)]).drop("_age")
    msg = F.format_string("• `%s` — last data %s UTC (%sh ago)", F.col("dataset"),
                          F.date_format("last_time", "yyyy-MM-dd HH:mm"),
                          F.format_string("%.1f", F.col("age_hours")))
    return aged.select("check_time", "dataset", "last_time", "age_hours", msg.alias("message"))


def recent_hours(obs: DataFrame, n: int = 24) -> DataFrame:
    """The ``n`` hourly slots ending at the newest observation of any tier
    (floored to the hour); no rows for an empty archive."""
    latest = obs.agg(F.max(F.date_trunc("hour", "time")).alias("_l"))
    start = F.col("_l") - F.expr(f"INTERVAL {n - 1} HOURS")
    return (latest.where(F.col("_l").isNotNull())
            .select(F.explode(F.sequence(start, F.col("_l"), _HOUR())).alias("hour")))


def tier_availability(obs: DataFrame) -> DataFrame:
    """Per hour from the first to the last of the archive: the finest tier
    holding data and how many tiers do (empty hours included)."""
    present = (obs.select("resolution", F.date_trunc("hour", "time").alias("hour")).distinct()
               .groupBy("hour").agg(F.min(tier_rank("resolution")).alias("_rank"),
                                    F.count(F.lit(1)).alias("tiers_present")))
    span = obs.agg(F.min(F.date_trunc("hour", "time")).alias("_a"),
                   F.max(F.date_trunc("hour", "time")).alias("_b"))
    hours = span.where(F.col("_a").isNotNull()).select(
        F.explode(F.sequence("_a", "_b", _HOUR())).alias("hour"))
    return hours.join(present, "hour", "left").select(
        "hour", tier_name("_rank").alias("finest"),
        F.coalesce(F.col("tiers_present"), F.lit(0)).cast("int").alias("tiers_present"))


def partition_row_counts(obs: DataFrame) -> DataFrame:
    """Rows and time span per archive partition (tier and UTC date)."""
    return obs.groupBy("resolution", F.to_date("time").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("time").alias("first_time"),
        F.max("time").alias("last_time"))


def hourly_row_counts(obs: DataFrame) -> DataFrame:
    """Stored rows and distinct cells per tier and hour."""
    return obs.groupBy("resolution", F.date_trunc("hour", "time").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("lat", "lon").alias("cells"))


def cell_coverage_daily(obs: DataFrame) -> DataFrame:
    """Per cell and UTC day, the number of distinct hours with a reading.
    They are marked as bits of one number, so a day takes one row, not one per hour."""
    hours = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("time"))))
    return obs.groupBy("resolution", "lat", "lon", F.to_date("time").alias("day")).agg(
        F.coalesce(hours, F.lit(0)).cast("long").alias("hours"))


def archive_gaps(obs: DataFrame) -> DataFrame:
    """Runs of consecutive empty hours between each tier's first and last hour."""
    hours = obs.select("resolution", F.date_trunc("hour", "time").alias("hour")).distinct()
    w = Window.partitionBy("resolution").orderBy("hour")
    nxt = hours.withColumn("_next", F.lead("hour").over(w))
    gaps = nxt.where(F.col("_next") > F.col("hour") + _HOUR())
    return gaps.select("resolution", (F.col("hour") + _HOUR()).alias("gap_start"),
                       (F.col("_next") - _HOUR()).alias("gap_end"),
                       (_hours_between(F.col("_next"), F.col("hour")) - 1).cast("long").alias("hours"))


def duplicate_observations(obs: DataFrame) -> DataFrame:
    """Cells stored more than once for one tier and time: copies and the
    number of distinct (u, v) pairs among them."""
    return (obs.groupBy("resolution", "time", "lat", "lon")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("u", "v").alias("variants"))
            .where(F.col("copies") > 1))


def cell_mean_current(obs: DataFrame) -> DataFrame:
    """Per tier and cell over the whole archive: rows, mean u and v, mean
    speed and steadiness (|mean vector| / mean speed).  Exact repeated rows
    count once; rows with an infinite component are left out."""
    rows = (obs.where((F.abs("u") < float("inf")) & (F.abs("v") < float("inf")))
            .repartition("resolution", "lat", "lon")
            .dropDuplicates(["resolution", "time", "lat", "lon", "u", "v"]))
    u, v = F.col("u").cast("double"), F.col("v").cast("double")
    agg = rows.groupBy("resolution", "lat", "lon").agg(
        F.count(F.lit(1)).alias("n"), F.avg(u).alias("mean_u"), F.avg(v).alias("mean_v"),
        F.avg(speed(u, v)).alias("mean_speed"))
    steady = F.when(F.col("mean_speed") == 0, F.lit(None).cast("double")).otherwise(
        F.sqrt(F.col("mean_u") ** 2 + F.col("mean_v") ** 2) / F.col("mean_speed"))
    return agg.withColumn("steadiness", steady)


def approx_cells_per_day(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cells per tier and UTC day (HyperLogLog++)."""
    return obs.groupBy("resolution", F.to_date("time").alias("day")).agg(
        F.approx_count_distinct(F.struct("lat", "lon"), rsd).cast("double").alias("cells_estimate"))


def speed_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per tier and UTC day
    (rank error about 1/accuracy), infinite speeds left out."""
    s = obs.select("resolution", F.to_date("time").alias("day"),
                   speed(F.col("u").cast("double"), F.col("v").cast("double")).alias("_s"))
    s = s.where(F.col("_s") < float("inf"))
    q = F.percentile_approx("_s", [0.5, 0.9, 0.99], accuracy)
    return (s.groupBy("resolution", "day").agg(q.alias("_q"))
            .select("resolution", "day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def log_holes(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Consecutive logged chunks of a dataset further apart than one chunk."""
    w = Window.partitionBy("dataset").orderBy("last_time")
    paired = (log.select("dataset", "last_time").withColumn("next_time", F.lead("last_time").over(w))
              .where(F.col("next_time").isNotNull())
              .join(F.broadcast(catalog.select("dataset", "chunk_hours")), "dataset"))
    gap = _hours_between(F.col("next_time"), F.col("last_time"))
    return (paired.where(gap > F.col("chunk_hours"))
            .select("dataset", F.col("last_time").alias("prev_time"), "next_time",
                    gap.alias("gap_hours")))


def log_archive_reconcile(log: DataFrame, catalog: DataFrame, obs: DataFrame) -> DataFrame:
    """Per dataset and UTC day: rows the log claims, rows the archive holds,
    and their difference (archived minus logged)."""
    logged = log.groupBy("dataset", F.to_date("last_time").alias("day")).agg(
        F.sum("rows_added").cast("long").alias("logged_rows"))
    names = F.broadcast(catalog.select("dataset", "resolution"))
    archived = (obs.groupBy("resolution", F.to_date("time").alias("day"))
                .agg(F.count(F.lit(1)).alias("archived_rows"))
                .join(names, "resolution").drop("resolution"))
    both = logged.join(archived, ["dataset", "day"], "full_outer")
    lr = F.coalesce(F.col("logged_rows"), F.lit(0)).cast("long")
    ar = F.coalesce(F.col("archived_rows"), F.lit(0)).cast("long")
    return (both.select("dataset", "day", lr.alias("logged_rows"), ar.alias("archived_rows"),
                        (ar - lr).alias("difference"))
            .where((F.col("logged_rows") != 0) | (F.col("archived_rows") != 0)))


def ingest_lag(log: DataFrame) -> DataFrame:
    """Per dataset and UTC day of the data: how many chunks were logged and
    how long after their latest data time they were loaded (hours: least,
    mean, greatest).  Long lags expose backfills and slow collection."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("last_time")
    agg = log.groupBy("dataset", F.to_date("last_time").alias("day")).agg(
        F.count(F.lit(1)).alias("chunks"), F.min(lag_us).alias("_min"), F.sum(lag_us).alias("_sum"),
        F.max(lag_us).alias("_max"))
    hour = F.lit(float(_US_PER_HOUR))
    return agg.select("dataset", "day", "chunks", (F.col("_min") / hour).alias("min_lag_hours"),
                      (F.col("_sum") / F.col("chunks") / hour).alias("mean_lag_hours"),
                      (F.col("_max") / hour).alias("max_lag_hours"))


def coverage_violations(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per tier and UTC day, stored rows lying outside their tier's catalog
    coverage box (closed bounds, stored floats as doubles): readings the
    collector should never have requested."""
    boxes = F.broadcast(catalog.select("resolution", "south", "north", "west", "east"))
    lat, lon = F.col("lat").cast("double"), F.col("lon").cast("double")
    inside = lat.between(F.col("south"), F.col("north")) & lon.between(F.col("west"), F.col("east"))
    return (obs.join(boxes, "resolution").where(~inside)
            .groupBy("resolution", F.to_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                 F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon")))
