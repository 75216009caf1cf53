"""Checking incoming requests the way the service does.

Each request is labelled with its first error instead of being dropped, so
the same table can feed both the answers and the error report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timetext import with_instants
from tidemark.schema import (DEFAULT_AREA_TIER, DEFAULT_DRIFT_HOURS, MAX_DRIFT_HOURS,
                             MAX_SERIES_HOURS, MIN_DRIFT_HOURS, TIERS)


def _unknown_tier(res: Column) -> Column:
    return res.isNotNull() & ~res.isin(*TIERS)


def with_point_check(requests: DataFrame) -> DataFrame:
    """Add ``time_utc`` and ``error`` (``bad_time``, ``unknown_resolution`` or null)."""
    out = with_instants(requests, [("time_utc", "time")])
    err = (F.when(F.col("time_utc").isNull(), F.lit("bad_time"))
           .when(_unknown_tier(F.col("resolution")), F.lit("unknown_resolution")))
    return out.withColumn("error", err)


def with_series_check(requests: DataFrame) -> DataFrame:
    """Add ``start_utc``, ``end_utc`` and ``error``.  A range may be at most
    720 h long and may be reversed (it then simply has no hours)."""
    out = with_instants(requests, [("start_utc", "start_time"), ("end_utc", "end_time")])
    s, e = F.col("start_utc"), F.col("end_utc")
    too_long = (F.unix_micros(e) - F.unix_micros(s)) > F.lit(MAX_SERIES_HOURS * 3_600_000_000)
    err = (F.when(s.isNull() | e.isNull(), F.lit("bad_time"))
           .when(too_long, F.lit("range_too_long"))
           .when(_unknown_tier(F.col("resolution")), F.lit("unknown_resolution")))
    return out.withColumn("error", err)


def with_area_check(requests: DataFrame) -> DataFrame:
    """Add ``time_utc`` and ``error`` and apply the default tier (2km).
    Box bounds are not checked: an inverted box is valid and empty."""
    res = F.coalesce(F.col("resolution"), F.lit(DEFAULT_AREA_TIER))
    out = with_instants(requests, [("time_utc", "time")]).withColumn("resolution", res)
    err = (F.when(F.col("time_utc").isNull(), F.lit("bad_time"))
           .when(~F.col("resolution").isin(*TIERS), F.lit("unknown_resolution")))
    return out.withColumn("error", err)


def with_drift_check(requests: DataFrame) -> DataFrame:
    """Add ``time_utc`` and ``error`` and apply the default horizon (24 h).
    The horizon is checked before the time; the resolution is ignored."""
    hours = F.coalesce(F.col("hours"), F.lit(DEFAULT_DRIFT_HOURS)).cast("int")
    out = with_instants(requests, [("time_utc", "time")]).withColumn("hours", hours)
    h = F.col("hours")
    err = (F.when((h < MIN_DRIFT_HOURS) | (h > MAX_DRIFT_HOURS), F.lit("bad_hours"))
           .when(F.col("time_utc").isNull(), F.lit("bad_time")))
    return out.withColumn("error", err)


def validate_point_requests(requests: DataFrame) -> DataFrame:
    """One row per point request: ``request_id, time_utc, resolution, error``."""
    return with_point_check(requests).select("request_id", "time_utc", "resolution", "error")


def validate_series_requests(requests: DataFrame) -> DataFrame:
    """One row per series request: ``request_id, start_utc, end_utc, error``."""
    return with_series_check(requests).select("request_id", "start_utc", "end_utc", "error")


def validate_area_requests(requests: DataFrame) -> DataFrame:
    """One row per box request: ``request_id, time_utc, resolution, error``."""
    return with_area_check(requests).select("request_id", "time_utc", "resolution", "error")


def validate_drift_requests(requests: DataFrame) -> DataFrame:
    """One row per drift request: ``request_id, time_utc, hours, error``."""
    return with_drift_check(requests).select("request_id", "time_utc", "hours", "error")
