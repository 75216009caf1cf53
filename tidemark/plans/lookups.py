"""Lookup jobs over the request tables and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import area, lookup, series
from tidemark.session import use_utc
from tidemark.sources.tables import read_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, n) for n in names]


def point_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every point request answered from the finest tier with data within an
    hour, or labelled with why it has no answer."""
    req, obs = _tables(spark, folder, "point_requests", "current_obs")
    return lookup.point_lookup(req, obs)


def nearest_in_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid point request answered from the 2km tier only."""
    req, obs = _tables(spark, folder, "point_requests", "current_obs")
    return lookup.nearest_in_tier(req, obs, "2km")


def nearest_per_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid point request answered by each tier holding data nearby in time."""
    req, obs = _tables(spark, folder, "point_requests", "current_obs")
    return lookup.nearest_per_tier(req, obs)


def best_reading_within_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Point lookup limited to readings within 0.1 degrees."""
    req, obs = _tables(spark, folder, "point_requests", "current_obs")
    return lookup.best_reading_within_distance(req, obs, 0.1)


def sample_currents(spark: SparkSession, folder: str) -> DataFrame:
    """The current sampled at every drift incident."""
    req, obs = _tables(spark, folder, "drift_requests", "current_obs")
    return lookup.sample_currents(req, obs)


def nearest_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Map clicks answered within 0.05 degrees in the shown snapshot."""
    req, obs = _tables(spark, folder, "point_requests", "current_obs")
    return lookup.nearest_within_radius(req, obs, 0.05)


def series_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly series for every valid series request, from one tier per series."""
    req, obs = _tables(spark, folder, "series_requests", "current_obs")
    return series.series_lookup(req, obs)


def hourly_series_in_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly series from the 1km tier for every request with valid times."""
    req, obs = _tables(spark, folder, "series_requests", "current_obs")
    return series.hourly_series_in_tier(req, obs, "1km")


def series_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of each answered series range that got no reading."""
    req, obs = _tables(spark, folder, "series_requests", "current_obs")
    return series.series_missing_hours(req, series.series_lookup(req, obs))


def area_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Readings inside every valid box near its time, capped at 10,000."""
    req, obs = _tables(spark, folder, "area_requests", "current_obs")
    return area.area_lookup(req, obs)


def padded_area_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Box readings with every box widened by half a degree, as the map asks."""
    req, obs = _tables(spark, folder, "area_requests", "current_obs")
    return area.area_lookup(req, obs, pad_deg=0.5)


def area_capped_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Box requests cut at the 10,000-reading cap."""
    req, obs = _tables(spark, folder, "area_requests", "current_obs")
    return area.area_capped_requests(req, obs)


def recent_map_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Padded viewport readings at each of the 24 most recent archive hours."""
    req, obs = _tables(spark, folder, "area_requests", "current_obs")
    return area.recent_map_frames(req, obs)
