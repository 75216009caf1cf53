"""Coverage, freshness and data-quality report jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import status
from tidemark.plans.lookups import _tables

# The instant used as "now" by the freshness reports when run on a table
# folder: the end of the archive's span.
REPORT_AS_OF = datetime(2025, 12, 28, 0, 0, tzinfo=timezone.utc)


def archive_status(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest, latest and stored rows per catalog tier."""
    obs, cat = _tables(spark, folder, "current_obs", "grid_catalog")
    return status.archive_status(obs, cat)


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """The resume point of every dataset."""
    log, cat = _tables(spark, folder, "ingest_log", "grid_catalog")
    return status.high_water_marks(log, cat)


def staleness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stalled datasets as of the end of the archive's span."""
    log, cat = _tables(spark, folder, "ingest_log", "grid_catalog")
    return status.staleness_check(log, cat, REPORT_AS_OF)


def recent_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 hourly map slots ending at the newest observation."""
    (obs,) = _tables(spark, folder, "current_obs")
    return status.recent_hours(obs, 24)


def tier_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Finest tier and tier count for every hour of the archive."""
    (obs,) = _tables(spark, folder, "current_obs")
    return status.tier_availability(obs)


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    (obs,) = _tables(spark, folder, "current_obs")
    return status.partition_row_counts(obs)


def hourly_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    (obs,) = _tables(spark, folder, "current_obs")
    return status.hourly_row_counts(obs)


def cell_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    (obs,) = _tables(spark, folder, "current_obs")
    return status.cell_coverage_daily(obs)


def archive_gaps(spark: SparkSession, folder: str) -> DataFrame:
    (obs,) = _tables(spark, folder, "current_obs")
    return status.archive_gaps(obs)


def duplicate_observations(spark: SparkSession, folder: str) -> DataFrame:
    (obs,) = _tables(spark, folder, "current_obs")
    return status.duplicate_observations(obs)


def cell_mean_current(spark: SparkSession, folder: str) -> DataFrame:
    (obs,) = _tables(spark, folder, "current_obs")
    return status.cell_mean_current(obs)


def approx_cells_per_day(spark: SparkSession, folder: str) -> DataFrame:
    (obs,) = _tables(spark, folder, "current_obs")
    return status.approx_cells_per_day(obs)


def speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    (obs,) = _tables(spark, folder, "current_obs")
    return status.speed_quantiles(obs)


def log_holes(spark: SparkSession, folder: str) -> DataFrame:
    log, cat = _tables(spark, folder, "ingest_log", "grid_catalog")
    return status.log_holes(log, cat)


def log_archive_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    log, cat, obs = _tables(spark, folder, "ingest_log", "grid_catalog", "current_obs")
    return status.log_archive_reconcile(log, cat, obs)


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Load delay per dataset and day of data."""
    (log,) = _tables(spark, folder, "ingest_log")
    return status.ingest_lag(log)


def coverage_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows outside their tier's coverage box, per tier and day."""
    obs, cat = _tables(spark, folder, "current_obs", "grid_catalog")
    return status.coverage_violations(obs, cat)
