"""Drift forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import drift
from tidemark.plans.lookups import _tables
from tidemark.session import cut_lineage, fresh_dir


def drift_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly trajectories for every valid drift request."""
    req, obs = _tables(spark, folder, "drift_requests", "current_obs")
    return drift.drift_forecast(req, obs)


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per drift forecast; each forecast is also written as
    one nested JSON record (incident, hours, trajectory, warnings)."""
    req, obs = _tables(spark, folder, "drift_requests", "current_obs")
    trajectory = cut_lineage(drift.drift_forecast(req, obs), "drift-trajectory")
    drift.drift_records(req, trajectory).write.json(fresh_dir(spark, "drift-records"))
    return drift.drift_report(req, trajectory)


def drift_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every drift forecast as one nested record."""
    req, obs = _tables(spark, folder, "drift_requests", "current_obs")
    return drift.drift_records(req, drift.drift_forecast(req, obs))


def drift_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How many forecasts enter each stretch of sea, how soon, and end there."""
    req, obs = _tables(spark, folder, "drift_requests", "current_obs")
    return drift.drift_exposure(cut_lineage(drift.drift_forecast(req, obs), "drift-trajectory"))
