"""Jobs that derive fields and series from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import fields
from tidemark.plans.lookups import _tables


def composite_currents(spark: SparkSession, folder: str) -> DataFrame:
    """One hourly field for the whole coast, finest tier first."""
    return fields.composite_currents(*_tables(spark, folder, "current_obs"))


def gap_filled_currents(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell's hourly series with gaps of up to three hours filled."""
    return fields.gap_filled_currents(*_tables(spark, folder, "current_obs"))


def suspect_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that are not finite or jump away from the hours around them."""
    return fields.suspect_readings(*_tables(spark, folder, "current_obs"))


def tidal_constituents(spark: SparkSession, folder: str) -> DataFrame:
    """Mean flow and the four main tides of every cell."""
    return fields.tidal_constituents(*_tables(spark, folder, "current_obs"))
