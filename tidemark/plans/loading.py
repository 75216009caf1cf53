"""Jobs over landed grid files and the load log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import ingest
from tidemark.plans.lookups import _tables
from tidemark.session import cut_lineage

# "Now" for the loader reports when run on a table folder: the end of the
# archive's span.
LOAD_AS_OF = datetime(2025, 12, 28, 0, 0, tzinfo=timezone.utc)

# Time range kept by the coverage clip when run on a table folder.
CLIP_START = datetime(2025, 12, 1, 0, 0, tzinfo=timezone.utc)
CLIP_END = datetime(2025, 12, 31, 0, 0, tzinfo=timezone.utc)


def _valid(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    lines, cat = _tables(spark, folder, "grid_lines", "grid_catalog")
    return ingest.valid_observations(ingest.parse_grid_lines(lines, cat)), lines, cat


def parse_grid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations from every parsing landed line."""
    lines, cat = _tables(spark, folder, "grid_lines", "grid_catalog")
    return ingest.parse_grid_lines(lines, cat)


def valid_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed landed observations that carry a velocity."""
    return _valid(spark, folder)[0]


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed data lines the loader skips, with the first reason, written to
    a fresh quarantine table."""
    (lines,) = _tables(spark, folder, "grid_lines")
    return cut_lineage(ingest.malformed_lines(lines), "quarantine")


def clip_to_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed rows of December 2025 inside their dataset's coverage."""
    valid, _, cat = _valid(spark, folder)
    return ingest.clip_to_coverage(valid, cat, CLIP_START, CLIP_END)


def new_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows the hourly loader would append."""
    valid, _, cat = _valid(spark, folder)
    obs, log = _tables(spark, folder, "current_obs", "ingest_log")
    return ingest.new_observations(valid, obs, log, cat)


def late_merge_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows appended when late rows are accepted."""
    valid, _, _ = _valid(spark, folder)
    (obs,) = _tables(spark, folder, "current_obs")
    return ingest.late_merge_observations(valid, obs)


def revised_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readings that disagree with the stored ones."""
    valid, _, _ = _valid(spark, folder)
    (obs,) = _tables(spark, folder, "current_obs")
    return ingest.revised_observations(valid, obs)


def ingest_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: latest valid time and valid row count."""
    valid, lines, _ = _valid(spark, folder)
    return ingest.ingest_batch_stats(valid, lines)


def pending_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch windows still to load as of the end of the span (90-day backfill)."""
    log, cat = _tables(spark, folder, "ingest_log", "grid_catalog")
    return ingest.pending_windows(log, cat, LOAD_AS_OF, 90)


def landed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, parse outcome, span and delay of every landed file."""
    lines, cat = _tables(spark, folder, "grid_lines", "grid_catalog")
    return ingest.landed_file_summary(lines, cat)


def out_of_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files overtaken by a later-covering file of their dataset."""
    lines, cat = _tables(spark, folder, "grid_lines", "grid_catalog")
    return ingest.out_of_order_files(lines, cat)
