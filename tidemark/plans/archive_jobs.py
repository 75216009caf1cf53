"""Jobs that write the archive: import, append, compaction, dedupe, ingest.

Run on a table folder, each job first imports ``current_obs`` into a fresh
partitioned archive (and ``ingest_log`` into a fresh log) under the shared
checkpoint folder, so the given tables are never modified.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest, revisions, status
from tidemark.plans.loading import LOAD_AS_OF
from tidemark.plans.lookups import _tables
from tidemark.session import cut_lineage, fresh_dir
from tidemark.sources import archive
from tidemark.sources.load_log import read_log, replace_log

# The range read by the scan job when run on a table folder.
SCAN_START = datetime(2025, 11, 1, 0, 0, tzinfo=timezone.utc)
SCAN_END = datetime(2025, 11, 7, 23, 59, 59, tzinfo=timezone.utc)


def import_archive(spark: SparkSession, folder: str) -> str:
    """Copy ``current_obs`` into a fresh archive folder; returns its path."""
    (obs,) = _tables(spark, folder, "current_obs")
    path = fresh_dir(spark, "archive")
    archive.write_archive(obs, path, mode="overwrite")
    return path


def import_log(spark: SparkSession, folder: str) -> str:
    (log,) = _tables(spark, folder, "ingest_log")
    path = fresh_dir(spark, "ingest-log")
    replace_log(log, path)
    return path


def append_archive(spark: SparkSession, folder: str, dry_run: bool = False) -> DataFrame:
    """Append the loader's new rows to an imported archive; rows per tier."""
    path = import_archive(spark, folder)
    lines, cat, log = _tables(spark, folder, "grid_lines", "grid_catalog", "ingest_log")
    valid = ingest.valid_observations(ingest.parse_grid_lines(lines, cat))
    batch = ingest.new_observations(valid, archive.scan_archive_covering(spark, path, valid), log, cat)
    return archive.append_batch(batch, path, dry_run=dry_run)


def scan_archive_range(spark: SparkSession, folder: str, resolution: str | None = None) -> DataFrame:
    """Archived rows of the first week of November 2025, read by partition."""
    path = import_archive(spark, folder)
    return archive.scan_archive(spark, path, SCAN_START, SCAN_END, resolution)


def compress_old_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each tier's compression policy as of the end of the span."""
    path = import_archive(spark, folder)
    (cat,) = _tables(spark, folder, "grid_catalog")
    return archive.compress_old_partitions(spark, path, cat, LOAD_AS_OF)


def dedupe_archive(spark: SparkSession, folder: str) -> DataFrame:
    """An imported archive rewritten with one row per tier, cell and hour."""
    path = import_archive(spark, folder)
    return archive.dedupe_archive(spark, path)


def quarantine_lines(skipped: DataFrame, path: str) -> None:
    """Add skipped lines to the table at ``path``, each file's line once."""
    spark = skipped.sparkSession
    spark.createDataFrame([], skipped.schema).write.mode("ignore").parquet(path)
    known = spark.read.schema(skipped.schema).parquet(path).select("file_name", "line_no")
    new = cut_lineage(skipped.join(known, ["file_name", "line_no"], "left_anti"), "skipped-lines")
    new.write.mode("append").parquet(path)


def run_hourly_ingest(spark: SparkSession, lines: DataFrame, catalog: DataFrame, archive_path: str,
                      log_path: str, as_of: datetime, dataset: str | None = None,
                      backfill_days: int | None = None, dry_run: bool = False,
                      check_staleness: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """The hourly loader as one batch job over landed lines.

    Parses and cleans the lines, keeps rows after each dataset's mark (for a
    dataset never loaded all rows, or those within ``backfill_days`` of ``as_of``),
    appends the new rows to the archive, then upserts one log row per landed
    file with valid rows, and finally checks staleness (only when all
    datasets were loaded).  The archive is written before the log, and the
    log statistics come from all cleaned rows of a file, stored or not, so a
    replay after a crash appends nothing twice and still moves the mark.
    Skipped lines are kept once each beside the log (``.quarantine``).  Returns the per-dataset report and the alert rows, which are also
    added to a table beside the log (``.alerts``) with the time of the check;
    a repeated run adds its alerts again.
    """
    cat = catalog if dataset is None else catalog.where(F.col("dataset") == dataset)
    lines = lines.join(F.broadcast(cat.select("dataset")), "dataset", "left_semi")
    log = read_log(spark, log_path)
    valid = ingest.valid_observations(ingest.parse_grid_lines(lines, cat))
    marks = status.high_water_marks(log, cat).join(F.broadcast(cat.select("dataset", "resolution")), "dataset")
    wanted = (F.lit(True) if backfill_days is None
              else F.col("time") >= F.lit(as_of - timedelta(days=backfill_days)).cast("timestamp"))
    fresh = (valid.join(F.broadcast(marks.select("resolution", F.col("last_time").alias("_mark"))),
                        "resolution", "left")
             .where(F.when(F.col("_mark").isNull(), wanted)
                    .otherwise(F.col("time") > F.col("_mark"))).drop("_mark"))
    fresh = cut_lineage(fresh, "ingest-fresh")
    batch = ingest.merge_candidates(fresh, archive.scan_archive_covering(spark, archive_path, fresh))
    appended = archive.append_batch(batch, archive_path, dry_run=dry_run)
    stats = ingest.ingest_batch_stats(valid, lines)
    if not dry_run:
        quarantine_lines(ingest.malformed_lines(lines), f"{log_path.rstrip('/')}.quarantine")
        replace_log(ingest.upsert_ingest_log(log, stats, lines, as_of), log_path)
    new_log = read_log(spark, log_path)
    marks_after = status.high_water_marks(new_log if not dry_run else log.unionByName(
        stats.select("dataset", "last_time", F.col("rows_added").cast("int"),
                     F.lit(as_of).cast("timestamp").alias("ingested_at"))), cat)
    report = (F.broadcast(cat.select("dataset", "resolution"))
              .join(appended, "resolution", "left")
              .join(marks_after.withColumnRenamed("last_time", "new_mark"), "dataset", "left")
              .select("dataset", "resolution",
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows_appended"), "new_mark"))
    alerts = None
    if check_staleness and not dry_run and dataset is None:
        alerts = cut_lineage(status.staleness_check(new_log, catalog, as_of), "staleness")
        (alerts.withColumn("checked_at", F.lit(as_of).cast("timestamp"))
         .write.mode("append").parquet(f"{log_path.rstrip('/')}.alerts"))
    return cut_lineage(report, "ingest-report"), alerts


def _load_all(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame | None]:
    lines, cat = _tables(spark, folder, "grid_lines", "grid_catalog")
    return run_hourly_ingest(spark, lines, cat, import_archive(spark, folder), import_log(spark, folder), LOAD_AS_OF)


def hourly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly loader over every landed file, into an imported archive."""
    return _load_all(spark, folder)[0]


def post_load_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets still stalled after every landed file was loaded."""
    return _load_all(spark, folder)[1]


def upsert_ingest_log(spark: SparkSession, folder: str) -> DataFrame:
    """The load log after every landed file's statistics were merged into it
    and it was replaced by the result."""
    lines, cat = _tables(spark, folder, "grid_lines", "grid_catalog")
    path = import_log(spark, folder)
    valid = ingest.valid_observations(ingest.parse_grid_lines(lines, cat))
    stats = ingest.ingest_batch_stats(valid, lines)
    replace_log(ingest.upsert_ingest_log(read_log(spark, path), stats, lines, LOAD_AS_OF), path)
    return read_log(spark, path).withColumn("rows_added", F.col("rows_added").cast("long"))


def apply_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """An imported archive corrected by every landed file; each row says what
    became of it."""
    lines, cat = _tables(spark, folder, "grid_lines", "grid_catalog")
    valid = ingest.valid_observations(ingest.parse_grid_lines(lines, cat))
    path = import_archive(spark, folder)
    corrected = cut_lineage(revisions.apply_revisions(archive.scan_archive(spark, path), valid, lines), "corrected")
    archive.replace_days(corrected, path, archive.read_archive(spark, path))
    return corrected
