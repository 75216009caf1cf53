"""The versioned load log, quarantine and revisions of the archive."""

from datetime import datetime

from tidemark.operators import revisions
from tidemark.plans.archive_jobs import quarantine_lines
from tidemark.schema import GRID_LINES, OBS
from tidemark.session import fresh_dir

T0 = datetime(2025, 12, 20, 3)


def test_quarantine_keeps_each_line_once(spark):
    path = fresh_dir(spark, "quarantine")
    schema = "file_name string, line_no int, line string, reason string"
    for last in (3, 4):
        quarantine_lines(spark.createDataFrame([("f", i, "x", "bad_time") for i in range(last)], schema), path)
    assert sorted(r["line_no"] for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3]


def test_revisions_apply_the_newest_file_and_settle(spark):
    stored = spark.createDataFrame([("2km", T0, 38.1, -123.2, 0.5, 0.5), ("2km", T0, 38.1, -123.2, 0.25, 0.5),
                                    ("2km", T0, 38.2, -123.2, 0.5, 0.5)], OBS)
    lines = spark.createDataFrame([("a", 1, "", "coast_2km", datetime(2025, 12, 22)),
                                   ("b", 1, "", "coast_2km", datetime(2025, 12, 21))], GRID_LINES)
    valid = spark.createDataFrame([("a", 3, "2km", T0, 38.1, -123.2, 1.0, 0.0), ("b", 3, "2km", T0, 38.1, -123.2, 2.0, 0.0),
                                   ("b", 4, "2km", T0, 38.3, -123.2, float("inf"), 0.0)],
                                  "file_name string, line_no int, resolution string, time timestamp, "
                                  "lat double, lon double, u double, v double")
    once = revisions.apply_revisions(stored, valid, lines)
    assert sorted((round(r["lat"], 1), r["u"], r["change"]) for r in once.collect()) == [
        (38.1, 1.0, "revised"), (38.2, 0.5, "kept"), (38.3, float("inf"), "added")]
    twice = revisions.apply_revisions(once.drop("change"), valid, lines)
    assert {r["change"] for r in twice.collect()} == {"kept"} and twice.count() == 3
