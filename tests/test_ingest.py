"""Landed-line parsing, merge selection and the load-log jobs."""

import random
from datetime import datetime, timedelta


from tidemark.operators import ingest, status
from tidemark.schema import CATALOG, GRID_LINES, INGEST_LOG, OBS

CAT = [("coast_2km", "2km", 2, 6, 30.2, 49.95, -130.4, -115.75, 90),
       ("coast_500m", "500m", 0, 1, 37.25, 38.25, -122.85, -121.95, 30)]


def _lines(spark, texts, file_name="coast_2km/f.csv", landed=datetime(2025, 12, 1)):
    rows = [(file_name, i + 1, t, file_name.split("/")[0], landed) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, GRID_LINES)


def test_parse_and_clean(spark):
    cat = spark.createDataFrame(CAT, CATALOG)
    lines = _lines(spark, [
        "time,latitude,longitude,water_u,water_v", "UTC,degrees_north,degrees_east,m s-1,m s-1",
        "2025-12-20T03:00:00Z,38.1,-123.2,,0.1",          # empty u: fails
        "2025-12-20T03:00:00Z,38.1,-123.2,NaN,0.1",       # parses, not valid
        "2025-12-20T03:00:00Z,38.1,-123.2,inf,0.1",       # valid
        "2025-12-20T03:00:00Z,38.1,-123.2,0.2,0.1\r",     # carriage return: valid
        "2025-12-20T03:00:00Z,38.1,-123.2,0.2,0.1,9",     # extra field ignored
        "2025-12-20 03:00:00Z,38.1,-123.2,0.2,0.1",       # space for T: fails
        "2025-12-20T03:00:00Z,38.1,-123.2,0.2",           # four fields: fails
        "2025-12-2",                                       # cut short
    ])
    parsed = ingest.parse_grid_lines(lines, cat)
    assert sorted(r["line_no"] for r in parsed.collect()) == [4, 5, 6, 7]
    valid = ingest.valid_observations(parsed).collect()
    assert sorted(r["line_no"] for r in valid) == [5, 6, 7]
    bad = {r["line_no"]: r["reason"] for r in ingest.malformed_lines(lines).collect()}
    assert bad == {3: "bad_number", 8: "bad_time", 9: "too_few_fields", 10: "too_few_fields"}


def test_merge_keeps_stored_rows_and_least_values(spark):
    t = datetime(2025, 12, 20, 3)
    valid = spark.createDataFrame([("f", 1, "2km", t, 38.1, -123.2, 0.3, 0.1),
                                   ("f", 2, "2km", t, 38.1, -123.2, 0.2, 0.5),
                                   ("g", 1, "2km", t, 38.2, -123.2, 0.9, 0.9)],
                                  "file_name string, line_no int, resolution string, time timestamp, "
                                  "lat double, lon double, u double, v double")
    stored = spark.createDataFrame([("2km", t, 38.2, -123.2, 0.1, 0.1)], OBS)
    got = ingest.late_merge_observations(valid, stored).collect()
    assert len(got) == 1 and abs(got[0]["u"] - 0.2) < 1e-6
    # Replaying the batch against the archive it produced adds nothing.
    again = ingest.late_merge_observations(valid, stored.unionByName(spark.createDataFrame(got, OBS)))
    assert again.count() == 0


def test_pending_windows(spark):
    cat = spark.createDataFrame(CAT[:1], CATALOG)

    def windows(mark, now):
        log = spark.createDataFrame([("coast_2km", mark, 1, mark)] if mark else [], INGEST_LOG)
        return [(r["window_start"], r["window_end"]) for r in
                ingest.pending_windows(log, cat, now, 90).orderBy("window_start").collect()]

    d = datetime(2025, 1, 10)
    assert windows(d, d + timedelta(hours=8)) == [(d + timedelta(hours=1), d + timedelta(hours=6)),
                                                  (d + timedelta(hours=7), d + timedelta(hours=8))]
    assert windows(d, d + timedelta(hours=7)) == [(d + timedelta(hours=1), d + timedelta(hours=6))]
    assert windows(d + timedelta(hours=6), d + timedelta(hours=7)) == []
    assert len(windows(None, d)) == 360


def test_staleness_bounds_are_strict(spark):
    as_of = datetime(2025, 12, 28)
    cat = spark.createDataFrame([(f"d{i}", f"r{i}", i, 6, 0.0, 1.0, 0.0, 1.0, 90) for i in range(4)], CATALOG)
    marks = [as_of - timedelta(hours=2), as_of - timedelta(hours=2, seconds=1), as_of - timedelta(hours=168)]
    log = spark.createDataFrame([(f"d{i}", m, 1, m) for i, m in enumerate(marks)], INGEST_LOG)
    got = status.staleness_check(log, cat, as_of).collect()
    assert [r["dataset"] for r in got] == ["d1"]
    assert got[0]["message"] == "• `d1` — last data 2025-12-27 21:59 UTC (2.0h ago)"


def test_upsert_replaces_counts_and_keeps_stamp(spark):
    t = datetime(2025, 12, 1)
    log = spark.createDataFrame([("coast_2km", t, 10, datetime(2025, 12, 1, 1))], INGEST_LOG)
    stats = spark.createDataFrame([("a", "coast_2km", t, 7), ("b", "coast_2km", t + timedelta(hours=6), 3)],
                                  "file_name string, dataset string, last_time timestamp, rows_added long")
    lines = spark.createDataFrame([("a", 1, "x", "coast_2km", datetime(2025, 12, 2)),
                                   ("b", 1, "x", "coast_2km", datetime(2025, 12, 3))], GRID_LINES)
    got = {r["last_time"]: r for r in ingest.upsert_ingest_log(log, stats, lines, datetime(2025, 12, 28)).collect()}
    assert got[t]["rows_added"] == 7 and got[t]["ingested_at"] == datetime(2025, 12, 1, 1)
    assert got[t + timedelta(hours=6)]["ingested_at"] == datetime(2025, 12, 28)


def test_overtaken_counts_match_pairs(spark):
    rnd = random.Random(11)
    rows = [(f"f{i}", rnd.choice(["a", "b"]), datetime(2025, 1, 1) + timedelta(hours=rnd.randint(0, 30)),
             datetime(2025, 1, 1) + timedelta(hours=rnd.randint(0, 30))) for i in range(120)]
    files = spark.createDataFrame(rows, "file_name string, dataset string, first_time timestamp, landed_at timestamp")
    got = {r["file_name"]: r["overtaken_by"] for r in
           ingest.overtaken_counts(files, "dataset", "first_time", "landed_at").collect()}
    want = {a[0]: sum(1 for b in rows if b[1] == a[1] and b[2] > a[2] and b[3] < a[3]) for a in rows}
    assert got == want


def test_coverage_violations(spark):
    cat = spark.createDataFrame(CAT, CATALOG)
    t = datetime(2025, 12, 1, 5)
    obs = spark.createDataFrame([("500m", t, 37.5, -122.5, 0.1, 0.1),      # inside
                                 ("500m", t, 38.5, -122.5, 0.1, 0.1),      # north of the box
                                 ("500m", t, 37.25, -122.85, 0.1, 0.1),    # on the corner: inside
                                 ("2km", t, 29.0, -120.0, 0.1, 0.1)], OBS)
    got = {r["resolution"]: r["rows"] for r in status.coverage_violations(obs, cat).collect()}
    assert got == {"500m": 1, "2km": 1}
