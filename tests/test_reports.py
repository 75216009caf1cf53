"""Reports and archive jobs without reference SQL, on hand-worked rows."""

from datetime import date, datetime, timedelta

import pytest

from tidemark.operators import drift, ingest, status
from tidemark.schema import CATALOG, DRIFT_REQUESTS, GRID_LINES, OBS

T0 = datetime(2025, 12, 20, 3)


def test_clip_includes_the_edges(spark):
    cat = spark.createDataFrame([("coast_2km", "2km", 2, 6, 30.0, 40.0, -130.0, -120.0, 90)], CATALOG)
    rows = [(1, T0, 30.0, -130.0), (2, T0, 29.9, -125.0), (3, T0, 35.0, -119.9), (4, T0 + timedelta(hours=2), 40.0, -120.0),
            (5, T0 + timedelta(hours=3), 35.0, -125.0), (6, T0 - timedelta(seconds=1), 35.0, -125.0)]
    valid = spark.createDataFrame([(i, "2km", *r) for i, *r in rows],
                                  "line_no int, resolution string, time timestamp, lat double, lon double")
    got = ingest.clip_to_coverage(valid, cat, T0, T0 + timedelta(hours=2))
    assert sorted(r["line_no"] for r in got.collect()) == [1, 4]


def test_file_summary_counts_each_outcome(spark):
    texts = ["time,lat,lon,u,v", "UTC,,,,", "2025-12-20T03:00:00Z,38,-123,NaN,NaN", "2025-12-20T05:00:00Z,38,-123,0.1,0.2", "2025-"]
    lines = spark.createDataFrame([("coast_2km/f", i + 1, t, "coast_2km", datetime(2025, 12, 20, 6)) for i, t in enumerate(texts)],
                                  GRID_LINES)
    cat = spark.createDataFrame([("coast_2km", "2km", 2, 6, 30.0, 40.0, -130.0, -120.0, 90)], CATALOG)
    (r,) = ingest.landed_file_summary(lines, cat).collect()
    assert (r["lines"], r["parsed"], r["valid"], r["bad_lines"]) == (5, 2, 1, 1)
    assert (r["first_time"], r["last_time"], r["delay_minutes"]) == (T0, T0 + timedelta(hours=2), 60.0)


def test_cell_mean_and_daily_sketches(spark):
    obs = spark.createDataFrame([("2km", T0, 38.0, -123.0, 3.0, 4.0), ("2km", T0, 38.0, -123.0, 3.0, 4.0),
                                 ("2km", T0 + timedelta(hours=1), 38.0, -123.0, -3.0, 4.0),
                                 ("2km", T0, 38.5, -123.0, float("inf"), 0.0)], OBS)
    (r,) = status.cell_mean_current(obs).collect()
    assert (r["n"], r["mean_u"], r["mean_v"], r["mean_speed"], r["steadiness"]) == (2, 0.0, 4.0, 5.0, 0.8)
    assert [tuple(r) for r in status.approx_cells_per_day(obs).collect()] == [("2km", date(2025, 12, 20), 2.0)]
    speeds = spark.createDataFrame([("2km", T0, 38.0, -123.0, float(i), 0.0) for i in range(1, 101)], OBS)
    (q,) = status.speed_quantiles(speeds).collect()
    assert (q["p50"], q["p90"], q["p99"]) == (50.0, 90.0, 99.0)


def test_daily_coverage_counts_hours_in_one_aggregation(spark):
    times = [T0, T0, T0 + timedelta(minutes=30), T0 + timedelta(hours=1), T0 + timedelta(hours=20, minutes=59), T0 + timedelta(hours=21)]
    got = status.cell_coverage_daily(spark.createDataFrame([("2km", t, 38.0, -123.0, 0.0, 0.0) for t in times], OBS))
    assert sorted(tuple(r) for r in got.collect()) == [("2km", 38.0, -123.0, date(2025, 12, 20), 3), ("2km", 38.0, -123.0, date(2025, 12, 21), 1)]
    # A partial and a final step; counting distinct hours takes two more, with a row for each hour.
    assert got._jdf.queryExecution().sparkPlan().toString().count("HashAggregate(") == 2


@pytest.mark.parametrize("u", [0.5, None])
def test_drift_record_nests_steps_and_warns(spark, u):
    req = spark.createDataFrame([(7, T0, 37.8, -122.5, "2025-12-20T03:00:00Z", 2, None)], DRIFT_REQUESTS)
    obs = spark.createDataFrame([("2km", T0, 37.8, -122.5, u, 0.0)] if u else [], OBS)
    (r,) = drift.drift_records(req, drift.drift_forecast(req, obs)).collect()
    assert (r["request_id"], r["hours"], r["incident"]["lat"], r["incident"]["time"]) == (7, 2, 37.8, T0)
    assert [s["hour"] for s in r["trajectory"]] == [0, 1, 2]
    assert r["warnings"] == ([] if u else [drift.NO_DATA_WARNING])
