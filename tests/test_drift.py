"""Drift stepping, checked against hand-worked positions."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tidemark.operators import drift
from tidemark.schema import DRIFT_REQUESTS, OBS, TIERS


def _req(spark, rows):
    return spark.createDataFrame([(i, datetime(2025, 1, 1), lat, lon, t, h, None)
                                  for i, (lat, lon, t, h) in enumerate(rows)], DRIFT_REQUESTS)


def test_one_step_moves_by_the_sampled_current(spark):
    obs = spark.createDataFrame([("2km", datetime(2025, 1, 1, 14), 37.8, -122.5, 0.5, 0.25)], OBS)
    out = drift.drift_forecast(_req(spark, [(37.8, -122.5, "2025-01-01T14:00:00Z", 1)]), obs)
    rows = sorted(out.collect(), key=lambda r: r["hour"])
    assert len(rows) == 2
    assert (rows[0]["lat"], rows[0]["lon"], rows[0]["u_ms"], rows[0]["no_data"]) == (37.8, -122.5, None, False)
    assert (rows[1]["lat"], rows[1]["lon"]) == (37.80811, -122.47948)
    assert rows[1]["resolution"] == "2km" and rows[1]["speed_ms"] == 0.559


def test_tier_chosen_afresh_and_misses_stand_still(spark):
    t = datetime(2025, 1, 1, 14)
    obs = spark.createDataFrame([
        ("500m", t, 37.8, -122.5, 0.1, 0.0),
        ("2km", t, 37.8, -122.5, 0.2, 0.0),
        ("2km", datetime(2025, 1, 1, 15), 37.8, -122.5, 0.2, 0.0),
    ], OBS)
    req = _req(spark, [(37.8, -122.5, "2025-01-01T14:00:00Z", 3),
                       (10.0, 10.0, "2024-01-01T00:00:00Z", 2)])
    rows = {(r["request_id"], r["hour"]): r for r in drift.drift_forecast(req, obs).collect()}
    assert [rows[(0, h)]["resolution"] for h in (1, 2, 3)] == ["500m", "2km", None]
    assert rows[(0, 3)]["no_data"] and rows[(0, 3)]["u_ms"] == 0.0
    assert rows[(0, 3)]["lat"] == rows[(0, 2)]["lat"]
    assert rows[(1, 2)]["lat"] == 10.0 and rows[(1, 1)]["no_data"]
    report = {r["request_id"]: r for r in drift.drift_report(req, drift.drift_forecast(req, obs)).collect()}
    assert report[1]["warned"] and report[1]["no_data_steps"] == 2 and report[1]["net_drift_nm"] == 0.0
    assert not report[0]["warned"] and report[0]["no_data_steps"] == 1


def test_invalid_horizons_take_no_part(spark):
    obs = spark.createDataFrame([], OBS)
    req = _req(spark, [(37.8, -122.5, "2025-01-01T14:00:00Z", 0), (37.8, -122.5, "2025-01-01T14:00:00Z", 121),
                       (37.8, -122.5, "2025-01-01T14:00:00Z", None)])
    hours = {}
    for r in drift.drift_forecast(req, obs).collect():
        hours[r["request_id"]] = max(hours.get(r["request_id"], 0), r["hour"])
    assert hours == {2: 24}


def _brute_force(seeds, obs):
    """Every step compares its position with all readings of its window."""
    rows = []
    for s in seeds:
        lat, lon, at = s["lat"], s["lon"], s["time_utc"]
        for hour in range(1, s["hours"] + 1):
            near = [(TIERS.index(o["resolution"]), (o["lon"] - lon) ** 2 + (o["lat"] - lat) ** 2, abs(o["time"] - at), o["time"],
                     o["lat"], o["lon"], o["u"], o["v"]) for o in obs if abs(o["time"] - at) <= timedelta(minutes=35)]
            *_, u, v = min(near, default=(0.0, 0.0))
            u, v = (float(np.format_float_positional(np.float32(x))) for x in (u, v))
            lat, lon = lat + v * 3600 / 111000, lon + u * 3600 / (111000 * math.cos(math.radians(lat)))
            at += timedelta(hours=1)
            rows.append((s["request_id"], hour, lat, lon, TIERS[min(near)[0]] if near else None))
    return rows


@pytest.mark.parametrize("group_rows", [1, 4_000_000])
def test_steps_equal_brute_force_on_a_dense_grid(spark, monkeypatch, group_rows):
    """A made-up grid with holes, half hours and silent tiers, in spans of one hour and of all hours."""
    monkeypatch.setattr(drift, "MAX_GROUP_ROWS", group_rows)
    monkeypatch.setattr(drift, "SEEDS_PER_GROUP", 3)
    rnd, t0 = random.Random(4), datetime(2025, 1, 1, 20)
    obs = spark.createDataFrame([
        (tier, t0 + timedelta(hours=h), 37 + i / 20, -123 + j / 20, round(rnd.uniform(-1, 1), 3), round(rnd.uniform(-1, 1), 3))
        for tier, hours in (("1km", (0, 1, 3, 3.5, 7)), ("6km", range(6))) for h in hours for i in range(12) for j in range(12)
        if rnd.random() < 0.8], OBS)
    req = _req(spark, [(rnd.uniform(36, 39), rnd.uniform(-124, -121), f"2025-01-01T{20 + i % 4}:{i % 2 * 3}0:00Z", 1 + i % 9)
                       for i in range(20)])
    seeds = drift.with_drift_check(req).where("error is null")
    got = drift.drift_steps(seeds, obs).where("hour > 0").select("request_id", "hour", "lat", "lon", "resolution").collect()
    want = _brute_force(seeds.collect(), obs.collect())
    assert [(r[0], r[1], r[4]) for r in sorted(got)] == [(r[0], r[1], r[4]) for r in sorted(want)]
    assert np.allclose([r[2:4] for r in sorted(got)], [r[2:4] for r in sorted(want)], rtol=0, atol=1e-9)


def test_infinite_current_spoils_only_its_own_forecast(spark):
    t = datetime(2025, 1, 1, 14)
    inf = float("inf")
    obs = spark.createDataFrame([("2km", t, 37.8, -122.5, 0.5, inf), ("2km", datetime(2025, 1, 2, 14), 37.8, -122.5, inf, 0.1),
                                 ("2km", datetime(2025, 1, 3, 14), 37.8, -122.5, 0.5, 0.25)], OBS)
    req = _req(spark, [(37.8, -122.5, f"2025-01-0{d}T14:00:00Z", 4) for d in (1, 2, 3)])
    rows = drift.drift_forecast(req, obs).collect()
    assert sorted((r["request_id"], r["hour"]) for r in rows) == [(i, h) for i in range(3) for h in range(5)]
    assert {r["lat"] for r in rows if r["request_id"] == 2 and r["hour"]} == {37.80811}
    record = {r["request_id"]: r for r in drift.drift_records(req, drift.drift_forecast(req, obs)).collect()}
    assert [s["hour"] for s in record[0]["trajectory"]] == [0, 1, 2, 3, 4] and record[2]["warnings"] == []


def test_only_readings_that_a_step_can_sample_take_part(spark):
    """A coarse reading beside a finer one of the same instant is never sampled."""
    t = [datetime(2025, 1, 1, h) for h in (0, 1)]
    obs = spark.createDataFrame([("500m", t[0], 37.0, -122.0, 0.1, 0.1), ("2km", t[0], 38.0, -123.0, 0.2, 0.2),
                                 ("2km", t[1], 38.0, -123.0, 0.3, 0.3), ("6km", t[1], 39.0, -124.0, 0.4, 0.4)], OBS)
    assert {(r["time"], r["resolution"]) for r in drift.finest_readings(obs).collect()} == {(t[0], "500m"), (t[1], "2km")}
