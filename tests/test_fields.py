"""Derived fields and series, checked against hand-worked rows."""

import math
from datetime import datetime, timedelta

import pytest

from tidemark.operators import drift, fields
from tidemark.schema import OBS

START = datetime(2025, 7, 1)
INF = float("inf")


def _obs(spark, rows):
    """Rows (tier, hours after the start, lat, lon, u, v)."""
    return spark.createDataFrame([(r, START + timedelta(hours=h), *rest) for r, h, *rest in rows], OBS)


def test_composite_takes_the_finest_tier_of_each_box(spark):
    obs = _obs(spark, [
        ("2km", 0, 37.25, -122.5, 1.0, 1.0), ("1km", 0, 37.25, -122.5, 0.5, 0.0),
        ("1km", 0, 37.3, -122.4, 0.25, 0.5), ("1km", 0, 37.3, -122.4, 0.25, 0.5),  # a repeated row
        ("500m", 0, 37.3, -122.4, INF, 0.0),                                        # not finite
        ("2km", 0, 37.375, -122.5, 0.75, 0.0),                                      # on the next box's edge
    ])
    got = sorted(tuple(r) for r in fields.composite_currents(obs).collect())
    assert got == [(37.25, -122.5, START, "1km", 0.375, 0.25, 2), (37.375, -122.5, START, "2km", 0.75, 0.0, 1)]


def test_short_gaps_are_filled_and_long_ones_stay(spark):
    obs = _obs(spark, [("1km", h, 37.0, -122.0, u, 0.0) for h, u in ((0, 0.0), (4, 1.0), (9, 0.5), (9.5, 0.1), (10, INF))])
    got = sorted(((r["hour"] - START).total_seconds() / 3600, r["u"], r["filled"])
                 for r in fields.gap_filled_currents(obs).collect())
    assert got == [(0, 0.0, False), (1, 0.25, True), (2, 0.5, True), (3, 0.75, True), (4, 1.0, False), (9, 0.5, False)]


def test_suspects_are_infinite_or_jump(spark):
    obs = _obs(spark, [("1km", h, 37.0, -122.0, u, 0.0) for h, u in ((0, 0.0), (1, 1.0), (2, 0.5), (3, INF), (5, 9.0))])
    got = sorted(((r["time"] - START).seconds // 3600, r["reason"], r["jump_ms"])
                 for r in fields.suspect_readings(obs).collect())
    assert got == [(1, "spike", 0.75), (3, "not_finite", None)]


def test_tides_are_recovered(spark):
    def u(h):
        return (0.1 + 0.5 * math.cos(2 * math.pi * h / fields.TIDES["M2"] - math.radians(40))
                + 0.2 * math.cos(2 * math.pi * h / fields.TIDES["K1"] - math.radians(300)))

    rows = [("1km", h, 37.0, -122.0, u(h), 0.25) for h in range(0, 24 * 40, 2)]
    rows += [("1km", h, 38.0, -122.0, u(h), 0.25) for h in range(0, 24 * 20)]    # too short a span
    rows += [("1km", h, 39.0, -122.0, u(h), 0.25) for h in range(0, 24 * 200, 12)]  # one phase of S2 only
    got = {r["constituent"]: r for r in fields.tidal_constituents(_obs(spark, rows)).collect() if r["lat"] == 37}
    assert set(got) == set(fields.TIDES) and got["M2"]["n"] == 480
    assert got["M2"]["u_amp"] == pytest.approx(0.5, abs=1e-6) and got["M2"]["u_phase_deg"] == pytest.approx(40, abs=1e-4)
    assert got["K1"]["u_amp"] == pytest.approx(0.2, abs=1e-6) and got["K1"]["u_phase_deg"] == pytest.approx(300, abs=1e-4)
    assert got["S2"]["u_amp"] == pytest.approx(0, abs=1e-6) and got["O1"]["v_amp"] == pytest.approx(0, abs=1e-6)
    assert got["M2"]["mean_u"] == pytest.approx(0.1, abs=1e-6) and got["M2"]["mean_v"] == pytest.approx(0.25, abs=1e-6)
    assert got["M2"]["residual_ms"] < 1e-6
    assert {r["lat"] for r in fields.tidal_constituents(_obs(spark, rows)).collect()} == {37.0}


def test_exposure_counts_forecasts_per_box(spark):
    steps = spark.createDataFrame(
        [(1, 0, 37.0, -122.0, False), (1, 1, 37.01, -122.0, False), (1, 2, 37.2, -122.0, False),
         (2, 0, 37.2, -122.0, False), (2, 1, 37.0, -122.0, False),
         (3, 0, 37.0, -122.0, False), (3, 1, 37.0, -122.0, True),       # no data at the incident
         (4, 0, 37.0, -122.0, False), (4, 1, INF, -122.0, False)],      # carried off the map
        "request_id long, hour int, lat double, lon double, no_data boolean")
    got = sorted(tuple(r) for r in drift.drift_exposure(steps).collect())
    assert got == [(37.0, -122.0, 3, 0, 1), (37.125, -122.0, 2, 0, 1)]
