"""The cell index and the series built on it, against brute force on made-up dense grids."""

import random
from datetime import datetime, timedelta

import pytest

from tidemark.functions.spans import touched_ranges, within_span
from tidemark.operators.cell_index import nearest_cells

T0 = datetime(2025, 3, 1)


def _grid(rnd, tier, step, rows, columns):
    return [(tier, 36 + i * step, -124 + j * step) for i in range(rows) for j in range(columns) if rnd.random() < 0.9]


def _positions(rnd, n):
    """Positions inside the grid, at its edge, on a cell, inland and on the far side of the globe."""
    odd = [(36.0, -124.0), (36.25, -123.75), (38.0, 124.0), (-89.9, 179.9), (36.5, -100.0)]
    return odd + [(rnd.uniform(35, 39), rnd.uniform(-125, -121)) for _ in range(n)]


@pytest.mark.parametrize("k", [1, 5, 10_000])
def test_nearest_cells_equal_brute_force(spark, k):
    rnd = random.Random(k)
    cells = _grid(rnd, "1km", 0.02, 60, 60) + _grid(rnd, "6km", 0.25, 8, 8) + [("6km", 10.0, 170.0)]
    asked = [(tier, *p) for p in _positions(rnd, 30) for tier in ("1km", "6km", "500m")]
    table = spark.createDataFrame(cells, "resolution string, lat float, lon float")
    got = nearest_cells(spark.createDataFrame(asked, "resolution string, _qlat double, _qlon double"), table, k).collect()
    stored, want = [tuple(r) for r in table.collect()], set()
    for tier, lat, lon in asked:
        far = {(y, x): (x - lon) * (x - lon) + (y - lat) * (y - lat) for name, y, x in stored if name == tier}
        limit = sorted(far.values())[:k][-1] if far else None
        want |= {(tier, lat, lon, y, x, d2) for (y, x), d2 in far.items() if d2 <= limit}
    assert len(got) == len(want)
    assert {(r["resolution"], r["_qlat"], r["_qlon"], r["lat"], r["lon"], r["_d2"]) for r in got} == want


def test_no_cells(spark):
    none = spark.createDataFrame([], "resolution string, lat float, lon float")
    asked = spark.createDataFrame([("1km", 1.0, 2.0)], "resolution string, _qlat double, _qlon double")
    assert nearest_cells(asked, none, 3).collect() == []


def test_scan_reads_touched_days_only(spark):
    day = timedelta(days=1)
    asked = spark.createDataFrame([(T0 + 300 * day, T0 + 300 * day), (T0, T0 + timedelta(hours=2)), (T0 + day, T0), (None, T0)],
                                  "lo timestamp, hi timestamp")
    ranges = touched_ranges(asked, "lo", "hi")
    assert len(ranges) == 2 and sum(b - a for a, b in ranges) < 2 * 86_400_000_000
    obs = spark.createDataFrame([(T0 + i * day,) for i in range(-1, 302)], "time timestamp")
    assert sorted(r[0] for r in within_span(obs, asked).collect()) == [T0, T0 + 300 * day]
    many = spark.createDataFrame([(T0 + 3 * i * day,) * 2 for i in range(100)], "lo timestamp, hi timestamp")
    assert len(touched_ranges(many, "lo", "hi")) == 32
    assert within_span(obs, many).join(many, many["lo"] == obs["time"]).count() == 100
