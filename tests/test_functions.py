import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.functions.currents import (arrow8, compass16, direction, haversine_nm, speed,
                                         with_knots, with_readings)
from tidemark.functions.rounding import with_rounded
from tidemark.functions.timetext import parse_instant


def test_rounding_matches_exact_binary_rounding(spark):
    rnd = random.Random(7)
    vals = [rnd.uniform(-3, 3) for _ in range(3000)]
    vals += [round(rnd.uniform(-3, 3), 4) + 0.00005 for _ in range(1000)]
    vals += [0.03125, 0.00015, 0.00005, -0.00005, 2.675, -0.0, 1e-7, -1e-7, 359.96, 0.125, -0.125,
             float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    out = with_rounded(df, [("r4", "x", 4), ("r1", "x", 1), ("r6", "x", 6)]).collect()
    for row in out:
        x = row["x"]
        if x is None:
            assert row["r4"] is None
            continue
        for col, d in (("r4", 4), ("r1", 1), ("r6", 6)):
            want = x if math.isinf(x) else round(x, d) + 0.0
            assert row[col] == want, (x, d, row[col], want)
            assert math.copysign(1, row[col]) == math.copysign(1, want) or row[col] != 0


@pytest.mark.parametrize("text,want", [
    ("2026-03-10T14:00:00-08:00", datetime(2026, 3, 10, 22, 0)),
    ("2025-09-02T21:00:00Z", datetime(2025, 9, 2, 21, 0)),
    ("2025-09-02T21:00Z", datetime(2025, 9, 2, 21, 0)),
    ("2025-09-02 21:00:00", datetime(2025, 9, 2, 21, 0)),
    ("2025-09-02", datetime(2025, 9, 2, 0, 0)),
    ("2025-08-31T18:59:00.966338Z", datetime(2025, 8, 31, 18, 59, 0, 966338)),
    ("2025-08-31T18:59:00.5+01:30", datetime(2025, 8, 31, 17, 29, 0, 500000)),
    ("2026", None), ("", None), (" 2025-09-02T21:00:00Z", None), ("2025-09-02T21:00:00Z ", None),
    ("20/08/2025 08:00", None), ("2025-02-30T00:00:00Z", None), ("2025-09-02T24:00:00Z", None),
    ("2025-09-02T21:60:00Z", None), ("2025-09-02T21:00:00.1234567Z", None), ("2025-09-02Z", None),
])
def test_parse_instant(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_instant("t").alias("x")).first()["x"]
    assert got == want


def test_speed_direction_cases(spark):
    rows = [(-0.21, 0.0), (0.3, 0.4), (0.0, -0.5), (0.0, 0.0), (-0.0001, 0.5), (0.0, -0.0)]
    df = spark.createDataFrame(rows, "u double, v double").withColumn("resolution", F.lit("2km")).withColumn(
        "time", F.lit(None).cast("timestamp")).withColumn("lat", F.lit(1.0)).withColumn("lon", F.lit(1.0))
    out = with_readings(df, stored_floats=False).collect()
    got = [(r["speed_ms"], r["direction_deg"]) for r in out]
    assert got == [(0.21, 270.0), (0.5, 36.9), (0.5, 180.0), (0.0, 0.0), (0.5, 360.0), (0.0, 0.0)]
    raw = df.select(speed("u", "v").alias("s"), direction("u", "v").alias("d")).collect()
    assert raw[3]["d"] == 0.0 and raw[5]["d"] == 0.0


def test_mariner_labels(spark):
    df = spark.createDataFrame([(0.5, 11.25), (0.5, 348.75), (0.5, 360.0), (0.5, None)],
                               "speed_ms double, direction_deg double")
    out = with_knots(df).select("speed_kts", compass16("direction_deg").alias("c"),
                                arrow8("direction_deg").alias("a")).collect()
    assert [r["speed_kts"] for r in out] == [0.97] * 4
    assert [r["c"] for r in out] == ["NNE", "N", "N", None]
    assert [r["a"] for r in out] == ["↑", "↑", "↑", None]


def test_haversine_one_degree(spark):
    d = spark.range(1).select(haversine_nm(F.lit(37.0), F.lit(-122.0), F.lit(38.0), F.lit(-122.0))
                              .alias("d")).first()["d"]
    assert round(d, 2) == 60.04


def test_stored_float_reads_as_shortest_decimal(spark):
    df = spark.createDataFrame([(None, -122.4893, 37.5, 0.1, 0.2, "2km")],
                               "time timestamp, lon float, lat float, u float, v float, resolution string")
    assert with_readings(df).first()["lon"] == -122.4893
