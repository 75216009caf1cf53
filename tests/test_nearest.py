"""The cell search must agree with comparing every query to every row."""

import random
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.functions.spans import within_span
from tidemark.operators import nearest as N
from tidemark.schema import OBS

T0 = datetime(2025, 1, 1)


def _obs(spark, rnd, n):
    rows = []
    for _ in range(n):
        tier = rnd.choice(["500m", "1km", "2km", "6km"])
        t = T0 + timedelta(hours=rnd.randint(0, 5), minutes=rnd.choice([0, 0, 0, 30]))
        lat = round(rnd.uniform(35, 40), 2)
        lon = round(rnd.uniform(-125, -120), 2)
        rows.append((tier, t, lat, lon, round(rnd.uniform(-1, 1), 2), round(rnd.uniform(-1, 1), 2)))
    # Odd rows: exact repeats, a tie in distance, and a lone far cell.
    rows += [rows[0], rows[1]]
    rows.append(("2km", T0, 50.0, 170.0, 0.5, 0.5))
    return spark.createDataFrame(rows, OBS)


def _queries(spark, rnd, n):
    rows = []
    for i in range(n):
        t = T0 + timedelta(hours=rnd.randint(0, 5), minutes=rnd.randint(0, 59))
        lat = rnd.uniform(30, 45) if i % 7 else 10.0
        lon = rnd.uniform(-130, -115) if i % 11 else 120.0
        rows.append((i, lat, lon, t - timedelta(hours=1), t + timedelta(hours=1), t,
                     rnd.choice(["500m", "1km", "2km", "6km"])))
    return spark.createDataFrame(rows, "qid long, _qlat double, _qlon double, lo timestamp, hi timestamp, "
                                       "t timestamp, resolution string")


def _brute(q, obs):
    cand = q.join(obs, "resolution").where(F.col("time").between(F.col("lo"), F.col("hi")))
    d2 = (F.col("lon").cast("double") - F.col("_qlon")) ** 2 + (F.col("lat").cast("double") - F.col("_qlat")) ** 2
    cand = cand.withColumn("_d2", d2)
    from pyspark.sql import Window
    w = Window.partitionBy("qid").orderBy("_d2", F.abs(F.unix_micros("time") - F.unix_micros("t")),
                                          "time", "lat", "lon", "u", "v")
    return cand.withColumn("rn", F.row_number().over(w)).where("rn = 1")


def _rows(df):
    return sorted(tuple(r) for r in df.select("qid", "resolution", "time", "lat", "lon", "u", "v").collect())


def test_pyramid_equals_brute_force(spark, monkeypatch):
    rnd = random.Random(3)
    obs, q = _obs(spark, rnd, 600), _queries(spark, rnd, 300)
    monkeypatch.setattr(N, "FULL_SNAPSHOT_ROWS", 0)
    got = N.nearest(q, obs, ["qid"], target="t", levels=(0.02, 0.16, 1.28, 10.24))
    assert _rows(got) == _rows(_brute(q, obs))


def test_whole_snapshot_path_equals_brute_force(spark):
    rnd = random.Random(5)
    obs, q = _obs(spark, rnd, 400), _queries(spark, rnd, 200)
    got = N.nearest(q, obs, ["qid"], target="t")
    assert _rows(got) == _rows(_brute(q, obs))


def test_radius_search_is_strict(spark):
    obs = spark.createDataFrame([("2km", T0, 38.0, -123.0, 0.1, 0.1), ("2km", T0, 38.25, -123.0, 0.2, 0.2)], OBS)
    q = spark.createDataFrame([(1, 38.0, -123.5, T0, T0, "2km"), (2, 38.5, -123.0, T0, T0, "2km")],
                              "qid long, _qlat double, _qlon double, lo timestamp, hi timestamp, resolution string")
    got = {r["qid"]: r["lat"] for r in N.nearest(q, obs, ["qid"], radius=0.5, strict=True).collect()}
    # Query 1 is exactly 0.5 from the first row: outside a strict radius.
    assert 1 not in got
    assert got[2] == 38.25


def test_coarse_reading_within_reach_beats_fine_one_outside(spark):
    obs = spark.createDataFrame([("500m", T0, 37.0, -122.11, 0.1, 0.1), ("6km", T0, 37.0, -122.05, 0.2, 0.2)], OBS)
    q = spark.createDataFrame([(1, 37.0, -122.0, T0, T0, T0)],
                              "qid long, _qlat double, _qlon double, lo timestamp, hi timestamp, t timestamp")
    got = N.nearest(q, obs, ["qid"], target="t", radius=0.1, by_tier=False).collect()
    assert [r["resolution"] for r in got] == ["6km"]


def test_span_keeps_the_hour_that_daylight_saving_repeats(spark, monkeypatch):
    rows = spark.sql("SELECT TIMESTAMP '2025-11-02 08:30:00Z' AS lo, TIMESTAMP '2025-11-02 09:30:00Z' AS hi")
    obs = spark.sql("SELECT TIMESTAMP '2025-11-02 09:00:00Z' AS time")
    monkeypatch.setenv("TZ", "America/Los_Angeles")
    time.tzset()
    try:
        assert within_span(obs, rows).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_queries_never_pair_with_whole_snapshots(spark):
    """Queries and observations meet in groups; a join would pair each query with its whole snapshot."""
    rnd = random.Random(7)
    got = N.nearest(_queries(spark, rnd, 50), _obs(spark, rnd, 50), ["qid"], target="t")
    plan = got._jdf.queryExecution().executedPlan().toString()
    search = plan[plan.index("FlatMapCoGroupsInArrow"):]
    assert "SortMergeJoin" not in search and "LeftOuter" not in search


def test_every_hour_has_its_own_answer(spark):
    hours = [T0 + timedelta(hours=h) for h in (0, 1, 3, 30)]
    obs = spark.createDataFrame([("2km", t, 38.0 + i / 8, -123.0, 0.5, 0.5) for t in hours for i in range(3)], OBS)
    q = spark.createDataFrame([(1, 38.2, -123.0, T0 + timedelta(minutes=30), T0 + timedelta(hours=40), "2km")],
                              "qid long, _qlat double, _qlon double, lo timestamp, hi timestamp, resolution string")
    got = N.nearest(q, obs, ["qid"], hourly=True).collect()
    assert sorted((r["time"], r["lat"]) for r in got) == [(t, 38.25) for t in hours[1:]]
