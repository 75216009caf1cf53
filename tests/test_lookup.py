"""Point lookups against brute-force SQL and hand-built cases."""

from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from tidemark.plans import lookups
from tidemark.schema import OBS, POINT_REQUESTS

TABLES = ["current_obs", "point_requests", "series_requests", "area_requests", "drift_requests",
          "grid_catalog", "ingest_log", "grid_lines"]
SQL_DIR = Path(__file__).resolve().parent.parent / "tidemark" / "plans"


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df):
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
    df = df.astype(object).where(df.notna(), None)
    return sorted(tuple(r) for r in df.itertuples(index=False))


def _req(spark, rows):
    return spark.createDataFrame([(i, datetime(2025, 1, 1), lat, lon, t, res)
                                  for i, (lat, lon, t, res) in enumerate(rows)], POINT_REQUESTS)


def test_area_cap_orders_and_counts_repeats(spark):
    from tidemark.operators import area
    from tidemark.schema import AREA_REQUESTS

    t = datetime(2025, 1, 1, 14)
    rows = [("2km", t, 38.0 + i / 100, -123.0, 0.1, 0.1) for i in range(12)]
    rows.append(rows[0])                                   # a repeated stored row
    rows.append(("2km", datetime(2025, 1, 1, 15), 38.0, -123.0, 0.2, 0.2))  # 14:30 also sees 15:00
    obs = spark.createDataFrame(rows, OBS)
    req = spark.createDataFrame([
        (1, t, 37.9, 38.2, -123.1, -122.9, "2025-01-01T14:30:00Z", None),
        (2, t, 37.9, 38.2, -122.9, -123.1, "2025-01-01T14:30:00Z", None),   # west > east: empty
    ], AREA_REQUESTS)
    got = area.area_lookup(req, obs, limit=10).collect()
    assert {r["request_id"] for r in got} == {1} and len(got) == 10
    assert sorted(r["lat"] for r in got)[:2] == [38.0, 38.0]
    capped = {r["request_id"]: r["matched"] for r in area.area_capped_requests(req, obs, limit=10).collect()}
    assert capped == {1: 14}
