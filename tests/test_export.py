"""Numbers in exported readings: plain decimals that read back unchanged."""

from datetime import datetime

from tidemark.sources import export


def test_small_zero_and_infinite_numbers_read_back(spark):
    t = datetime(2025, 12, 20, 3)
    rows = [(1, t, 37.8, -122.5, 0.0004, -0.25, 0.25, 270.0, "1km"),
            (2, t, 37.8, -122.5, 0.0, float("-inf"), float("inf"), None, "1km")]
    schema = ("request_id long, time timestamp, lat double, lon double, u_ms double, v_ms double, speed_ms double, "
              "direction_deg double, resolution string")
    back = export.read_readings_json(export.reading_json(spark.createDataFrame(rows, schema))).orderBy("request_id").collect()
    assert [tuple(r)[:9] for r in back] == rows
    assert [tuple(r)[9:] for r in back] == [("0.0004", "-0.25", "0.25"), ("0.0", None, None)]
