"""Declared schemas and fixed vocabulary of the archive."""

from pyspark.sql import types as T

# Grid tiers, finest first, with their rank (0 = finest).
TIERS = ["500m", "1km", "2km", "6km"]
TIER_RANK = {name: rank for rank, name in enumerate(TIERS)}

# Tier used by box snapshots when a request names none.
DEFAULT_AREA_TIER = "2km"

# Drift horizon: default and allowed range, in hours.
DEFAULT_DRIFT_HOURS = 24
MIN_DRIFT_HOURS = 1
MAX_DRIFT_HOURS = 120

# Longest hourly series a request may ask for, in hours.
MAX_SERIES_HOURS = 720

# Largest number of readings returned for one box request.
MAX_AREA_READINGS = 10_000

OBS = T.StructType([
    T.StructField("resolution", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("u", T.FloatType()),
    T.StructField("v", T.FloatType()),
])

CATALOG = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("res_rank", T.IntegerType()),
    T.StructField("chunk_hours", T.IntegerType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("compress_after_days", T.IntegerType()),
])

INGEST_LOG = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("last_time", T.TimestampType()),
    T.StructField("rows_added", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

GRID_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

POINT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("time", T.StringType()),
    T.StructField("resolution", T.StringType()),
])

SERIES_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("resolution", T.StringType()),
])

AREA_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("time", T.StringType()),
    T.StructField("resolution", T.StringType()),
])

DRIFT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("time", T.StringType()),
    T.StructField("hours", T.IntegerType()),
    T.StructField("resolution", T.StringType()),
])

TABLES = {
    "current_obs": OBS,
    "grid_catalog": CATALOG,
    "ingest_log": INGEST_LOG,
    "grid_lines": GRID_LINES,
    "point_requests": POINT_REQUESTS,
    "series_requests": SERIES_REQUESTS,
    "area_requests": AREA_REQUESTS,
    "drift_requests": DRIFT_REQUESTS,
}

# Columns of a published reading, in order.
READING_COLUMNS = ["time", "lat", "lon", "u_ms", "v_ms", "speed_ms", "direction_deg", "resolution"]
