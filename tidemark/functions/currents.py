"""Current vectors: speed, direction, published readings and mariner labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rounding import shortest_decimal, with_rounded

# Knots per metre per second, as shown to mariners.
KNOTS_PER_MS = 1.944

# Mean Earth radius in nautical miles, for great-circle distances.
EARTH_RADIUS_NM = 3440.065

# 16-point compass names clockwise from north.
COMPASS16 = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
             "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]

# 8-way arrows clockwise from north.
ARROWS8 = ["↑", "↗", "→", "↘", "↓", "↙", "←", "↖"]


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def speed(u: Column | str, v: Column | str) -> Column:
    """Current speed sqrt(u^2 + v^2)."""
    u, v = _c(u), _c(v)
    return F.sqrt(u * u + v * v)


def direction(u: Column | str, v: Column | str) -> Column:
    """Bearing the water flows toward, degrees clockwise from north, in [0, 360).

    ``atan2(u, v)`` (east over north) gives the bearing; negatives get 360
    added.  Still water, of either zero sign, is 0.
    """
    u, v = _c(u).cast("double"), _c(v).cast("double")
    deg = F.degrees(F.atan2(u, v))
    wrapped = F.when(deg < 0, deg + F.lit(360.0)).otherwise(deg)
    return F.when((u == 0) & (v == 0), F.lit(0.0)).otherwise(wrapped)


def with_speed_direction(obs: DataFrame) -> DataFrame:
    """Add unrounded ``speed_ms`` and ``direction_deg`` from the stored u, v."""
    u, v = F.col("u").cast("double"), F.col("v").cast("double")
    return obs.withColumn("speed_ms", speed(u, v)).withColumn("direction_deg", direction(u, v))


def with_readings(df: DataFrame, *, time: str = "time", lat: str = "lat", lon: str = "lon",
                  u: str = "u", v: str = "v", resolution: str = "resolution",
                  keep: Sequence[str] = (), stored_floats: bool = True) -> DataFrame:
    """The published reading: ``time, lat, lon, u_ms, v_ms, speed_ms,
    direction_deg, resolution`` after the ``keep`` columns.

    Position is rounded to 6 decimals, velocity and speed to 4, direction to
    1, all by exact binary value.  Stored floats are first read as their
    shortest decimal; speed and direction use the unrounded velocity.
    """
    conv = shortest_decimal if stored_floats else (lambda c: F.col(c).cast("double"))
    base = df.select(*[F.col(k) for k in keep], F.col(time).alias("_r_time"),
                     conv(lat).alias("_r_lat"), conv(lon).alias("_r_lon"),
                     conv(u).alias("_r_u"), conv(v).alias("_r_v"),
                     F.col(resolution).alias("_r_res"))
    base = base.withColumns({"_r_speed": speed("_r_u", "_r_v"),
                             "_r_dir": direction("_r_u", "_r_v")})
    out = with_rounded(base, [("lat", "_r_lat", 6), ("lon", "_r_lon", 6), ("u_ms", "_r_u", 4),
                              ("v_ms", "_r_v", 4), ("speed_ms", "_r_speed", 4),
                              ("direction_deg", "_r_dir", 1)])
    return out.select(*[F.col(k) for k in keep], F.col("_r_time").alias("time"), "lat", "lon",
                      "u_ms", "v_ms", "speed_ms", "direction_deg",
                      F.col("_r_res").alias("resolution"))


def to_readings(obs: DataFrame, *keys: str) -> DataFrame:
    """Shape observations (``resolution, time, lat, lon, u, v``) as readings,
    keeping any leading key columns."""
    return with_readings(obs, keep=keys)


def with_knots(df: DataFrame, speed_ms: str = "speed_ms", out: str = "speed_kts") -> DataFrame:
    """Add speed in knots, rounded to 2 decimals."""
    df = df.withColumn("_kts_raw", F.col(speed_ms) * F.lit(KNOTS_PER_MS))
    return with_rounded(df, [(out, "_kts_raw", 2)]).drop("_kts_raw")


def compass16(direction_deg: Column | str) -> Column:
    """16-point compass name of a bearing; null stays null."""
    d = _c(direction_deg)
    idx = F.pmod(F.floor(d / F.lit(22.5) + F.lit(0.5)), F.lit(16)).cast("int")
    return F.get(F.array(*[F.lit(n) for n in COMPASS16]), idx)


def arrow8(direction_deg: Column | str) -> Column:
    """8-way arrow of a bearing; null stays null."""
    d = _c(direction_deg)
    idx = F.pmod(F.floor(d / F.lit(45.0) + F.lit(0.5)), F.lit(8)).cast("int")
    return F.get(F.array(*[F.lit(a) for a in ARROWS8]), idx)


def haversine_nm(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in nautical miles."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlam = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_NM) * F.asin(F.sqrt(a))
