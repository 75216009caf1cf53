"""Readings as JSON response bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

NUMBER_FIELDS = ["lat", "lon", "u_ms", "v_ms", "speed_ms", "direction_deg"]


def json_number(x: Column | str) -> Column:
    """A rounded double as its shortest decimal text with a decimal point
    (0.0, 270.0, -0.21); null as ``null``.  Values carry at most 6 decimals,
    so printing 6 places and trimming trailing zeros is exact."""
    x = F.col(x) if isinstance(x, str) else x
    fixed = F.format_string("%.6f", x)
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", ".0")
    return (F.when(x.isNull(), F.lit("null"))
            .when(x == float("inf"), F.lit("Infinity"))
            .when(x == float("-inf"), F.lit("-Infinity"))
            .otherwise(trimmed))


def reading_json(readings: DataFrame) -> DataFrame:
    """``request_id, json``: each reading as one JSON object, keys in order
    time, lat, lon, u_ms, v_ms, speed_ms, direction_deg, resolution; times as
    ``YYYY-MM-DDTHH:MM:SS+00:00``; nulls written out."""
    def quoted(c: Column) -> Column:
        return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), c, F.lit('"')))

    time_text = F.concat(F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
    parts = [F.lit('{"time":'), quoted(F.when(F.col("time").isNotNull(), time_text))]
    for name in NUMBER_FIELDS:
        parts += [F.lit(f',"{name}":'), json_number(name)]
    parts += [F.lit(',"resolution":'), quoted(F.col("resolution")), F.lit("}")]
    return readings.select("request_id", F.concat(*parts).alias("json"))


def export_readings_json(readings: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per line under ``path`` and return the
    ``request_id, json`` rows written."""
    rows = cut_lineage(reading_json(readings), "json")
    rows.select(F.col("json").alias("value")).write.mode("overwrite").text(path)
    return rows


def read_readings_json(rows: DataFrame) -> DataFrame:
    """``request_id`` and the eight values read back from each ``json`` text,
    with ``u_text``, ``v_text`` and ``speed_text``: those numbers exactly as
    written, null where the value is infinite."""
    fields = ", ".join(["time timestamp", *(f"{name} double" for name in NUMBER_FIELDS), "resolution string"])

    def written(name: str) -> Column:
        return F.nullif(F.regexp_extract("json", f'"{name}":(-?[0-9][^,}}]*)', 1), F.lit(""))

    return (rows.withColumn("value", F.from_json("json", fields))
            .select("request_id", "value.*", written("u_ms").alias("u_text"), written("v_ms").alias("v_text"),
                    written("speed_ms").alias("speed_text")))
