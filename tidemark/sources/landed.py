"""Reading landed grid CSV files from a landing folder.

Files sit under ``<landing>/<dataset>/<file>.csv``.  Each file is read whole
(one fetch is bounded, tens of megabytes) and split into numbered lines, so
the result has the same shape as the landed-lines table:
``file_name, line_no, line, dataset, landed_at`` (the file's modification
time).  Parsing is :func:`tidemark.operators.ingest.parse_grid_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """All landed files under ``landing`` as numbered lines."""
    raw = spark.read.text(f"{landing.rstrip('/')}/*/*", wholetext=True)
    path = F.col("_metadata.file_path")
    name = F.regexp_extract(path, r"([^/]+/[^/]+)$", 1)
    files = raw.select(name.alias("file_name"), F.col("value"),
                       F.col("_metadata.file_modification_time").alias("landed_at"))
    # A trailing newline ends the last line; it does not start another.
    body = F.regexp_replace("value", r"\n$", "")
    lines = files.select("file_name", "landed_at", F.posexplode(F.split(body, "\n")).alias("_i", "line"))
    return lines.select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line",
                        F.split("file_name", "/").getItem(0).alias("dataset"), "landed_at")
