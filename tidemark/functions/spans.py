"""Limiting a scan to the days that a table of time windows touches."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_US = 86_400_000_000

# Ranges in a scan's filter.  Where windows leave more gaps, the shortest ones are read as well.
MOST_RANGES = 32


def touched_ranges(windows: DataFrame, lo: str, hi: str) -> list[tuple[int, int]]:
    """Ranges of microseconds, at most ``MOST_RANGES``, that cover the closed
    windows ``lo``..``hi``.  The driver sees the distinct days alone."""
    start, end = F.unix_micros(lo), F.unix_micros(hi)
    days = F.sequence(F.call_function("div", F.col("_from"), F.lit(DAY_US)) - 1,
                      F.call_function("div", F.col("_to"), F.lit(DAY_US)) + 1)
    first, last, touched = (
        windows.select(start.alias("_from"), end.alias("_to")).where("_from <= _to").distinct()
        .select("_from", "_to", F.explode(days).alias("_day"))
        .where((F.col("_day") * DAY_US <= F.col("_to")) & ((F.col("_day") + 1) * DAY_US > F.col("_from")))
        .agg(F.min("_from"), F.max("_to"), F.collect_set("_day")).first())
    if first is None:
        return []
    touched = sorted(touched)
    gaps = [(b - a, i) for i, (a, b) in enumerate(zip(touched, touched[1:]), 1) if b - a > 1]
    cuts = sorted(i for _, i in sorted(gaps, reverse=True)[:MOST_RANGES - 1])
    runs = [touched[a:b] for a, b in zip([0, *cuts], [*cuts, len(touched)])]
    return [(max(first, run[0] * DAY_US), min(last, (run[-1] + 1) * DAY_US - 1)) for run in runs]


def within_span(obs: DataFrame, windows: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """``obs`` limited to the days that the windows touch.

    The days become constant ranges, so the filter reaches the Parquet scan: a
    partitioned archive reads only these date folders, and time-sorted files
    skip row groups.  One request in January and one in December read two days,
    not the year between them.  Instants travel as microseconds: a local date
    and time would be ambiguous in the hour that daylight saving repeats.
    """
    ranges = [tuple(F.timestamp_micros(F.lit(x)) for x in pair) for pair in touched_ranges(windows, lo, hi)]
    if not ranges:
        return obs.where(F.lit(False))
    rows = obs.where(reduce(or_, (F.col("time").between(*pair) for pair in ranges)))
    if "obs_date" in obs.columns:
        rows = rows.where(reduce(or_, (F.col("obs_date").between(*map(F.to_date, pair)) for pair in ranges)))
    return rows
