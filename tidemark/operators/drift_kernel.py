"""The stepping kernel of the drift forecast (NumPy only).

Kept free of Spark imports so that executors can run it from a pickled copy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tidemark.operators.reading_tree import HOUR_US, ReadingTree

# Half-width of the sampling window, in minutes.
SAMPLE_MINUTES = 35

# Metres per degree of latitude used by the step.
METRES_PER_DEGREE = 111_000.0

STEP_COLUMNS = ["request_id", "hour", "start_us", "hours", "lat", "lon", "u", "v", "res_rank", "no_data", "more"]
WINDOW_US = SAMPLE_MINUTES * 60_000_000


def _cos(angle: float) -> float:
    """Cosine that is NaN for infinite angles, as in Spark, so that an infinite
    current spoils its own forecast and no other."""
    return math.cos(angle) if math.isfinite(angle) else math.nan


def _stored(x: np.ndarray) -> list[float]:
    """Stored floats count as their shortest decimal, as in published readings."""
    return [float(str(value)) for value in x]


def step_group(seeds: pd.DataFrame, field: pd.DataFrame) -> pd.DataFrame:
    """Advance every forecast of one group to the end of its span
    (``until_us``) or of its own horizon; one row per new forecast hour.
    ``more`` marks the rows from which the next span goes on.

    All forecasts take a step together.  The current is that of the nearest
    reading of the finest tier in the window, with ties as in
    :meth:`ReadingTree.nearest`.
    """
    kinds = {"time_us": np.int64, "lat": np.float64, "lon": np.float64, "u": np.float32, "v": np.float32}
    trees = {int(rank): ReadingTree(*(rows[c].to_numpy(kind) for c, kind in kinds.items()))
             for rank, rows in field.groupby("res_rank")}    # finest first
    lat, lon = (seeds[c].to_numpy(np.float64).copy() for c in ("lat", "lon"))
    hour, start, hours, until = (seeds[c].to_numpy(np.int64).copy() for c in ("hour", "start_us", "hours", "until_us"))
    ids, out = seeds["request_id"].to_numpy(), []
    live = np.flatnonzero((hour < hours) & (start + hour * HOUR_US < until))
    while len(live):
        now, left = start[live] + hour[live] * HOUR_US, np.arange(len(live))
        u, v, rank = np.zeros(len(live)), np.zeros(len(live)), np.full(len(live), -1)
        for tier, tree in trees.items():
            hit = tree.has_data(now[left] - WINDOW_US, now[left] + WINDOW_US)
            asked, left = left[hit], left[~hit]
            query, row, _ = tree.nearest(lat[live[asked]], lon[live[asked]], now[asked] - WINDOW_US, now[asked] + WINDOW_US, now[asked])
            u[asked[query]], v[asked[query]], rank[asked[query]] = _stored(tree.u[row]), _stored(tree.v[row]), tier
        cosines = np.array([_cos(math.radians(x)) for x in lat[live]])
        with np.errstate(all="ignore"):
            lat[live] += (v * 3600) / METRES_PER_DEGREE
            lon[live] += (u * 3600) / (METRES_PER_DEGREE * cosines)
        hour[live] += 1
        more = (hour[live] < hours[live]) & (start[live] + hour[live] * HOUR_US >= until[live])
        out.append(pd.DataFrame(dict(zip(STEP_COLUMNS, (
            ids[live], hour[live], start[live], hours[live], lat[live], lon[live], u, v,
            pd.arrays.IntegerArray(rank, rank < 0), rank < 0, more)))))
        live = live[(hour[live] < hours[live]) & (start[live] + hour[live] * HOUR_US < until[live])]
    return pd.concat(out) if out else pd.DataFrame(columns=STEP_COLUMNS)
