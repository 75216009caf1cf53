"""The readings nearest to many positions at once (NumPy and Arrow only).

Readings are packed into a tree of boxes in space and time.  All queries descend
together, and a box survives while it may hold a reading as near as the best
that is certain to exist, so a query meets a few dozen boxes at any density.

Kept free of Spark imports so that executors can run it from a pickled copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

HOUR_US = 3_600_000_000

# Boxes or readings in a box of the next level.
FAN = 4

# Queries that descend together; bounds the memory of a search.
QUERIES_AT_ONCE = 16_384


def _interleaved(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """A number per position that is close for most close positions (Z-order)."""
    code = np.zeros(len(lat), np.uint64)
    for shift, x in enumerate((lat, lon)):
        with np.errstate(invalid="ignore"):
            bits = np.nan_to_num((x + 360) * 1000).clip(0, 2**20).astype(np.uint64)
        for i in range(21):
            code |= ((bits >> np.uint64(i)) & np.uint64(1)) << np.uint64(2 * i + shift)
    return code


class ReadingTree:
    """Readings of one tier, searched by position and closed time window."""

    def __init__(self, time: np.ndarray, lat: np.ndarray, lon: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
        order = np.lexsort((_interleaved(lat, lon), time))
        self.time, self.lat, self.lon, self.u, self.v = (x[order] for x in (time, lat, lon, u, v))
        low = high = [self.time, self.lat, self.lon]
        self.levels = [(low, high)]
        while len(low[0]) > FAN:
            starts = np.arange(0, len(low[0]), FAN)
            low = [np.minimum.reduceat(x, starts) for x in low]
            high = [np.maximum.reduceat(x, starts) for x in high]
            self.levels.append((low, high))

    def has_data(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Whether any reading lies in each window."""
        return np.searchsorted(self.time, lo, "left") < np.searchsorted(self.time, hi, "right")

    def _ties(self, lat: np.ndarray, lon: np.ndarray, lo: np.ndarray, hi: np.ndarray,
              most: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, their nearest readings (all that are equally far) and the
        squared distances, none above ``most``."""
        limit = np.full(len(lat), most)
        top = len(self.levels[-1][0][0])
        query, box = np.repeat(np.arange(len(lat)), top), np.tile(np.arange(top), len(lat))
        for depth in range(len(self.levels) - 1, -1, -1):
            (first, south, west), (last, north, east) = self.levels[depth]
            met = (last[box] >= lo[query]) & (first[box] <= hi[query])
            query, box = query[met], box[met]
            if not len(query):
                break
            near, far = 0.0, 0.0
            for low, high, at in ((west, east, lon[query]), (south, north, lat[query])):
                below, above = low[box] - at, at - high[box]
                outside = np.maximum(np.maximum(below, above), 0.0)
                farthest = np.maximum(np.abs(below), np.abs(above))
                near, far = near + outside * outside, far + farthest * farthest
            # A box counts as certain to hold a reading only if all its times fit.
            certain = np.where((first[box] >= lo[query]) & (last[box] <= hi[query]), far, np.inf)
            starts = np.flatnonzero(np.append(True, query[1:] != query[:-1]))
            limit[query[starts]] = np.minimum(limit[query[starts]], np.minimum.reduceat(certain, starts))
            kept = ~(near > limit[query])    # undefined distances stay, as equally far
            query, box, near = query[kept], box[kept], near[kept]
            if depth:
                size = len(self.levels[depth - 1][0][0])
                query, box = np.repeat(query, FAN), (box[:, None] * FAN + np.arange(FAN)).ravel()
                query, box = query[box < size], box[box < size]
        else:
            return query, box, near
        return np.empty(0, int), np.empty(0, int), np.empty(0)

    def nearest(self, lat: np.ndarray, lon: np.ndarray, lo: np.ndarray, hi: np.ndarray,
                target: np.ndarray | None = None, most: float = np.inf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per query with a reading in its window, at a squared distance of
        ``most`` or less: its number, the reading and the squared distance.

        Ties go to the smaller time gap to ``target``, the earlier time and the
        smaller lat, lon, u and v.  (A target at or before the window's start
        orders by time alone.)
        """
        found = []
        for start in range(0, len(lat), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            query, row, d2 = self._ties(lat[part], lon[part], lo[part], hi[part], most)
            query = query + start
            if len(query) > 1 and (query[1:] == query[:-1]).any():
                gap = np.abs(self.time[row] - target[query]) if target is not None else np.zeros(len(row), int)
                order = np.lexsort((self.v[row], self.u[row], self.lon[row], self.lat[row], self.time[row], gap, d2, query))
                order = order[np.append(True, query[order][1:] != query[order][:-1])]
                query, row, d2 = query[order], row[order], d2[order]
            found.append((query, row, d2))
        if not found:
            return np.empty(0, int), np.empty(0, int), np.empty(0)
        return tuple(np.concatenate(x) for x in zip(*found))


def answer_group(queries: pa.Table, readings: pa.Table, keys: list[str], most: float, hourly: bool) -> pa.Table:
    """Nearest reading per query, or per query and hour of its window if ``hourly``."""
    def column(table: pa.Table, name: str) -> np.ndarray:
        return table.column(name).to_numpy()

    tree = ReadingTree(*(column(readings, c) for c in ("_time", "_lat", "_lon", "u", "v")))
    lat, lon, lo, hi, target = (column(queries, c) for c in ("_qlat", "_qlon", "_lo", "_hi", "_target"))
    asked = np.arange(len(lat))
    if hourly and len(tree.time):
        lo, hi = np.maximum(lo, tree.time[0]), np.minimum(hi, tree.time[-1])
        hours = np.maximum(hi // HOUR_US - lo // HOUR_US + 1, 0)
        asked = np.repeat(asked, hours)
        hour = (np.arange(len(asked)) - np.repeat(np.cumsum(hours) - hours, hours) + (lo // HOUR_US)[asked]) * HOUR_US
        lo, hi = np.maximum(lo[asked], hour), np.minimum(hi[asked], hour + HOUR_US - 1)
        lat, lon, target = lat[asked], lon[asked], target[asked]
    query, row, d2 = tree.nearest(lat, lon, lo, hi, target, most) if len(tree.time) else (asked[:0], asked[:0], lat[:0])
    out = queries.select([*keys, "_tier", "_target"]).take(pa.array(asked[query]))
    for name, values in (("_time", tree.time[row]), ("lat", tree.lat[row].astype(np.float32)),
                         ("lon", tree.lon[row].astype(np.float32)), ("u", tree.u[row]), ("v", tree.v[row]), ("_d2", d2)):
        out = out.append_column(name, pa.array(values))
    return out
