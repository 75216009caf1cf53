"""Current fields and series derived from the archive for further study."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.nearest import tier_name, tier_rank

BOX_DEG = 0.125

# Periods of the main tides in hours.
TIDES = {"M2": 12.4206012, "S2": 12.0, "K1": 23.93447213, "O1": 25.81933871}

MICROS_PER_HOUR = 3_600_000_000


def _finite(name: str) -> Column:
    return ~F.isnan(name) & (F.abs(name) < math.inf)


def finite_readings(obs: DataFrame) -> DataFrame:
    return obs.where(_finite("u") & _finite("v"))


def box_corner(position: str) -> Column:
    """The southern or western edge of the box that holds a position."""
    return F.floor(F.col(position).cast("double") / BOX_DEG) * BOX_DEG


def composite_currents(obs: DataFrame) -> DataFrame:
    """Mean current per 0.125-degree box and hour, from the finest tier that has
    finite readings there.  Repeated rows count once."""
    rows = finite_readings(obs).select("resolution", "time", "lat", "lon", "u", "v").distinct()
    means = (rows.groupBy(box_corner("lat").alias("south"), box_corner("lon").alias("west"),
                          F.date_trunc("hour", "time").alias("hour"), tier_rank("resolution").alias("rank"))
             .agg(F.avg(F.col("u").cast("double")).alias("u"), F.avg(F.col("v").cast("double")).alias("v"),
                  F.count("*").alias("readings")))
    finest = means.groupBy("south", "west", "hour").agg(F.min(F.struct("rank", "u", "v", "readings")).alias("best"))
    return finest.select("south", "west", "hour", tier_name(F.col("best.rank")).alias("resolution"),
                         "best.u", "best.v", "best.readings")


def gap_filled_currents(obs: DataFrame, longest_gap: int = 3) -> DataFrame:
    """Hourly series of every cell, gaps of up to ``longest_gap`` hours filled
    linearly between the readings around them and marked ``filled``."""
    cell = ["resolution", "lat", "lon"]
    hourly = (finite_readings(obs).groupBy(*cell, F.date_trunc("hour", "time").alias("hour"))
              .agg(F.min(F.struct("time", F.col("u").cast("double").alias("u"), F.col("v").cast("double").alias("v")))
                   .alias("now")))
    following = F.lead(F.struct("hour", "now.u", "now.v")).over(Window.partitionBy(*cell).orderBy("hour"))
    steps = ((F.unix_micros("next.hour") - F.unix_micros("hour")) / MICROS_PER_HOUR).cast("int")
    filled = F.when(F.col("steps").between(2, longest_gap + 1), F.col("steps") - 1).otherwise(0)
    part = F.col("step") / F.col("steps")
    return (hourly.withColumn("next", following).withColumn("steps", steps)
            .withColumn("step", F.explode(F.sequence(F.lit(0), filled)))
            .select(*cell, F.timestamp_micros(F.unix_micros("hour") + F.col("step") * F.lit(MICROS_PER_HOUR)).alias("hour"),
                    *[F.when(F.col("step") == 0, F.col(f"now.{c}"))
                      .otherwise(F.col(f"now.{c}") + (F.col(f"next.{c}") - F.col(f"now.{c}")) * part).alias(c)
                      for c in ("u", "v")],
                    (F.col("step") > 0).alias("filled")))


def suspect_readings(obs: DataFrame, most_jump: float = 0.25) -> DataFrame:
    """Distinct readings that are not finite, or lie more than ``most_jump`` m/s
    from the mean of the same cell's readings an hour before and after."""
    cell = ["resolution", "lat", "lon"]
    rows = obs.select("resolution", "time", "lat", "lon", "u", "v").distinct()
    bad = rows.where(~(_finite("u") & _finite("v"))).withColumns(
        {"reason": F.lit("not_finite"), "jump_ms": F.lit(None).cast("double")})

    # The least reading of the instant exactly an hour away: a range frame of one value.
    order = Window.partitionBy(*cell).orderBy("at")
    one = F.struct(F.col("u").cast("double").alias("u"), F.col("v").cast("double").alias("v"))
    near = {name: F.min(one).over(order.rangeBetween(hour, hour))
            for name, hour in (("before", -MICROS_PER_HOUR), ("after", MICROS_PER_HOUR))}
    off = [F.col(c).cast("double") - (F.col(f"before.{c}") + F.col(f"after.{c}")) / 2 for c in ("u", "v")]
    spikes = (finite_readings(rows).withColumn("at", F.unix_micros("time")).withColumns(near)
              .withColumns({"reason": F.lit("spike"), "jump_ms": F.sqrt(off[0] * off[0] + off[1] * off[1])})
              .where(F.col("jump_ms") > most_jump))
    return bad.unionByName(spikes.select(bad.columns))


def tidal_constituents(obs: DataFrame, least_readings: int = 100, least_days: int = 30) -> DataFrame:
    """Mean flow and the main tides of every cell, by least squares.

    Sums of products are aggregated in Spark, so a cell's readings never meet
    in one task's memory; only the small systems of equations are solved in
    Python.  Phases count from 2025-07-01 00:00 UTC.  Cells with too few
    readings, too short a span or an ambiguous fit give no rows.
    """
    cell = ["resolution", "lat", "lon"]
    hours = (F.unix_micros("time") - F.lit(1_751_328_000_000_000)) / MICROS_PER_HOUR
    terms = {"x0": F.lit(1.0)}
    for i, period in enumerate(TIDES.values()):
        turn = F.col("t") * (2 * math.pi / period)
        terms |= {f"x{2 * i + 1}": F.cos(turn), f"x{2 * i + 2}": F.sin(turn)}
    names = [*terms, "u", "v"]
    rows = (finite_readings(obs).select(*cell, "time", "u", "v").distinct().withColumn("t", hours)
            .withColumns(terms | {c: F.col(c).cast("double") for c in ("u", "v")}))
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    sums = (rows.groupBy(*cell).agg(F.count("*").alias("n"), F.min("t").alias("first"), F.max("t").alias("last"),
                                    F.array(*products).alias("products"))
            .where((F.col("n") >= least_readings) & (F.col("last") - F.col("first") >= least_days * 24)))

    size, upper = len(terms), np.triu_indices(len(names))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                full = np.zeros((len(names), len(names)))
                full[upper] = row.products
                full = full + np.triu(full, 1).T
                left, right = full[:size, :size], full[:size, size:]
                if np.linalg.matrix_rank(left, hermitian=True) < size:
                    continue
                fit = np.linalg.solve(left, right)
                misfit = np.trace(full[size:, size:]) - (fit * right).sum()
                for i, name in enumerate(TIDES):
                    a, b = fit[2 * i + 1], fit[2 * i + 2]
                    amp, phase = np.hypot(a, b), np.degrees(np.arctan2(b, a)) % 360 % 360
                    found.append((row.resolution, row.lat, row.lon, name, row.n, *fit[0], amp[0], phase[0],
                                  amp[1], phase[1], math.sqrt(max(misfit, 0.0) / row.n)))
            yield pd.DataFrame(found, columns=columns)

    schema = ("resolution string, lat float, lon float, constituent string, n long, mean_u double, mean_v double, "
              "u_amp double, u_phase_deg double, v_amp double, v_phase_deg double, residual_ms double")
    columns = [c.split()[0] for c in schema.split(", ")]
    return sums.mapInPandas(solve, schema)
