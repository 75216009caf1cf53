"""Mix sources to target weights by Poisson replication.

Every document is repeated a random number of times.  The number follows a
Poisson distribution whose mean is its source's target share over its actual
share, and is read off the distribution's inverse at a hash of the document.
So each document is decided on its own, again the same way after a failure.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_SOURCES = 100_000
# Means above this are the sum of several draws, so that the table of the
# distribution stays short and exact.
MOST_PER_DRAW = 16.0
TABLE_SIZE = 96


def _cumulative(mean: Column) -> Column:
    """P(X <= k) of a Poisson distribution for k from 0, as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), (state["sum"] + p).alias("sum"),
                        F.concat(state["all"], F.array(state["sum"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TABLE_SIZE)), start, step, lambda s: s["all"])


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a hash of the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2 ** 53))


def source_rates(documents: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """Mean repetitions per source: (source, rate), one row per source.

    Shares are measured in UTF-8 bytes of text, plus one per document.  Without
    ``weights`` all sources weigh the same; sources not named weigh nothing.
    ``size`` is the target volume relative to the input.
    """
    volume = (documents.groupBy("source")
              .agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("bytes")))
    if weights is None:
        weighted = volume.withColumn("weight", F.lit(1.0))
    else:
        named = documents.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighted = volume.join(named, F.col("source").eqNullSafe(F.col("name")), "inner").where("weight > 0")
    weights_sum = weighted.agg(F.sum("weight")).first()[0]
    total = volume.agg(F.sum("bytes")).first()[0]
    if not weights_sum:
        return weighted.select("source", F.lit(0.0).alias("rate")).limit(0)
    return weighted.select("source", (F.col("weight") / F.lit(weights_sum) * F.lit(float(size * total))
                                      / F.col("bytes")).alias("rate"))


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights,
    then shuffle all rows.

    Needs doc_id, source and text; returns all columns, with a row per
    repetition.  A null source is a source of its own and is weighted by the
    key ``None``.  Rows with the same doc_id are repeated alike.  An empty
    table stays empty.  Further columns may have any name.
    """
    rates = source_rates(documents, weights, size)
    draws = F.greatest(F.ceil(F.col("rate") / MOST_PER_DRAW), F.lit(1)).cast("int")
    tables = rates.select(F.col("source").alias("mix_source"), draws.alias("mix_draws"),
                          _cumulative(F.col("rate") / draws).alias("mix_table"))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        tables = F.broadcast(tables)

    def drawn(total: Column, draw: Column) -> Column:
        chance = _uniform(F.lit(seed), draw, F.col("document.doc_id"))
        return total + F.size(F.filter("mix_table", lambda p: p <= chance))

    times = F.aggregate(F.sequence(F.lit(1), F.col("mix_draws")), F.lit(0), drawn)
    # Nested, so that no column of the documents meets one of the helpers.
    nested = documents.select(F.struct("*").alias("document"))
    return (nested.join(tables, F.col("document.source").eqNullSafe(F.col("mix_source")))
            .withColumn("mix_times", times).where("mix_times > 0")
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_times"))))
            .withColumn("mix_order", F.xxhash64(F.lit(seed), "mix_copy", "document.doc_id"))
            .select("document", "mix_order")
            .repartition("mix_order").sortWithinPartitions("mix_order").select("document.*"))
