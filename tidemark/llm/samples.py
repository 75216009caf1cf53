"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, parts: int, part: int) -> Column:
    """True for a fixed share of keys, by the CRC-32 of the key's digits."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def sample_keys(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` keys of each label value, spread evenly by hash.

    Keys are dealt into ``per_label`` buckets and the first of each bucket in
    a second hash order is taken: one aggregation, whatever the input size.
    """
    return (rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
            .groupBy(label, F.pmod(F.xxhash64(key), F.lit(per_label)).alias("bucket"))
            .agg(F.min_by(key, F.xxhash64(key, F.lit(1))).alias(key)).drop("bucket"))
