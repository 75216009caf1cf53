"""Comparing the rows of a key with each other, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

# Most rows of one key in a block; two blocks meet in a task at a time.
BLOCK_ROWS = 2048


# Ids are broadcast up to this many rows (about 16 bytes each).
BROADCAST_IDS = 1_000_000


def small_enough(ids: DataFrame) -> DataFrame:
    """Stage a table of ids and mark it for broadcast if it is small, so that
    texts joined to it need not be shuffled.  Larger ones join by shuffle."""
    ids = cut_lineage(ids, "ids")
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids


def blocks_of_pairs(rows: DataFrame, key: str, row_id: str) -> DataFrame:
    """Deal the rows of every key into groups in which each pair of its rows
    meets at least once.

    Keys of up to ``BLOCK_ROWS`` rows form one group.  Larger ones are dealt
    into blocks by a hash of ``row_id``, and each pair of blocks forms a group
    of its own, so that a hot key becomes many tasks of equal size.  Adds
    ``group_id``, ``own_block``, ``left_block`` and ``right_block``.  Keys with
    a single row are dropped.
    """
    sizes = rows.groupBy(key).count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    return (rows.join(sizes, key)
            .withColumn("blocks", blocks).drop("count")
            .withColumn("own_block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("left_block", F.least("own_block", "other"))
            .withColumn("right_block", F.greatest("own_block", "other"))
            .withColumn("group_id", F.xxhash64(key, "left_block", "right_block"))
            .drop("blocks", "other"))


def by_group(dealt: DataFrame) -> DataFrame:
    """Bring each group to one task, its rows one after the other."""
    return dealt.repartition("group_id").sortWithinPartitions("group_id")


def block_pairs(rows: DataFrame, key: str, row_id: str) -> DataFrame:
    """:func:`blocks_of_pairs`, brought together by :func:`by_group`."""
    return by_group(blocks_of_pairs(rows, key, row_id))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Chunks of sorted batches that never cut a run of equal ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            cut = int(changes[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def bounds(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys, and the length at the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
