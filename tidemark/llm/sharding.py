"""Pack groups of equal texts into shards of equal size, best fit decreasing.

Groups are indivisible and enter, largest first, the shard with the least room
that still takes them.  Only a histogram of group sizes reaches the driver;
groups of one size are interchangeable, so the packing says how many of each
size go where, and every group finds its shard by its rank within its size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

ROWS_PER_BUCKET = 20_000
# Sizes are kept to this many leading bits (within 0.1 %), which bounds the
# histogram to about 500 rows per doubling of size.
SIZE_BITS = 10


def numbered(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in no task more
    than a bucket of them: buckets are counted first, then numbered alone."""
    buckets = max(1, -(-rows.count() // ROWS_PER_BUCKET))
    dealt = rows.withColumn("number_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(key).orderBy("number_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(key, "number_bucket").count()
              .withColumn("number_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    within = Window.partitionBy(key, "number_bucket").orderBy(*order)
    return (dealt.withColumn("number_rank", F.row_number().over(within) - 1).join(starts, [key, "number_bucket"])
            .withColumn(name, F.col("number_start") + F.col("number_rank"))
            .drop("number_bucket", "number_start", "number_rank"))


def pack(sizes: Iterable[tuple[int, int, int]], shards: int | None, capacity: int) -> list[tuple[int, int, int, int]]:
    """Best-fit-decreasing packing of (size class, groups, bytes) rows.

    Returns (size class, first rank, rank after the last, shard).  Room is kept
    in a sorted list.  With a fixed number of shards, groups that fit nowhere
    enter the emptiest; otherwise they open a new shard.
    """
    room = [(capacity, s) for s in range(shards or 0)]
    opened, plan = shards or 0, []
    for kind, groups, total in sorted(sizes, reverse=True):
        size, rank = total / groups, 0
        while rank < groups:
            at = bisect_left(room, (size, -1))
            if at < len(room):
                free, shard = room.pop(at)
                some = min(groups - rank, max(1, int(free // size)))
            elif shards:
                free, shard = room.pop()
                some = 1
            else:
                free, shard, some = max(capacity, size), opened, 1
                opened += 1
            plan.append((kind, rank, rank + some, shard))
            insort(room, (free - some * size, shard))
            rank += some
    return plan


def assign_shards(documents: DataFrame, shards: int | None = 16, capacity: int | None = None) -> DataFrame:
    """Add ``shard`` to every document.

    Documents with equal texts share a shard.  Either the number of shards is
    given, and their sizes come out nearly equal, or a ``capacity`` in bytes,
    and as few shards as best fit decreasing needs are made.  A document weighs
    its UTF-8 bytes plus one; a null text weighs one and equals other nulls.
    A group that is larger than a whole shard cannot stay together: it is dealt
    into pieces of about an eighth of a shard by a hash.  Only such a piece can
    overrun ``capacity``, where single documents take a large part of it.  An
    existing ``shard`` column is replaced, further columns may have any name,
    and an empty table stays empty.
    """
    # Nested, so that no column of the documents meets one of the helpers.
    rows = documents.select(
        F.struct(*(c for c in documents.columns if c != "shard")).alias("document"), F.xxhash64("text").alias("pack_text"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("pack_size"))
    whole = ["pack_text", "pack_size"]
    groups = cut_lineage(rows.groupBy(*whole).agg(F.count("*").alias("copies")), "groups")
    weight = F.col("copies") * F.col("pack_size")
    total = groups.agg(F.sum(weight)).first()[0] or 0
    limit = capacity or -(-total // shards) or 1
    # At most total / limit groups are larger than a shard.
    large = groups.where(weight > limit).select(*whole, F.ceil(weight * 8 / limit).cast("int").alias("pack_pieces"))
    piece = F.pmod(F.xxhash64("document.doc_id", F.lit(3)), F.coalesce("pack_pieces", F.lit(1))).cast("int")
    rows = rows.join(F.broadcast(large), whole, "left").withColumn("pack_piece", piece).drop("pack_pieces")
    pieces = (rows.select(*whole, "pack_piece").join(F.broadcast(large), whole, "left_semi")
              .groupBy(*whole, "pack_piece").agg(F.count("*").alias("copies")))
    units = (groups.join(F.broadcast(large), whole, "left_anti").withColumn("pack_piece", F.lit(0))
             .unionByName(pieces).withColumn("pack_weight", weight))
    drop = F.greatest(F.floor(F.log2("pack_weight")) - (SIZE_BITS - 1), F.lit(0)).cast("int")
    units = cut_lineage(units.withColumn("pack_drop", drop).withColumn("pack_class", F.expr(
        "shiftleft(shiftright(pack_weight, pack_drop), pack_drop)")).drop("pack_drop"), "units")

    # Units of a class count as its largest one where a capacity must hold.
    volume = F.max("pack_weight") * F.count("*") if capacity else F.sum("pack_weight")
    sizes = units.groupBy("pack_class").agg(F.count("*"), volume).collect()
    plan = documents.sparkSession.createDataFrame(
        pack([tuple(r) for r in sizes], None if capacity else shards, limit),
        "pack_class long, pack_from long, pack_to long, shard int")
    ranked = numbered(units, "pack_class", [*whole, "pack_piece"], "pack_rank")
    placed = (ranked.join(F.broadcast(plan), "pack_class").where("pack_rank >= pack_from AND pack_rank < pack_to")
              .select(*whole, "pack_piece", "shard"))
    return rows.join(placed, [*whole, "pack_piece"]).select("document.*", "shard")
