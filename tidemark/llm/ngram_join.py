"""Jaccard similarity join of documents on word shingles, without lost links.

A document is the set of its distinct shingles.  The set is hashed into groups,
and the number of shingles in each group makes it a point.  Two sets can share
at most the sum of the smaller coordinates of their points, so a tree of boxes
over the points finds those that may be similar enough, and their texts decide.

Points of this kind are too high-dimensional for one tree over a corpus, so
points are first routed to where they can have a neighbour.  If two sets differ
in at most ``d`` shingles and their shingles are dealt into more than ``d``
parts, then at least one part is equal; sets meet under the contents of their
parts.  This misses no pair, and common passages alone do not bring documents
together.

Copies and near copies come in groups of any size.  Equal sets are merged at
the start; then each set is verified against its closest meeting partner.  Sets
that this leaves in different components ask for a few of their closest partners
in other components; a set with more of them asks again for many more, until none
is left.  So a group of copies brings about links in proportion to its size, and
still no pair is lost.  A link inside a component would not change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.runs import blocks_of_pairs, bounds, by_group, small_enough, whole_groups
from tidemark.llm.tokens import mix, ranges, shingle_sets, slices, text_bytes
from tidemark.session import cut_lineage

MOST_GROUPS = 1024  # coordinates of a count vector, but for sets of over 64 times as many
FEW_GROUPS = 256    # up to here, a vector has four coordinates for each shingle
LEAF = 32           # points in a leaf of the tree
CLASS_RATIO = 1.5   # growth of the size classes
FIRST_PARTNERS = 16 # closest partners that a set asks for at first
MORE_PARTNERS = 16  # growth of that number each time


def size_classes(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(class, parts, spare parts) of the size classes in which a set of ``size`` shingles
    can meet a similar one: its own, and the next ones as far as larger partners reach.

    Spare parts are those beyond the need.  There are about twice as many as
    the smallest set of the class is expected to leave empty, so that nearly
    every set can leave out its empty parts, which would meet all others."""
    own = int(math.log(size) / math.log(CLASS_RATIO) + 1e-9)
    found, number = [], own
    while number == own or size * 100 / percent >= CLASS_RATIO ** number - 1e-6:
        least, most = CLASS_RATIO ** number, CLASS_RATIO ** (number + 1)
        differ = int(2 * most * (100 - percent) / (100 + percent) + 1e-6)
        spare = 3 + int(2 * (differ + 1) * math.exp(-least * percent / 100 / (differ + 1)))
        found.append((number, differ + 1 + spare, spare))
        number += 1
    return found


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys under which a sorted set meets every set that is similar enough."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    keys = []
    for number, parts, spare in size_classes(len(shingles), percent):
        edges = (np.arange(1, parts, dtype=np.float64) * (2.0 ** 64 / parts)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        key = mix(mix(sums[cuts[1:]] - sums[cuts[:-1]]) + np.arange(parts, dtype=np.uint64) + np.uint64(number << 32))
        full = cuts[1:] > cuts[:-1]
        # With few empty parts, a full one is equal too.
        keys.append(key if parts - full.sum() > spare else key[full])
    return np.concatenate(keys).view(np.int64)


def count_vector(shingles: np.ndarray) -> bytes:
    """How many shingles of a set fall into each group, one byte for each.

    The number of groups is a power of two that grows with the set, so that
    unlike sets seldom fill the same groups, and short texts have short vectors.
    A group holds 64 shingles on average at most, so a byte is enough."""
    size = len(shingles)
    groups = 1 << math.ceil(math.log2(max(8, min(4 * size, FEW_GROUPS), min(size / 2, MOST_GROUPS), size / 64)))
    return np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.uint8).tobytes()


def as_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count vectors that lie one after the other, as rows of the narrowest
    one's width: groups that are equal modulo that width are added up."""
    width = int(np.diff(offsets).min())
    parts = data[offsets[0]:offsets[-1]].reshape(-1, width).astype(np.uint32)
    return np.add.reduceat(parts, (offsets[:-1] - offsets[0]) // width)


def describe_sets(documents: DataFrame, words: int) -> DataFrame:
    """Per document: size, fingerprint and count vector of its shingle set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, prints, counts = [], [], []
            for one in shingle_sets(batch.column("text"), words):
                sizes.append(len(one))
                prints.append(int(mix(one * np.uint64(0xD6E8FEB86659FD93)).sum().view(np.int64)) if len(one) else 0)
                counts.append(count_vector(one) if len(one) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                 pa.array(counts, pa.binary())], names=["doc_id", "n_shingles", "print", "counts"])

    return documents.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, print long, counts binary")


def meeting_keys(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows (key, id): the keys under which each document's set meets others."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys = [part_keys(one, percent) if len(one) else np.zeros(0, np.int64)
                    for one in shingle_sets(batch.column("text"), words)]
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(ids)], names=["key", "id"])

    return documents.select("doc_id", "text").mapInArrow(find, "key long, id long")


def meetings(keys: DataFrame) -> DataFrame:
    """Rows (key, id, first) for keys under which several sets meet; ``first``
    is the least of their ids.  Streams over sorted keys in constant memory."""
    rows = keys.repartition("key").sortWithinPartitions("key", "id")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key0, first0, told = None, None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            key, ids = (batch.column(c).to_numpy() for c in ("key", "id"))
            edge = bounds(key)
            lengths, heads = np.diff(edge), ids[edge[:-1]].copy()
            extra = []
            if key[0] == key0:
                heads[0] = first0
                if not told:
                    extra = [(key0, first0, first0)]
            else:
                told = False
            first = np.repeat(heads, lengths)
            several = np.repeat(lengths > 1, lengths)
            if key[0] == key0:
                several[:lengths[0]] = True
            told = bool(several[-1])
            key0, first0 = key[-1], heads[-1]
            more = np.array(extra, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([more[:, i], x[several]])) for i, x in enumerate((key, ids, first))],
                names=["key", "id", "first"])

    return rows.mapInArrow(find, "key long, id long, first long")


def shares_enough(a: np.ndarray, b: np.ndarray, shared: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` that share so much are similar."""
    return 100 * shared >= percent * (a + b - shared)


def tree_pairs(points: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of count vectors that may be similar, by a packed R-tree, and the
    most shingles that each pair can share.

    Points are packed by size and leading coordinates into leaves with an
    upper corner; a leaf is opened only if the summed minima of the query and
    that corner could suffice for its smallest set.
    """
    order = np.lexsort((points[:, 1], points[:, 0], sizes))
    points, sizes = points[order], sizes[order]
    starts = np.arange(0, len(points), LEAF)
    corners, least = np.maximum.reduceat(points, starts), sizes[starts]
    left, right, most = [], [], []
    for i in range(len(points)):
        later = np.arange(i // LEAF, len(starts))
        later = later[100 * sizes[i] >= percent * least[later]]
        shared = np.minimum(corners[later], points[i]).sum(1, dtype=np.int64)
        for leaf in later[shares_enough(sizes[i], least[later], np.minimum(shared, sizes[i]), percent)]:
            at = np.arange(max(i + 1, starts[leaf]), min(starts[leaf] + LEAF, len(points)))
            shared = np.minimum(points[at], points[i]).sum(1, dtype=np.int64)
            near = shares_enough(sizes[i], sizes[at], shared, percent)
            left.append(np.full(near.sum(), i))
            right.append(at[near])
            most.append(shared[near])
    left, right, most = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (left, right, most))
    return order[left], order[right], most


def may_be_similar(pairs: DataFrame, vectors: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose count vectors allow enough shared shingles."""
    both = pairs
    for side in ("a", "b"):
        both = both.join(vectors.select(F.col("id").alias(side), F.col("size").alias(f"size_{side}"),
                                        F.col("counts").alias(f"counts_{side}")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [int(as_points(np.frombuffer(x + y, np.uint8), np.array([0, len(x), len(x) + len(y)])).min(0).sum())
                      for x, y in zip(batch.column("counts_a").to_pylist(), batch.column("counts_b").to_pylist())]
            near = shares_enough(batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy(),
                                 np.array(shared, np.int64), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return both.mapInArrow(compare, "a long, b long")


def closest_partners(left: np.ndarray, right: np.ndarray, apart: np.ndarray, asking: np.ndarray,
                     partners: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the pairs are among the ``partners`` closest of an asking end,
    and which ends have more than that."""
    ends, pair = np.concatenate([left, right]), np.tile(np.arange(len(left)), 2)
    wanted = asking[ends]
    ends, pair = ends[wanted], pair[wanted]
    order = np.lexsort((pair, apart[pair], ends))
    ends, pair = ends[order], pair[order]
    place = ranges(np.diff(bounds(ends))) if len(ends) else ends
    return np.unique(pair[place < partners]), np.unique(ends[place >= partners])


def open_pairs(met: DataFrame, vectors: DataFrame, percent: int, partners: int) -> DataFrame:
    """Pairs of sets that meet, lie in different components and may be similar
    by their counts: for each asking set, its closest ``partners`` under a key.
    ``met``: key, id, component, asks; ``vectors``: id, size, counts.

    Returns (a, b, part_a, part_b, apart, more): the sets, their components,
    the least number of shingles in which they differ, and 0.  A set that has
    further partners is named once, as ``a`` alone, with 1."""
    names = ["a", "b", "part_a", "part_b", "apart", "more"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in whole_groups(batches, "group_id"):
            group, ids, part, sizes, own, low, high = (
                chunk.column(c).to_numpy() for c in
                ("group_id", "id", "component", "size", "own_block", "left_block", "right_block"))
            asks = chunk.column("asks").to_numpy()
            data, offsets = text_bytes(chunk.column("counts").cast(pa.large_binary()).combine_chunks())
            edge = bounds(group)
            found = []
            for a, b in zip(edge[:-1], edge[1:]):
                if (part[a:b] == part[a]).all() or not asks[a:b].any():
                    continue
                i, j, shared = tree_pairs(as_points(data, offsets[a:b + 1]), sizes[a:b], percent)
                i, j = i + a, j + a
                open_ = (part[i] != part[j]) & ((low[i] == high[i]) | (own[i] != own[j]))
                i, j, shared = i[open_], j[open_], shared[open_]
                apart = sizes[i] + sizes[j] - 2 * shared
                kept, more = closest_partners(i, j, apart, asks, partners)
                i, j, apart = i[kept], j[kept], apart[kept]
                i, j = np.where(ids[i] < ids[j], i, j), np.where(ids[i] < ids[j], j, i)
                none = np.zeros(len(more), np.int64)
                found += [np.stack([ids[i], ids[j], part[i], part[j], apart, np.zeros(len(i), np.int64)]),
                          np.stack([ids[more], none, none, none, none, none + 1])]
            pairs = np.unique(np.concatenate([np.zeros((6, 0), np.int64), *found], axis=1), axis=1)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, pairs)), names=names)

    # Vectors join last, so that they are shuffled once for each meeting.
    # A pair can meet at different widths, which bound its difference differently.
    dealt = blocks_of_pairs(met, "key", "id").drop("key").join(vectors, "id")
    return (by_group(dealt).mapInArrow(search, ", ".join(f"{c} long" for c in names))
            .groupBy("a", "b", "part_a", "part_b", "more").agg(F.max("apart").alias("apart")))


def verified(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose texts are similar enough."""
    pairs = cut_lineage(pairs, "pairs")
    needed = small_enough(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = (documents.select("doc_id", "text").join(needed, "doc_id", "left_semi")
             .groupBy("doc_id").agg(F.min("text").alias("text")))
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            similar = []
            for x, y in zip(shingle_sets(batch.column("text"), words), shingle_sets(batch.column("other"), words)):
                every = np.sort(np.concatenate([x, y]))
                shared = int((every[1:] == every[:-1]).sum())
                similar.append(bool(shares_enough(len(x), len(y), shared, percent)))
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    return both.mapInArrow(compare, "a long, b long")


def open_meetings(met: DataFrame, near: DataFrame, asking: DataFrame | None) -> DataFrame:
    """Rows (key, id, component, asks) of the keys under which an asking set (any
    set, if ``asking`` is None) meets sets of other components.

    Components only grow and the asking sets only become fewer, so a key that is
    left out once need not be looked at again."""
    rows = met.select("key", "id")
    if asking is None:
        rows = rows.withColumn("asks", F.lit(True))
    else:
        asked = rows.join(asking, "id", "left_semi").select("key").distinct()
        rows = (rows.join(asked, "key", "left_semi").join(asking.withColumn("asks", F.lit(True)), "id", "left")
                .fillna(False, ["asks"]))
    placed = cut_lineage(rows.join(near, "id", "left").select(
        "key", "id", F.coalesce("component_id", "id").alias("component"), "asks"), "placed")
    mixed = (placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least < most").select("key"))
    return cut_lineage(placed.join(mixed, "key"), "open-meetings")


def _remaining_links(met: DataFrame, near: DataFrame, vectors: DataFrame, documents: DataFrame,
                     words: int, percent: int) -> DataFrame:
    """Links (a, b) that join the components ``near`` (id, component_id) of
    sets that meet (key, id), until no similar pair lies in two of them."""
    partners, asking, tried, links = FIRST_PARTNERS, None, None, []
    while True:
        met = open_meetings(met, near, asking)
        found = cut_lineage(open_pairs(met, vectors, percent, partners), "open-pairs")
        asking = found.where("more = 1").select(F.col("a").alias("id")).distinct()
        pairs = found.where("more = 0").drop("more")
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        # The closest pair of two components likely joins them and settles the rest.
        best = (pairs.groupBy(F.least("part_a", "part_b"), F.greatest("part_a", "part_b"))
                .agg(F.min(F.struct("apart", "a", "b")).alias("pair")).select("pair.a", "pair.b"))
        links.append(cut_lineage(verified(best, documents, words, percent), "links"))
        joined = cut_lineage(connected_components(
            links[-1].join(pairs, ["a", "b"]).select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))), "joined")
        rest = pairs
        for side in ("a", "b"):
            rest = (rest.join(joined.select(F.col("id").alias(f"part_{side}"), F.col("component_id").alias(f"now_{side}")),
                              f"part_{side}", "left").withColumn(f"now_{side}", F.coalesce(f"now_{side}", f"part_{side}")))
        rest = rest.where("now_a <> now_b").select("a", "b").join(best, ["a", "b"], "left_anti")
        links.append(cut_lineage(verified(rest, documents, words, percent), "links"))
        every = reduce(DataFrame.unionByName, links)
        if asking.isEmpty():
            return every
        tried = pairs.select("a", "b") if tried is None else tried.unionByName(pairs.select("a", "b"))
        ties = near.select(F.col("id").alias("a"), F.col("component_id").alias("b")).unionByName(every)
        near, partners = cut_lineage(connected_components(ties), "near"), partners * MORE_PARTNERS


def link_by_ngrams(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by the similarity of their sets of ``words``-word shingles.

    Takes (doc_id, text); returns one row per input row with ``n_shingles``
    and ``component_id``, the least doc_id reachable over pairs with
    100 * intersection >= percent * union.  Texts with fewer words are one
    shingle; null and blank texts have none and link with nothing.  A null
    doc_id keeps a null component.  Repeated rows return repeated rows; if an
    id has several texts, its component joins those of all of them, and its
    least text stands for it in comparisons.
    """
    described = cut_lineage(describe_sets(documents, words), "sets")
    usable = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    merged = usable.groupBy("n_shingles", "print").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    # Only repeated sets need to look up their first copy; a set of very many copies is not dealt by its content then.
    repeated = small_enough(merged.where("copies > 1").drop("copies"))
    copies = usable.select("doc_id", "n_shingles", "print").join(repeated, ["n_shingles", "print"], "left")
    copies = cut_lineage(copies.select(F.col("doc_id").alias("a"), F.coalesce("id", "doc_id").alias("b")).distinct(), "copies")
    distinct = small_enough(copies.where("a = b").select(F.col("a").alias("doc_id")))
    vectors = (usable.join(distinct, "doc_id", "left_semi").dropDuplicates(["doc_id"])
               .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "counts"))

    met = cut_lineage(meetings(meeting_keys(documents.join(distinct, "doc_id", "left_semi"), words, percent)), "meetings")
    closest = (met.where("id <> first").groupBy("id", "first").count()
               .groupBy("id").agg(F.max_by("first", "count").alias("b")).select(F.col("id").alias("a"), "b"))
    links = cut_lineage(verified(may_be_similar(closest, vectors, percent), documents, words, percent), "links")
    near = cut_lineage(connected_components(links), "near")

    links = links.unionByName(_remaining_links(met, near, vectors, documents, words, percent))
    groups = connected_components(links.unionByName(copies))
    return (described.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
