"""Near-duplicate embedding vectors by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes form a hash per table.
Vectors of one label that share a hash in any table are compared exactly; a
pair is counted only in the first table that brings it together.  With the
default tables, a pair right at a cosine of 0.93 is met with a chance of 99.8 %,
closer pairs almost surely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.runs import block_pairs, bounds, whole_groups
from tidemark.session import cut_lineage


def signatures(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """Sign hashes of unit vectors, one column per table."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (signs * (1 << np.arange(bits))).sum(2).astype(np.int32)


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as unit rows in double precision."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def _add_signatures(tables: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(x) for x in batch.column("embedding")])
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                found = signatures(_vectors(part.column("embedding")), tables, bits)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(found), pa.list_(pa.int32()))], names=[*part.schema.names, "hashes"])
    return run


def _link_groups(cosine: float):
    """Per group: the links each vector has there for the first time, and a
    neighbour-reachable vector that stands for its links in components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in whole_groups(batches, "group_id"):
            group, ids, copies, turn, own, low, high = (
                chunk.column(c).to_numpy() for c in
                ("group_id", "id", "copies", "turn", "own_block", "left_block", "right_block"))
            edge = bounds(group)
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for a, b in zip(edge[:-1], edge[1:]):
                part = chunk.slice(a, b - a)
                vectors = _vectors(part.column("embedding"))
                linked = vectors @ vectors.T >= cosine
                np.fill_diagonal(linked, False)
                if low[a] != high[a]:   # pairs within a block have a group of their own
                    linked &= own[a:b, None] != own[None, a:b]
                if not linked.any():
                    continue
                hashes = np.array(part.column("hashes").to_pylist(), np.int32)[:, :turn[a]]
                least = np.arange(b - a)
                while True:
                    near = np.minimum(least, np.where(linked, least[None, :], b - a).min(1))
                    near = near[near]
                    if (near == least).all():
                        break
                    least = near
                i, j = np.nonzero(linked)
                for at in range(0, len(i), 1 << 20):
                    cut = slice(at, at + (1 << 20))
                    fresh = ~(hashes[i[cut]] == hashes[j[cut]]).any(1)
                    linked[i[cut][~fresh], j[cut][~fresh]] = False
                out.append((ids[a:b], linked @ copies[a:b], ids[a:b][least]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                                 names=["id", "links", "near"])
    return run


def link_embeddings(embeddings: DataFrame, cosine: float = 0.93, tables: int = 20, bits: int = 10) -> DataFrame:
    """Link vectors of the same label with at least the given cosine.

    Takes (vec_id, embedding, label) and returns a row per input row: vec_id,
    ``n_links`` (other vectors linked directly), ``component_id`` (least vec_id
    reachable over links) and ``kept`` (vec_id = component_id).  Vectors that
    are null, empty, zero or hold null or non-finite values, and those with a
    null label, link with nothing; so do vectors of different lengths.  Equal
    vectors are compared once for all their copies.
    """
    rows = embeddings.select("vec_id", "embedding", "label")
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    valid = rows.where(F.col("label").isNotNull() & fine & F.exists("embedding", lambda x: x != 0))
    classes = cut_lineage(valid.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    hashed = classes.mapInArrow(_add_signatures(tables, bits),
                                "label int, embedding array<float>, id long, copies long, hashes array<int>")
    dealt = (hashed.select("*", F.posexplode("hashes").alias("turn", "hash"))
             .withColumn("key", F.xxhash64("label", F.size("embedding"), "turn", "hash")).drop("hash", "label"))
    found = cut_lineage(block_pairs(dealt, "key", "id").mapInArrow(
        _link_groups(cosine), "id long, links long, near long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    facts = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups, "id", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    linked = valid.join(facts, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = (rows.where(~F.coalesce(F.col("label").isNotNull() & fine & F.exists("embedding", lambda x: x != 0), F.lit(False)))
             .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
