"""Find benchmark items in documents by greedy string tiling.

An item has leaked into a document if non-overlapping stretches of common
words cover enough of the item, in whatever order they stand there.  Hashes of
``words`` words in a row seed the matches; matches grow along their diagonal,
and the longest free one is marked again and again.

Documents are read once and never shuffled.  Benchmarks larger than
``BLOCK_WORDS`` words are held against the documents in blocks of items.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tokens import ranges, shingles, slices, split_words

BLOCK_WORDS = 2_000_000   # words of the items that are broadcast at once
LEAST_WORDS = 3           # shorter items are everyday phrases and are not searched

# Words are runs of ASCII letters, digits and multi-byte characters, so that
# punctuation added to or lost from a passage does not hide it.  Characters of
# scripts without spaces are words of their own.
SEPARATOR = np.ones(256, dtype=bool)
SEPARATOR[48:58] = SEPARATOR[65:91] = SEPARATOR[97:123] = SEPARATOR[128:] = False


class Items(NamedTuple):
    """Seeds of a block of items, sorted by hash."""
    seeds: np.ndarray     # seed hashes
    item: np.ndarray      # item number of each seed
    place: np.ndarray     # first word of each seed within its item
    length: np.ndarray    # words of each item
    ids: pa.Array         # item ids
    words: int            # words of a seed


class Leak(NamedTuple):
    """One item found in a document."""
    item: int
    coverage: float
    tiles: list[tuple[int, int, int]]   # first word in document, in item, words


def seed_items(ids: pa.Array, texts: pa.Array, words: int, whole: bool = False) -> Items:
    """Index the seeds of the items that have ``words`` words or more; if
    ``whole``, only of those that are one seed."""
    split = split_words(texts, SEPARATOR, True)
    seeds, first, starts = shingles(split, words)
    length = np.diff(split.first)
    item = np.repeat(np.arange(len(length)), np.diff(first))
    order = np.argsort(seeds, kind="stable")
    size = length[item[order]]
    order = order[size == words if whole else size >= words]
    return Items(seeds[order], item[order], (starts - split.first[item])[order], length, ids, words)


def tile(at: np.ndarray, place: np.ndarray, words: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences from their common seeds.

    ``at`` and ``place`` are the seeds' positions in document and item.  Returns
    tiles (document word, item word, length), longest first; none overlap.
    """
    order = np.lexsort((at, at - place))
    at, place = at[order], place[order]
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(place) != 1)) + 1
    starts = np.concatenate([[0], breaks])
    lengths = np.diff(np.concatenate([starts, [len(at)]])) + words - 1
    heap = [(-int(n), int(at[s]), int(place[s])) for s, n in zip(starts, lengths)]
    heapq.heapify(heap)
    in_text: set[int] = set()
    in_item: set[int] = set()
    tiles = []
    while heap:
        length, a, b = heapq.heappop(heap)
        free = [a + i not in in_text and b + i not in in_item for i in range(-length)]
        if all(free):
            tiles.append((a, b, -length))
            in_text.update(range(a, a - length))
            in_item.update(range(b, b - length))
            continue
        run = 0
        for i, ok in enumerate([*free, False]):
            if ok:
                run += 1
            else:
                if run >= words:
                    heapq.heappush(heap, (-run, a + i - run, b + i - run))
                run = 0
    return tiles


def leaks(texts: pa.Array, items: Items, coverage: float) -> list[list[Leak]]:
    """For each text, the items covered to at least ``coverage``."""
    found: list[list[Leak]] = [[] for _ in range(len(texts))]
    split = split_words(texts, SEPARATOR, True)
    words = items.words
    seeds, _, starts = shingles(split, words)
    low = np.searchsorted(items.seeds, seeds, "left")
    hit = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == seeds)
    if not len(hit):
        return found
    low = low[hit]
    number = np.searchsorted(items.seeds, seeds[hit], "right") - low
    match = np.repeat(low, number) + ranges(number)
    word = np.repeat(starts[hit], number)
    row = np.searchsorted(split.first, word, "right") - 1
    item = items.item[match]
    order = np.lexsort((item, row))
    row, item, word, place = row[order], item[order], word[order], items.place[match[order]]
    edges = np.concatenate([[0], np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0)) + 1, [len(row)]])
    for a, b in zip(edges[:-1], edges[1:]):
        length = int(items.length[item[a]])
        # Seeds cover at most their distinct places widened to whole seeds.
        if (len(np.unique(place[a:b])) * words) < coverage * length:
            continue
        tiles = tile(word[a:b] - split.first[row[a]], place[a:b], words)
        covered = sum(t[2] for t in tiles) / length
        if covered >= coverage:
            found[row[a]].append(Leak(int(item[a]), covered, tiles))
    return found


def item_blocks(benchmark: DataFrame, words: int) -> Iterator[Items]:
    """The items' seeds, in blocks of a bounded number of words.  Items shorter
    than a seed, of ``LEAST_WORDS`` words at least, come by their length."""
    usable = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text")
    # A word and its separator take two bytes at least.
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / 2 / BLOCK_WORDS))
    for block in range(blocks):
        part = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if part.num_rows:
            columns = [part.column(c).combine_chunks() for c in ("item_id", "text")]
            for width in range(min(LEAST_WORDS, words), words + 1):
                items = seed_items(*columns, width, whole=width < words)
                if len(items.seeds):
                    yield items


LEAK_COLUMNS = (
    "coverage double, longest_tile int, tiles array<struct<document_word: int, item_word: int, words: int>>")


def find_leaks(documents: DataFrame, benchmark: DataFrame, words: int = 5, coverage: float = 0.5) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``documents``: (doc_id, text); ``benchmark``: (item_id, text).  Returns
    doc_id, item_id, ``coverage`` (share of the item's words that tiles cover),
    the longest tile and all tiles.  Null and empty texts on either side match
    nothing, nor do items of one or two words; items of fewer than ``words``
    words are found where all of them stand together.  Repeated rows give
    repeated rows.
    """
    schema = T.StructType([documents.schema["doc_id"], benchmark.schema["item_id"], *T.StructType.fromDDL(LEAK_COLUMNS)])
    rows = documents.select("doc_id", "text")

    def search(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = [(i, x) for i, row in enumerate(leaks(batch.column("text"), items, coverage)) for x in row]
                if found:
                    tiles = [[dict(zip(("document_word", "item_word", "words"), t)) for t in x.tiles] for _, x in found]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array([i for i, _ in found])),
                         items.ids.take(pa.array([x.item for _, x in found])),
                         pa.array([x.coverage for _, x in found]),
                         pa.array([x.tiles[0][2] for _, x in found], pa.int32()),
                         pa.array(tiles, pa.list_(pa.struct([(n, pa.int32()) for n in ("document_word", "item_word", "words")])))],
                        names=schema.names)
        return run

    found = documents.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, words):
        found = found.unionByName(rows.mapInArrow(search(items), schema))
    return found


def remove_leaked(documents: DataFrame, benchmark: DataFrame, words: int = 5, coverage: float = 0.5) -> DataFrame:
    """The rows of ``documents`` in which no benchmark item is found, with all
    their columns.  Other cases are as in :func:`find_leaks`."""
    def keep(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                yield batch.filter(pa.array([not x for x in leaks(batch.column("text"), items, coverage)]))
        return run

    for items in item_blocks(benchmark, words):
        documents = documents.mapInArrow(keep(items), documents.schema)
    return documents
