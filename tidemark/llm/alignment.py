"""Where two tokenizers cut the same text, and which of their tokens overlap.

For each text, a sparse matrix in compressed rows (CSR) says which bytes a token
covers.  The product of one tokenizer's matrix with the other's transpose, row
by row, links the tokens that share bytes.  Bytes where tokens of both end cut
the text into groups; the product over groups links tokens of the same group.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.byte_pairs import PIECES, whole_texts
from tidemark.llm.tokens import ranges, slices
from tidemark.session import cut_lineage

ALIGNED_COLUMNS = ("n_a long, n_b long, n_groups long, n_shared long, groups string, "
                   "links array<struct<a: int, b: int, times: int>>")
MOST_BROADCAST_LINKS = 1_000_000   # rows of 20 bytes


class Csr(NamedTuple):
    """Sparse rows: the columns of row ``i`` are ``columns[first[i]:first[i + 1]]``."""
    first: np.ndarray
    columns: np.ndarray


def intervals(sizes: np.ndarray) -> Csr:
    """Row ``i`` covers the next ``sizes[i]`` columns."""
    return Csr(np.concatenate([[0], np.cumsum(sizes)]), np.arange(sizes.sum()))


def transposed(rows: Csr, columns: int) -> Csr:
    """The transpose; its rows list their columns in ascending order."""
    owners = np.repeat(np.arange(len(rows.first) - 1), np.diff(rows.first))
    counts = np.bincount(rows.columns, minlength=columns)
    return Csr(np.concatenate([[0], np.cumsum(counts)]), owners[np.argsort(rows.columns, kind="stable")])


def row_product(left: Csr, right: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gustavson's product of two 0/1 matrices: every row of ``left`` adds up
    the rows of ``right`` that it names.  Returns the row, column and value of
    each entry that is not zero, in order."""
    sizes = np.diff(right.first)[left.columns]
    columns = right.columns[np.repeat(right.first[left.columns], sizes) + ranges(sizes)]
    rows = np.repeat(np.repeat(np.arange(len(left.first) - 1), np.diff(left.first)), sizes)
    if not len(rows):
        return rows, columns, rows
    same = (rows[1:] == rows[:-1]) & (columns[1:] >= columns[:-1])
    if not np.all(same | (rows[1:] > rows[:-1])):
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
    new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])]))
    return rows[new], columns[new], np.diff(np.append(new, len(rows)))


def product_size(left: Csr, right: Csr) -> np.ndarray:
    """Entries per row of a product in which no two named rows share a column;
    it is counted without being made, as a long group can have very many."""
    total = np.concatenate([[0], np.cumsum(np.diff(right.first)[left.columns])])
    return np.diff(total[left.first])


def printable_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable
    ones stand for themselves, the rest for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(rest)}


class TokenizerPair:
    """A byte-level vocabulary (JSON) and a SentencePiece model, both as file
    contents, with the bytes of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        code = printable_bytes()
        words = json.loads(byte_level)["model"]["vocab"]
        special = {x["content"] for x in json.loads(byte_level)["added_tokens"]}
        ranks = {bytes(code[c] for c in word): i for word, i in words.items() if word not in special}
        # Tokens are numbered in the order of their merges, so numbers serve as ranks.
        self.first = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = []
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            self.bytes_b.append(bytes([int(piece[3:5], 16)]) if self.second.is_byte(i)
                                else piece.replace("▁", " ").encode())
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        # A token's number with what stands behind it in the written groups: a, then b.
        names = [*range(len(self.bytes_a))], [*range(len(self.bytes_b))]
        self.written = np.array([f"{i}{end}" for ids, ends in zip(names, (",|", ",;")) for end in ends for i in ids], object)

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Tokens of a space and the text, or none if either tokenizer alters it."""
        if text:
            a, b = self.first.encode_ordinary(f" {text}"), self.second.encode(text)
            expected = f" {text}".encode()
            if all(b"".join(map(table.__getitem__, ids)) == expected for table, ids in ((self.bytes_a, a), (self.bytes_b, b))):
                return a, b
        return [], []


@lru_cache(maxsize=2)
def tokenizer_pair(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    """One pair per Python process."""
    return TokenizerPair(byte_level, pieces)


def align_slice(texts: list[str], pair: TokenizerPair) -> list[pa.Array]:
    """The aligned columns of some texts; their bytes form one line, on which
    no group or link crosses from text to text."""
    found = [pair.encode(x) for x in texts]
    count_a, count_b = (np.array([len(x[side]) for x in found]) for side in (0, 1))
    a, b = (np.array([i for x in found for i in x[side]], np.int64) for side in (0, 1))
    text_a, text_b = np.repeat(np.arange(len(texts)), count_a), np.repeat(np.arange(len(texts)), count_b)
    bytes_a, bytes_b = intervals(pair.sizes_a[a]), intervals(pair.sizes_b[b])
    left, right, _ = row_product(bytes_a, transposed(bytes_b, len(bytes_b.columns)))

    ends = np.intersect1d(bytes_a.first[1:], bytes_b.first[1:], assume_unique=True)
    group_a, group_b = (np.searchsorted(ends, x.first[1:]) for x in (bytes_a, bytes_b))
    n_groups = np.bincount(text_a[np.searchsorted(group_a, np.arange(len(ends)))], minlength=len(texts))
    in_group = transposed(Csr(np.arange(len(b) + 1), group_b), len(ends))
    shared = product_size(Csr(np.arange(len(a) + 1), group_a), in_group)
    n_shared = np.bincount(text_a, shared, len(texts)).astype(np.int64)

    # Written groups: a token's place counts the tokens before it and, of the other side, those of earlier groups.
    last_a, last_b = (np.append(x[1:] != x[:-1], True)[:len(x)] for x in (group_a, group_b))
    names = np.empty(len(a) + len(b), np.int64)
    names[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + last_a * len(pair.bytes_a)
    names[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = (
        b + last_b * len(pair.bytes_b) + 2 * len(pair.bytes_a))
    cuts = np.concatenate([[0], np.cumsum(count_a + count_b)])
    groups = ["".join(pair.written[names[x:y]].tolist())[:-1] for x, y in zip(cuts[:-1], cuts[1:])]

    # Distinct links per text: 24 bits of text, 20 bits for each token.
    links, times = np.unique(text_a[left] << 40 | a[left] << 20 | b[right], return_counts=True)
    first = np.searchsorted(links, np.arange(len(texts) + 1) << 40).astype(np.int32)
    low = (1 << 20) - 1
    fields = [pa.array(x.astype(np.int32)) for x in (links >> 20 & low, links & low, times)]
    return [*map(pa.array, (count_a, count_b, n_groups, n_shared)), pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(pa.array(first), pa.StructArray.from_arrays(fields, ["a", "b", "times"]))]


def align_tokens(rows: DataFrame, byte_level: bytes, pieces: bytes, text: str = "text") -> DataFrame:
    """Align two tokenizers on every whole text, with a space put before it.

    ``byte_level`` is the content of a byte-level vocabulary (JSON), ``pieces``
    of a SentencePiece model; strings of special tokens are ordinary text.
    Adds the numbers of tokens (``n_a``, ``n_b``), of groups and of token pairs
    that share a group (``n_shared``), the groups as written ids
    (``a1,a2|b1;a3|b2,b3``) and the distinct ``links`` with how often each
    occurs.  Null and empty texts, and texts that a tokenizer does not give
    back byte by byte, have zeros, an empty string and no links.  Input columns
    of these names are replaced.
    """
    added = T.StructType.fromDDL(ALIGNED_COLUMNS)
    kept = [c for c in rows.columns if c not in added.names]
    schema = T.StructType([*(rows.schema[c] for c in kept), *added])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        for batch in slices(batches, text):
            columns = align_slice(whole_texts(batch.column(text)), pair)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=schema.names)

    return rows.mapInArrow(align, schema)


def weigh_links(aligned: DataFrame, most_broadcast: int = MOST_BROADCAST_LINKS) -> DataFrame:
    """Weigh every row's links by how many rows of the corpus hold them.

    ``aligned`` has ``links`` as :func:`align_tokens` gives them.  They are
    replaced by ``n_links`` (all occurrences), ``n_best`` (occurrences of links
    that no other link of the same first token exceeds in rows) and
    ``count_sum`` (rows holding the link, over all occurrences).

    A few links occur in nearly every row.  The most frequent ones, at most
    ``most_broadcast``, are therefore broadcast, and only rarer links are
    joined by shuffle, so that no key is hot.
    """
    rows = cut_lineage(aligned.withColumn("link_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("link_row", F.inline("links"))
    in_rows = links.groupBy("a", "b").agg(F.count("*").alias("rows"))
    of_first = Window.partitionBy("a")    # at most the second vocabulary
    weights = cut_lineage(in_rows.withColumn("best", F.col("rows") == F.max("rows").over(of_first)), "weights")

    power = F.floor(F.log2("rows")).cast("int")
    sizes = weights.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect()    # 63 rows at most
    total, least = 0, 63
    for size in sizes:
        total += size["count"]
        if total > most_broadcast:
            break
        least = size["power"]
    found = links.join(F.broadcast(weights.where(power >= least)), ["a", "b"], "left")
    sums = [F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
            F.sum(F.col("times") * F.col("rows")).alias("count_sum")]
    weighed = found.where("rows IS NOT NULL").groupBy("link_row").agg(*sums)
    if total > most_broadcast:
        rare = found.where("rows IS NULL").drop("rows", "best").join(weights.where(power < least), ["a", "b"])
        weighed = (weighed.unionByName(rare.groupBy("link_row").agg(*sums)).groupBy("link_row")
                   .agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum"))))
    new = ("n_links", "n_best", "count_sum")
    return (rows.drop("links", *new).join(weighed, "link_row", "left").drop("link_row").fillna(0, list(new)))
