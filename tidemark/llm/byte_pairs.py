"""Byte-level BPE as a finite-state transducer, and its decoder.

A token sequence is the encoding of its bytes exactly when every two tokens
next to each other stay apart if they are merged on their own.  A machine can
therefore read a text from left to right and write the longest token that may
follow the one before.  Where none may, it takes back that one and tries a
shorter one.  At most one token can end at each byte, so a place that led
nowhere is never tried again, and the work grows with the text alone.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.tokens import slices

# Pieces of a text that are encoded separately: the usual split of byte-level vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pairs and pieces remembered; beyond that they are forgotten and worked out again.
MOST_REMEMBERED = 200_000
LONGEST_REMEMBERED = 64   # characters of a remembered piece
DECODED_AT_ONCE = 4096    # tokens per step of the streaming decoder


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and ranks from the lines ``<base64 token> <rank>``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines.splitlines()))}


class PairTransducer:
    """Encodes pieces of text by the merge ranks of a vocabulary that holds
    every single byte."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.unfinished = {token[:n] for token in ranks for n in range(1, len(token))}
        self.known: dict[tuple[int, int], bool] = {}
        self.made_of: dict[int, tuple[int, int]] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.split = regex.compile(PIECES).findall

    def merge(self, data: bytes, below: int | None = None) -> list[bytes]:
        """Merge the pair of least rank, the leftmost of equals, until none (of a rank ``below``) is left."""
        parts, none = [data[i:i + 1] for i in range(len(data))], len(self.ranks) if below is None else below
        pairs = [self.ranks.get(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) < none:
            at = pairs.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = self.ranks.get(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = self.ranks.get(parts[at] + parts[at + 1], none)
        return parts

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``; a token that no merge makes is its own half."""
        found = self.made_of.get(token)
        if found is None:
            parts = self.merge(self.tokens[token], token)
            found = self.made_of[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else (token, token)
        return found

    def may_follow(self, last: int, token: int) -> bool:
        """Whether ``token`` can stand behind ``last`` (-1: at the start).

        Merges are undone from the latest one; the tokens stay apart if at no
        time an earlier merge would have joined what lies on their two sides.
        """
        found = self.known.get((last, token))
        if found is None:
            if len(self.known) >= MOST_REMEMBERED:
                self.known.clear()
            found = self.known[last, token] = self._stay_apart(last, token)
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        if len(self.tokens[right]) > 1 and self.halves(right)[0] == right:
            return False    # merges never lead to this token
        if left < 0:
            return True
        limit = len(self.ranks)
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], limit) < limit:
                return False
            before, after = self.halves(left)[1], self.halves(right)[0]
            if before != left and (left > right or after == right):
                limit, left = left, before
            elif after != right:
                limit, right = right + 1, after    # of equal merges, the left one came first
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one piece, in time linear in its length."""
        ranks, unfinished, known = self.ranks.get, self.unfinished, self.known.get
        size, out, ends, left = len(piece), [-1], [0], set()    # left: places that lead nowhere
        at, end = 0, 0
        while at < size:
            if end == at:    # a new place: the longest token first
                end += 1
                while end < size and piece[at:end] in unfinished:
                    end += 1
            before = out[-1]
            while end > at:
                if (token := ranks(piece[at:end])) is not None and end not in left:
                    follows = known((before, token))
                    if self.may_follow(before, token) if follows is None else follows:
                        out.append(token)
                        ends.append(end)
                        at = end
                        break
                end -= 1
            else:    # back to the token before, which must be shorter
                left.add(at)
                out.pop()
                end, at = ends.pop() - 1, ends[-1]
        return out[1:]

    def encode(self, text: str) -> list[int]:
        """Tokens of a whole text.  A piece that is itself a token stays whole."""
        out: list[int] = []
        for piece in self.split(text):
            tokens = self.pieces.get(piece)
            if tokens is None:
                data = piece.encode()
                whole = self.ranks.get(data)
                tokens = tuple(self.encode_piece(data)) if whole is None else (whole,)
                if len(piece) <= LONGEST_REMEMBERED:
                    if len(self.pieces) >= MOST_REMEMBERED:
                        self.pieces.clear()
                    self.pieces[piece] = tokens
            out += tokens
        return out


def streamed_text(table: dict[int, bytes], tokens: Iterable[int]) -> Iterator[str]:
    """Text of a token stream, chunk by chunk, by a table of the tokens' bytes.

    A character cut by the end of a chunk waits for its other bytes.  Bytes
    that are no UTF-8 become U+FFFD, and so do unknown tokens.
    """
    utf8, tokens = codecs.getincrementaldecoder("utf-8")("replace"), iter(tokens)
    while some := list(islice(tokens, DECODED_AT_ONCE)):
        yield utf8.decode(b"".join([table.get(x, b"\xff") for x in some]))
    yield utf8.decode(b"", True)


@lru_cache(maxsize=2)
def transducer(lines: bytes) -> PairTransducer:
    """The transducer of a vocabulary file; one per Python process, so that
    what it has worked out serves all tasks."""
    return PairTransducer(read_ranks(lines))


@lru_cache(maxsize=2)
def token_bytes(lines: bytes) -> dict[int, bytes]:
    """The bytes of every token; all that decoding needs."""
    return {rank: token for token, rank in read_ranks(lines).items()}


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file; some hundred thousand lines at most, so it travels with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def whole_texts(column: pa.Array) -> list[str]:
    """Texts as Python strings: null is empty, bytes that are no UTF-8 are U+FFFD."""
    return [(x or b"").decode("utf-8", "replace") for x in column.cast(pa.binary()).to_pylist()]


def _kept(rows: DataFrame, new: str) -> list[str]:
    return [c for c in rows.columns if c != new]


def encode_texts(rows: DataFrame, vocabulary: bytes, text: str = "text", tokens: str = "token_ids") -> DataFrame:
    """Add the tokens of every whole text as ``array<int>``.

    ``vocabulary`` holds the lines of a rank file.  Strings of special tokens
    are ordinary text.  Null and empty texts have no tokens.  An input column
    named like the new one is replaced.
    """
    kept = _kept(rows, tokens)
    schema = T.StructType([*(rows.schema[c] for c in kept), T.StructField(tokens, T.ArrayType(T.IntegerType(), False))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(vocabulary)
        for batch in slices(batches, text):
            found = [np.array(machine.encode(x), np.int32) for x in whole_texts(batch.column(text))]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), column], names=[*kept, tokens])

    return rows.mapInArrow(encode, schema)


def decode_tokens(rows: DataFrame, vocabulary: bytes, tokens: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each row's tokens stand for.  Rows without tokens,
    null included, have an empty one.  An input column named like the new one
    is replaced."""
    kept = _kept(rows, text)
    schema = T.StructType([*(rows.schema[c] for c in kept), T.StructField(text, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(vocabulary)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                ids = row.column(tokens)[0].values
                found = "".join(streamed_text(table, [] if ids is None else ids.to_numpy(zero_copy_only=False).tolist()))
                yield pa.RecordBatch.from_arrays([*(row.column(c) for c in kept), pa.array([found])], names=[*kept, text])

    return rows.mapInArrow(decode, schema)
