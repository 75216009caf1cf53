"""Vectorised word splitting and hashing over Arrow string columns.

Texts stay UTF-8 bytes in one NumPy array for a whole slice of rows, so no
Python object is made per word.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; bounds the memory of the NumPy temporaries.
# A single longer text forms a slice of its own.
SLICE_BYTES = 1 << 21

# ASCII capitals map to small letters; every other byte maps to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Whitespace: space and the control characters tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True

# Everything that is not an ASCII letter or part of a multi-byte character.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[97:123] = NOT_LETTER[65:91] = NOT_LETTER[128:] = False

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a slice of rows: byte ranges, and each row's first word."""
    data: np.ndarray    # lower-cased bytes of all texts
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    first: np.ndarray   # row -> index of its first word; one more at the end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All text bytes of the column and the offset of each row in them."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    size = int(ends[-1] - ends[0])
    if not size:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8, size, int(ends[0])), ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def unspaced_characters(data: np.ndarray) -> np.ndarray:
    """First bytes of three-byte characters of scripts written without spaces:
    Thai and Lao (U+0E00 to U+0EFF), and U+3000 to U+9FFF (kana and Han)."""
    second = np.append(data[1:], 0)
    return (data >= 0xE3) & (data <= 0xE9) | (data == 0xE0) & (second >= 0xB8) & (second <= 0xBB)


def split_words(column: pa.Array, separator: np.ndarray, split_unspaced: bool = False) -> Words:
    """Maximal runs of bytes that are no separators; none crosses rows.  With
    ``split_unspaced``, characters of scripts without spaces are words."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    inside = ~separator[data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    if split_unspaced and len(alone := np.flatnonzero(unspaced_characters(data))):
        begins[alone] = True
        after = alone[alone + 3 < len(data)] + 3
        begins[after] = inside[after]
    lasts = inside.copy()
    lasts[:-1] &= ~inside[1:] | begins[1:]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(lasts) + 1, np.searchsorted(start, offsets))


def ranges(lengths: np.ndarray) -> np.ndarray:
    """0..n-1 for every n in ``lengths``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    lengths = words.end - words.start
    if not len(lengths):
        return np.zeros(0, np.uint64)
    at = ranges(lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _FACTOR | np.uint64(1)))
    values = _BYTE_HASH[words.data[np.repeat(words.start, lengths) + at]] * powers[at]
    return mix(np.add.reduceat(values, np.cumsum(lengths) - lengths))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, in text order.

    A text with fewer words has its whole word sequence as its one shingle.
    Returns the hashes, each row's first shingle, and each shingle's first word.
    """
    counts = np.diff(words.first)
    number = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.repeat(words.first[:-1], number) + ranges(number)
    hashes = np.concatenate([word_hashes(words), np.zeros(width, np.uint64)])
    short = np.repeat(counts < width, number)
    length = np.repeat(np.minimum(counts, width), number)
    out = np.full(len(starts), width, np.uint64)
    for j in range(width):
        step = mix(out + hashes[starts + j])
        out = np.where(j < length, step, out) if short.any() else step
    if short.any():  # a sequence of two words is no shingle of three
        out = np.where(short, mix(out + length.astype(np.uint64)), out)
    return out, np.concatenate([[0], np.cumsum(number)]), starts


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, ascending."""
    out, first, _ = shingles(split_words(column, SPACE), width)
    for a, b in zip(first[:-1], first[1:]):
        one = np.sort(out[a:b])
        yield one[np.concatenate([[True], one[1:] != one[:-1]])] if b > a else one
