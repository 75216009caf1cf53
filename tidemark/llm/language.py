"""Language identification by cross-parsing entropy.

A suffix automaton of sample text per language knows every string that occurs
in it.  A text is cut, from left to right, into the longest phrases that the
automaton knows.  The language whose sample needs the fewest phrases per
character is the text's own.

Texts are parsed as bytes, in segments that advance side by side, so that one
table lookup serves all segments and languages of a step.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.samples import sample_keys
from tidemark.llm.tokens import LOWER, NOT_LETTER, ranges, slices, text_bytes

SEGMENT = 256             # symbols parsed at a stretch; a phrase ends with its segment


class Parser(NamedTuple):
    """One table of all automata: row offset and symbol give twice the next
    offset, plus one where a phrase ends."""
    table: np.ndarray
    roots: np.ndarray      # row offset of each language's start
    symbols: np.ndarray    # byte -> symbol; 0: no letter
    languages: list[str]


def suffix_automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions (states x symbols, -1: none) of the automaton that reads
    exactly the substrings of ``text``."""
    go: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        new = len(go)
        go.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in go[state]:
            go[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = go[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(go)
                go.append(dict(go[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and go[state].get(symbol) == target:
                    go[state][symbol] = copy
                    state = link[state]
        last = new
    table = np.full((len(go), symbols), -1, np.int32)
    for state, moves in enumerate(go):
        table[state, list(moves)] = list(moves.values())
    return table


def to_symbols(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the texts, runs of other characters cut to one, and the
    number of symbols per text."""
    found = symbols[LOWER[data]]
    keep = found > 0
    keep[1:] |= found[:-1] > 0
    total = np.concatenate([[0], np.cumsum(keep)])
    return found[keep], np.diff(total[offsets])


def equal_shares(lengths: np.ndarray, total: int) -> np.ndarray:
    """How much to take of each text so that ``total`` is not exceeded; what
    short texts leave over goes to longer ones."""
    taken = np.zeros_like(lengths)
    for place, i in enumerate(np.argsort(lengths, kind="stable")):
        taken[i] = min(lengths[i], total // (len(lengths) - place))
        total -= taken[i]
    return taken


def build_parser(samples: Mapping[str, Sequence[str]], most_symbols: int = 400_000) -> Parser:
    """Automata of sample texts per language.  ``most_symbols`` bounds the
    sample text of all languages together, and so the size of the table."""
    languages = sorted(samples)
    size = most_symbols // max(1, len(languages))
    texts = [text_bytes(pa.array([f"{x} " for x in samples[lang]], pa.string())) for lang in languages]
    letters = np.unique(np.concatenate([np.zeros(0, np.uint8), *(LOWER[data] for data, _ in texts)]))
    letters = letters[~NOT_LETTER[letters]]
    width = len(letters) + 3                       # and separator, unknown letter, padding
    symbols = np.where(NOT_LETTER, 0, width - 2)
    symbols[letters] = np.arange(1, len(letters) + 1)
    tables, roots, offset = [], [], 0
    for data, offsets in texts:
        own, lengths = to_symbols(data, offsets, symbols)
        taken = equal_shares(lengths, size)
        own = own[ranges(lengths) < np.repeat(taken, lengths)]
        own[np.cumsum(taken)[taken > 0] - 1] = 0   # no phrase runs on from text to text
        table = suffix_automaton(own, width)
        ends = table < 0
        table = np.where(ends, np.maximum(table[0], 0), table) * width + offset
        table = table * 2 + ends
        table[:, -1] = 2 * offset
        tables.append(table.ravel().astype(np.int32))
        roots.append(offset)
        offset += table.size
    return Parser(np.concatenate([np.zeros(0, np.int32), *tables]), np.array(roots, np.int64), symbols, languages)


def count_phrases(column: pa.Array, parser: Parser) -> np.ndarray:
    """Phrases per text and language."""
    data, offsets = text_bytes(column)
    found, lengths = to_symbols(data, offsets, parser.symbols)
    segments = -(-lengths // SEGMENT)
    place = ranges(lengths)
    grid = np.full((SEGMENT, int(segments.sum())), parser.symbols.max() + 1, np.int64)
    grid[place % SEGMENT, np.repeat(np.cumsum(segments) - segments, lengths) + place // SEGMENT] = found
    state = np.repeat(parser.roots[:, None], grid.shape[1], axis=1)
    phrases = np.ones(state.shape, np.int64)
    for symbols in grid:
        step = parser.table[state + symbols]
        phrases += step & 1
        state = step >> 1
    total = np.concatenate([np.zeros((len(state), 1), np.int64), phrases.cumsum(1)], axis=1)
    ends = np.concatenate([[0], np.cumsum(segments)])
    return (total[:, ends[1:]] - total[:, ends[:-1]]).T


def fit_language_parser(documents: DataFrame, per_language: int = 48, most_symbols: int = 400_000) -> Parser:
    """Sample up to ``per_language`` documents of each non-null ``lang`` and
    build the automata from up to 1,000 characters of each.

    ``most_symbols`` bounds the sample text (in bytes) of all languages
    together.  If there is more, languages get equal parts of it, and so do
    the documents of a language."""
    keys = sample_keys(documents.where(F.length("text") > 0), "lang", "doc_id", per_language)
    rows = (documents.select("doc_id", F.substring("text", 1, 1000).alias("text"))
            .join(F.broadcast(keys), "doc_id").toPandas().sort_values(["lang", "doc_id", "text"]))
    return build_parser({lang: list(x) for lang, x in rows.groupby("lang")["text"]}, most_symbols)


def identify_language(documents: DataFrame, parser: Parser) -> DataFrame:
    """Language of every whole text: (doc_id, lang_pred, score).

    ``score`` is the share of phrases that the best language saves against the
    second best (1 if there is no other).  Null texts and texts without letters
    give ``und`` and 0, as does everything if nothing was learnt.
    """
    schema = T.StructType([documents.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    names = np.array([*parser.languages, "und"], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if parser.languages:
                phrases = count_phrases(batch.column("text"), parser)
                two = np.sort(phrases, axis=1)[:, :2]
                best = np.where(letters, phrases.argmin(1), best)
                score = np.where(letters, 1 - two[:, 0] / np.maximum(two[:, 1], 1) if two.shape[1] > 1 else 1.0, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()),
                                              pa.array(score)], names=schema.names)

    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", has_letters.alias("letters")).mapInArrow(run, schema)
