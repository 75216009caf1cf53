"""Toxic spans and document scores from a linear-chain conditional random field.

Every word is tagged toxic or clean.  Its evidence comes from the hashed word
and its byte n-grams; neighbouring tags influence each other.  Forward-backward
gives each word's marginal probability.  A document's score is its highest
marginal, and runs of likely toxic words are reported as offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.samples import sample_keys
from tidemark.llm.tokens import NOT_LETTER, Words, mix, ranges, slices, split_words, text_bytes

ORDERS = (4, 5, 6)      # bytes per n-gram; a word's edges count as one byte each
FEATURE_BITS = 18       # size of the hashed weight table
CHAIN_WORDS = 64        # words tagged jointly; longer texts are several chains
SCORE_COLUMNS = "toxicity double, toxic_spans array<struct<start: int, end: int>>"


class TaggerModel(NamedTuple):
    """Feature weights, bias, and log transition weights [from][to]."""
    weights: np.ndarray
    bias: float
    moves: np.ndarray


def scrambled(values: np.ndarray) -> np.ndarray:
    """32-bit numbers whose high bits depend on all bits of the given ones."""
    return (values ^ (values >> np.uint32(15))) * np.uint32(0x85EBCA6B)


def word_features(words: Words) -> tuple[list[np.ndarray], np.ndarray]:
    """Per n-gram order, a feature number at every byte (0: none), then the
    same for whole words, at their first byte; and the position at which each
    word's features begin."""
    lengths = words.end - words.start
    begins = np.cumsum(lengths + 1) - lengths - 1
    letters = np.zeros(int((lengths + 1).sum()) + max(ORDERS), np.uint8)
    at = ranges(lengths)
    letters[np.repeat(begins, lengths) + 1 + at] = words.data[np.repeat(words.start, lengths) + at]
    size = len(letters) - max(ORDERS)
    table = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
    values, edge = table[letters], letters == 0
    crossed = edge[1:size + 1].copy()
    rolled = values[:size] * np.uint32(0x01000193) + values[1:size + 1]
    # A word is known by its pairs of neighbouring bytes, edges included.
    by_pairs = np.add.reduceat(scrambled(rolled), begins, dtype=np.uint32)
    found = []
    for order in range(3, max(ORDERS) + 1):
        rolled = rolled * np.uint32(0x01000193) + values[order - 1:size + order - 1]
        if order > 3:
            crossed |= edge[order - 2:size + order - 2]
        if order in ORDERS:
            feature = scrambled(rolled) >> np.uint32(32 - FEATURE_BITS)
            found.append(np.where(crossed, 0, feature).astype(np.int32))
    whole = np.zeros(size, np.int32)
    whole[begins] = scrambled(by_pairs) >> np.uint32(32 - FEATURE_BITS)
    return [*found, whole], begins


def word_evidence(words: Words, model: TaggerModel) -> np.ndarray:
    """Log odds of each word being toxic, before its neighbours are seen."""
    if not len(words.start):
        return np.zeros(0, np.float32)
    features, begins = word_features(words)
    return sum(np.add.reduceat(model.weights[f], begins) for f in features) + np.float32(model.bias)


def to_chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[int, int]]:
    """Step and chain of every word, and the size of the (steps, chains) grid."""
    counts = np.diff(first)
    place = ranges(counts)
    per_row = -(-counts // CHAIN_WORDS)
    chain = np.repeat(np.cumsum(per_row) - per_row, counts) + place // CHAIN_WORDS
    return place % CHAIN_WORDS, chain, (CHAIN_WORDS, int(per_row.sum()))


def marginals(evidence: np.ndarray, mask: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a toxic tag at each (step, chain), by forward-backward,
    and the expected number of each kind of transition."""
    steps, chains = evidence.shape
    odds = np.exp(np.clip(evidence, -30, 30)).astype(np.float64)
    go = np.exp(moves)
    ahead = np.empty((steps, 2, chains))
    back = np.ones((steps, 2, chains))
    clean, toxic = np.ones(chains), odds[0]
    for t in range(steps):
        if t:
            clean, toxic = (clean * go[0, 0] + toxic * go[1, 0],
                            (clean * go[0, 1] + toxic * go[1, 1]) * odds[t])
        total = clean + toxic
        clean, toxic = clean / total, toxic / total
        ahead[t, 0], ahead[t, 1] = clean, toxic
    pairs = np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        to_clean, to_toxic = back[t, 0], back[t, 1] * odds[t]
        a = go[0, 0] * to_clean + go[0, 1] * to_toxic
        b = go[1, 0] * to_clean + go[1, 1] * to_toxic
        whole = np.where(mask[t], 1 / (ahead[t - 1, 0] * a + ahead[t - 1, 1] * b), 0)
        for i in (0, 1):
            pairs[i, 0] += (ahead[t - 1, i] * go[i, 0] * to_clean * whole).sum()
            pairs[i, 1] += (ahead[t - 1, i] * go[i, 1] * to_toxic * whole).sum()
        total = a + b
        back[t - 1, 0] = np.where(mask[t], a / total, 1)
        back[t - 1, 1] = np.where(mask[t], b / total, 1)
    both = ahead * back
    return both[:, 1] / (both[:, 0] + both[:, 1]), pairs


def toxic_marks(features: list[np.ndarray], begins: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label words of toxic documents, given labels of whole documents only.

    A feature qualifies if it separates all toxic documents from the clean
    ones so well (likelihood ratio) that chance lets one feature in the whole
    table do so.  Of these, the one that best explains the toxic documents not
    yet explained is taken again and again; words that hold it are marked.
    """
    edges = np.append(begins, len(features[0]))
    seen = []
    for row in range(len(toxic)):
        own = np.sort(np.concatenate([f[edges[first[row]]:edges[first[row + 1]]] for f in features]))
        seen.append(own[np.flatnonzero(np.diff(own, prepend=-1))])
    row, feature = np.repeat(np.arange(len(toxic)), [len(x) for x in seen]), np.concatenate(seen)
    row, feature = row[feature > 0], feature[feature > 0]
    size = 1 << FEATURE_BITS
    clean = np.bincount(feature[~toxic[row]], minlength=size)

    def separation(hits: np.ndarray, documents: int) -> np.ndarray:
        share, both = documents / (documents + (~toxic).sum()), np.maximum(hits + clean, 1)
        return hits * np.log(np.maximum(hits, 1) / both / share) + clean * np.log(np.maximum(clean, 1) / both / (1 - share))

    marked = np.zeros(size, bool)
    if toxic.any() and not toxic.all():
        hits = np.bincount(feature[toxic[row]], minlength=size)
        sure = (hits >= 9 * clean) & (separation(hits, toxic.sum()) >= np.log(size))
        open_ = toxic.copy()
        while open_.any():
            hits = np.bincount(feature[open_[row]], minlength=size)
            gain = np.where(sure & (hits > 0), np.maximum(separation(hits, open_.sum()), hits * 1e-3), 0)
            best = int(gain.argmax())
            if not gain[best]:
                break
            marked[best] = True
            open_[row[feature == best]] = False
    words = np.zeros(len(begins), bool)
    for f in features:
        words |= np.logical_or.reduceat(marked[f], begins)
    return words & np.repeat(toxic, np.diff(first))


def fit_chain_tagger(texts: Sequence[str], toxic: Sequence[int], passes: int = 30, most_chains: int = 3000) -> TaggerModel:
    """Fit the tagger on labelled texts by gradient steps on the exact chain
    likelihood.  Chains with toxic words are all used, up to ``most_chains``,
    with twice as many others."""
    none = TaggerModel(np.zeros(1 << FEATURE_BITS, np.float32), -10.0, np.zeros((2, 2)))
    words = split_words(pa.array(texts, pa.string()), NOT_LETTER)
    if not len(words.start):
        return none
    features, begins = word_features(words)
    marks = toxic_marks(features, begins, words.first, np.asarray(toxic) == 1)
    if not marks.any():
        return none
    step, chain, (_, chains) = to_chains(words.first)
    with_marks = np.bincount(chain[marks], minlength=chains) > 0
    random = np.random.default_rng(7).permutation(chains)
    used = np.concatenate([random[with_marks[random]][:most_chains], random[~with_marks[random]][:2 * most_chains]])
    number = np.full(chains, -1)
    number[used] = np.arange(len(used))
    picked = number[chain] >= 0
    step, chain, marks = step[picked], number[chain[picked]], marks[picked]
    ends = np.append(begins[1:], len(features[0]))
    lengths = (ends - begins)[picked]
    kept = np.repeat(picked, ends - begins)
    features = [f[kept] for f in features]
    begins = np.cumsum(lengths) - lengths
    mask = np.zeros((CHAIN_WORDS, len(used)), bool)
    mask[step, chain] = True
    truth = np.zeros(mask.shape, bool)
    truth[step, chain] = marks
    seen = np.array([[np.sum(mask[1:] & (truth[:-1] == i) & (truth[1:] == j)) for j in (0, 1)] for i in (0, 1)])

    size = 1 << FEATURE_BITS
    weights, bias, moves = np.zeros(size, np.float32), -3.0, np.zeros((2, 2))
    past, past_bias, past_moves = np.full(size, 1e-3), 1e-3, np.full((2, 2), 1e-3)
    for _ in range(passes):
        evidence = np.zeros(mask.shape, np.float32)
        evidence[step, chain] = sum(np.add.reduceat(weights[f], begins) for f in features) + bias
        chance, pairs = marginals(evidence, mask, moves)
        error = marks - chance[step, chain]
        spread = np.repeat(error.astype(np.float32), lengths)
        slope = sum(np.bincount(f, spread, size) for f in features) - 0.02 * weights
        slope[0] = 0
        past += slope ** 2
        weights += (0.5 * slope / np.sqrt(past)).astype(np.float32)
        past_bias += error.sum() ** 2
        bias += 0.5 * error.sum() / np.sqrt(past_bias)
        turn = seen - pairs - moves
        past_moves += turn ** 2
        moves += 0.2 * turn / np.sqrt(past_moves)
    return TaggerModel(weights, float(bias), moves)


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, per_label: int = 1500,
                       longest: int = 8000) -> TaggerModel:
    """Fit on a bounded sample: at most ``per_label`` toxic and as many clean
    documents of at most ``longest`` characters reach the driver.

    ``labels`` holds (doc_id, toxic 0/1); rows with nulls are not used.
    """
    keys = sample_keys(labels.where(F.col("toxic").isin(0, 1)), "toxic", "doc_id", per_label)
    rows = (documents.select("doc_id", "text").where(F.length("text").between(1, longest))
            .join(F.broadcast(keys), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("text"), "text").limit(2 * per_label).toPandas())
    return fit_chain_tagger(list(rows["text"]), list(rows["toxic"]))


def score_slice(column: pa.Array, model: TaggerModel, cut: float) -> tuple[np.ndarray, pa.Array]:
    """Scores of the texts, and the character ranges of toxic words."""
    words = split_words(column, NOT_LETTER)
    scores = np.full(len(column), 0.0)
    spans: list[list[dict]] = [[] for _ in range(len(column))]
    if len(words.start):
        step, chain, shape = to_chains(words.first)
        evidence, mask = np.zeros(shape, np.float32), np.zeros(shape, bool)
        evidence[step, chain] = word_evidence(words, model)
        mask[step, chain] = True
        chance = marginals(evidence, mask, model.moves)[0][step, chain]
        full = np.flatnonzero(np.diff(words.first))
        scores[full] = np.maximum.reduceat(chance, words.first[full])
        hits = np.flatnonzero(chance >= cut)
        if len(hits):
            rows = np.searchsorted(words.first, hits, "right") - 1
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            sizes = text_bytes(column)[1]
            last = (-1, -1)
            for row, word in zip(rows, hits):
                start, end = (int(chars[x] - chars[sizes[row]]) for x in (words.start[word], words.end[word]))
                if last == (row, word - 1):
                    spans[row][-1]["end"] = end
                else:
                    spans[row].append({"start": start, "end": end})
                last = (row, word)
    return scores, pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def score_toxicity(documents: DataFrame, model: TaggerModel, keep: Sequence[str], cut: float = 0.7) -> DataFrame:
    """Score every whole text of ``documents``.

    Returns the columns ``keep`` with ``toxicity`` (0 to 1) and
    ``toxic_spans`` (character ranges, end exclusive, of runs of words with a
    probability of at least ``cut``).  Null texts and texts without letters
    score 0 and have no span.  Input columns of these two names are replaced.
    """
    keep = [c for c in keep if c not in ("toxicity", "toxic_spans")]
    schema = T.StructType([*(documents.schema[c] for c in keep), *T.StructType.fromDDL(SCORE_COLUMNS)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores, spans = score_slice(batch.column("text"), model, cut)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(scores), spans],
                                             names=[*keep, "toxicity", "toxic_spans"])

    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, schema)


def drop_toxic(documents: DataFrame, model: TaggerModel, cut: float = 0.7) -> DataFrame:
    """The rows of ``documents`` that score below ``cut``, with all columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(score_slice(batch.column("text"), model, 2.0)[0] < cut))

    return documents.mapInArrow(keep, documents.schema)
