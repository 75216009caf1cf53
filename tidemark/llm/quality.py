"""Document quality from text evidence and site reputation.

Surface measures of a text, cut into steps, give a likelihood ratio of good
against bad by counting labelled documents.  Sites contribute what their other
documents look like: the mean quality of a host is shrunk towards that of all
documents, and that of a section of the host (its paths) towards the host's, the
more so the fewer documents there are.  The shrinkage is estimated from how
much hosts, and sections within hosts, differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import SPACE, slices, split_words, text_bytes, word_hashes
from tidemark.session import cut_lineage

MEASURES = ("capitals", "symbols", "digits", "repeats", "word_length", "words")
STEPS = 12


def measure(column: pa.Array) -> np.ndarray:
    """Steps 0 to ``STEPS`` of each measure (columns) for each text."""
    data, offsets = text_bytes(column)
    words = split_words(column, SPACE)
    counts = np.maximum(np.diff(words.first), 1)

    def per_row(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[ends[1:]] - total[ends[:-1]]

    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    digit = (data >= 48) & (data <= 57)
    bytes_ = np.maximum(np.diff(offsets), 1)
    hashes = word_hashes(words)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[:len(hashes)]
    shares = [per_row((data >= 65) & (data <= 90), offsets) / bytes_,
              per_row(~letter & ~digit & ~SPACE[data], offsets) / bytes_,
              per_row(digit, offsets) / bytes_,
              per_row(again, words.first) / counts]
    steps = [np.ceil(np.sqrt(np.minimum(x, 1)) * STEPS) for x in shares]
    steps.append(np.minimum(per_row(words.end - words.start, words.first) / counts / 1.5, STEPS))
    steps.append(np.minimum(np.log2(counts), STEPS))
    return np.stack(steps, 1).astype(np.int32)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        steps = pa.array(list(measure(batch.column("text"))), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "host", "path")), steps],
                                         names=["doc_id", "host", "path", "steps"])


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(sites: DataFrame, towards: Column) -> DataFrame:
    """Add ``posterior``: the site's mean, drawn towards a prior mean whose
    strength follows from the spread of site means beyond chance."""
    chance = towards * (1 - towards)
    spread = sites.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - towards, 2) - chance).alias("over"),
                       F.sum("n").alias("rows"), F.avg(chance).alias("chance")).first()
    between = max((spread["over"] or 0) / max(spread["rows"] or 1, 1), 1e-6)
    strength = min(max((spread["chance"] or 0.25) / between - 1, 1.0), 1e6)
    return sites.withColumn("posterior", (F.col("good") + strength * towards) / (F.col("n") + strength))


def classify_quality(documents: DataFrame, labels: DataFrame, host: Column, path: Column, cut: float = 0.5) -> DataFrame:
    """Probability of good quality for every document.

    ``documents``: (doc_id, text) and whatever ``host`` and ``path`` read;
    ``labels``: (doc_id, quality 0/1), rows with nulls are not used.  Returns
    doc_id, ``evidence`` (log likelihood ratio of the text), ``site``
    (posterior of its section), ``quality`` and ``kept`` (quality >= cut).
    Null and empty texts are judged as texts without words; null hosts and
    paths are sites of their own.  Without labels every document gets 0.5.
    """
    rows = documents.select("doc_id", "text", F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                            F.coalesce(path.cast("string"), F.lit("")).alias("path"))
    measured = cut_lineage(rows.mapInArrow(_measured, "doc_id long, host string, path string, steps array<int>"),
                           "measures")
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = (measured.join(known, "doc_id").select("quality", F.posexplode("steps").alias("measure", "step"))
              .groupBy("measure", "step").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
              .collect())
    good, bad = (sum(r[c] for r in counts if r["measure"] == 0) for c in ("good", "bad"))
    ratios = np.zeros((len(MEASURES), STEPS + 1))
    for r in counts:
        ratios[r["measure"], r["step"]] = np.log((r["good"] + 0.5) / (good + 1) / ((r["bad"] + 0.5) / (bad + 1)))
    mean = (good + 1) / (good + bad + 2)

    evidence = sum((F.element_at(F.array(*map(F.lit, ratio.tolist())), F.element_at("steps", i + 1) + 1)
                    for i, ratio in enumerate(ratios)), F.lit(0.0))
    judged = measured.select("doc_id", "host", "path", evidence.alias("evidence"))
    chance = 1 / (1 + F.exp(-F.col("evidence") - F.lit(float(np.log(mean / (1 - mean))))))
    sections = cut_lineage(judged.groupBy("host", "path").agg(F.sum(chance).alias("good"), F.count("*").alias("n")),
                           "sections")
    hosts = _shrunk(sections.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), F.lit(float(mean)))
    sections = _shrunk(sections.join(hosts.select("host", F.col("posterior").alias("of_host")), "host"), F.col("of_host"))
    quality = 1 / (1 + F.exp(-F.col("evidence") - _logit(F.col("site"))))
    return (judged.join(sections.select("host", "path", F.col("posterior").alias("site")), ["host", "path"])
            .select("doc_id", "evidence", "site", quality.alias("quality"), (quality >= cut).alias("kept")))
