"""How the sources of a language differ from each other, and by which words.

Shares of words are smoothed whole numbers, so all results are exact.  The
difference ``f`` between two shares ``p`` and ``q`` is ``(p - q)^2 / (p + q)``,
rounded down.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import slices
from tidemark.session import cut_lineage

# Runs of letters: ASCII letters and all bytes of other characters.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
MOST_COUNTED = 500_000   # words counted in a task before it hands them on
SCALE = 1_000_000_000


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words per language and source of some texts: occurrences and texts."""
    uses: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, texts) in uses.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(pa.scalar(lang, pa.string()), len(times)),
                "source": pa.repeat(pa.scalar(source, pa.string()), len(times)),
                "term": pa.array(list(times), pa.binary()),
                "times": pa.array(list(times.values()), pa.int64()),
                "texts": pa.array([texts[x] for x in times], pa.int64())})
        uses.clear()

    for batch in slices(batches, "text"):
        columns = [batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                   batch.column("text").cast(pa.binary()).to_pylist()]
        for lang, source, text in zip(*columns):
            times, texts = uses.setdefault((lang, source), (Counter(), Counter()))
            own = Counter(TERM.findall(text.lower()))    # of bytes, lower() alters A to Z alone
            times.update(own)
            texts.update(own.keys())
        if sum(len(times) for times, _ in uses.values()) > MOST_COUNTED:
            yield from counted()
    yield from counted()


def share(count: str | Column, total: str, terms: str) -> Column:
    """The smoothed share of a count, in billionths and one more: exact for any size."""
    count = F.col(count) if isinstance(count, str) else count
    above = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", above, (F.col(total) + 2 * F.col(terms)).cast("decimal(20,0)")) + 1


def difference(p: str, q: str) -> Column:
    """``f`` of two shares."""
    gap = F.col(p) - F.col(q)
    return F.call_function("div", gap * gap, F.col(p) + F.col(q))


def skyband(rows: DataFrame, group: list[str], k: int) -> DataFrame:
    """Drop terms that cannot be among the first ``k`` of their group.

    A term is dominated by one that is at least as frequent in the group, no
    more frequent in the language, and earlier in UTF-8 order.  Each partition
    keeps the terms with fewer than ``k`` dominating ones; whatever is dropped
    has ``k`` better terms in its own partition.  ``rows`` has ``term``,
    ``times`` and ``lang_times``.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: dict[tuple, pa.Table] = {}
        for batch in batches:
            found = pa.Table.from_batches([batch])
            keys = list(zip(*(found.column(c).to_pylist() for c in group)))
            for key in dict.fromkeys(keys):
                own = found.filter(pa.array([x == key for x in keys]))
                own = pa.concat_tables([bands[key], own]) if key in bands else own
                bands[key] = own.take(undominated(own, k))
        for band in bands.values():
            yield from band.combine_chunks().to_batches()

    return rows.mapInArrow(keep, rows.schema)


def undominated(terms: pa.Table, k: int) -> np.ndarray:
    """Places of the rows that fewer than ``k`` others dominate.  Only rows of
    the band need to be compared: a row with ``k`` dominating ones has ``k`` in it."""
    names = np.array([x.encode() for x in terms.column("term").to_pylist()], object)
    in_order = np.argsort(np.argsort(names, kind="stable"), kind="stable")
    own, lang = (terms.column(c).to_numpy() for c in ("times", "lang_times"))
    band, size = np.zeros((3, len(names)), np.int64), 0
    for at in np.lexsort((in_order, lang, -own)):
        if np.count_nonzero((band[0, :size] <= lang[at]) & (band[1, :size] < in_order[at])) < k:
            band[:, size] = lang[at], in_order[at], at
            size += 1
    return band[2, :size]


def audit_sources(documents: DataFrame, least_texts: int = 10, most_terms: int = 10) -> DataFrame:
    """Compare every source of a language with the others and with the language.

    Words are runs of letters, with A to Z in lower case; a language keeps
    those in at least ``least_texts`` of its texts.  Null texts, languages and
    sources count as empty strings.  Returns ``lang, source, part, item, value,
    rank``: for ``pair`` the other sources by the sum of ``f`` over all kept
    words, for ``term`` the ``most_terms`` words that the source uses more than
    its language and that differ most.  Equal values are ranked by item.

    Sources are paired only with sources of their language, which the result
    lists anyway.  Words that neither of two sources uses all differ alike, and
    words that one of them uses differ by their count alone, so only words that
    both use are joined.
    """
    documents = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = cut_lineage(
        documents.mapInArrow(count_terms, "lang string, source string, term binary, times long, texts long")
        .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
        .agg(F.sum("times").alias("times"), F.sum("texts").alias("texts")), "terms")
    kept = (counts.groupBy("lang", "term").agg(F.sum("times").alias("lang_times"), F.sum("texts").alias("texts"))
            .where(F.col("texts") >= least_texts).drop("texts"))
    terms = cut_lineage(counts.drop("texts").join(kept, ["lang", "term"]), "kept_terms")

    # One row per source: occurrences of kept words, their number in the language, and the share of an unused one.
    langs = (terms.groupBy("lang", "term").agg(F.first("lang_times").alias("times"))
             .groupBy("lang").agg(F.sum("times").alias("lang_total"), F.count("*").alias("v")))
    totals = terms.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = cut_lineage(
        documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "lang_total", "v"]).withColumn("p0", F.when(F.col("v") > 0, share(F.lit(0), "total", "v"))),
        "sources")
    return _pairs(terms, groups).unionByName(_terms(terms, groups, most_terms))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _terms(terms: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    band = skyband(terms.select("lang", "source", "term", "times", "lang_times"), ["lang", "source"], most)
    found = (band.join(groups, ["lang", "source"]).withColumn("p", share("times", "total", "v"))
             .withColumn("q", share("lang_times", "lang_total", "v")).where("p > q"))
    return _ranked(found.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                difference("p", "q").alias("value"))).where(F.col("rank") <= most)


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    both = groups.join(other, "lang").where("source <> item")
    unused = both.select("lang", "source", "item", (F.col("v") * difference("p0", "q0")).alias("value"))

    # Words of one source, as if the other did not use them; the sum holds for both directions.
    alike = terms.groupBy("lang", "source", "times").agg(F.count("*").alias("words"))
    one = (alike.join(groups, ["lang", "source"]).withColumn("p", share("times", "total", "v"))
           .join(other, "lang").where("source <> item")
           .select("lang", "source", "item", (F.col("words") * (difference("p", "q0") - difference("p0", "q0"))).alias("value"))
           .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    # Words of both: what they add to, or take from, the two sums above.
    uses = (terms.join(groups, ["lang", "source"])
            .select("lang", "term", "source", "p0", share("times", "total", "v").alias("p")))
    shared = (uses.join(uses.select("lang", "term", F.col("source").alias("item"), F.col("p0").alias("q0"),
                                    F.col("p").alias("q")), ["lang", "term"]).where("source < item")
              .select("lang", "source", "item", (difference("p", "q") - difference("p", "q0") - difference("p0", "q")
                                                 + difference("p0", "q0")).alias("value"))
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    def turned(rows: DataFrame) -> DataFrame:
        return rows.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    sums = (unused.unionByName(one).unionByName(turned(one)).unionByName(shared).unionByName(turned(shared))
            .groupBy("lang", "source", "item").agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value")))
    return _ranked(sums.select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
