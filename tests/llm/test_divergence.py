"""Comparison of sources against brute-force SQL and hand-made rows."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

import tidemark.llm
from tidemark.llm import divergence
from tidemark.llm.divergence import audit_sources, undominated

SQL = (Path(tidemark.llm.__file__).parent / "source_divergence.sql").read_text()


def _documents(seed):
    """Made-up texts: one hot source, a language with one source, and rows without words or values."""
    rnd = random.Random(seed)
    words = [*"abcdefghijkl", "É", "é", "ÉA", "Zz", "zz", "日本", "x1y", "don't"]
    rows = [(None, None, None), ("en", None, "a b"), ("en", "empty", None), ("xx", "only", "q q q"), ("en", "digits", "12 34")]
    for _ in range(300):
        lang, source = rnd.choice(["en", "fr", None]), rnd.choice(["hot"] * 6 + ["a", "b", "É"])
        weights = [1 + (ord(source[0]) * (i + 3) % 7) ** 2 for i in range(len(words))]    # each source has its own words
        rows.append((lang, source, " ".join(rnd.choices(words, weights, k=rnd.randint(0, 30)))))
    return rows


@pytest.mark.parametrize("most_counted", [500_000, 5])
def test_equals_sql(spark, monkeypatch, most_counted):
    monkeypatch.setattr(divergence, "MOST_COUNTED", most_counted)
    rows = _documents(most_counted)
    got = audit_sources(spark.createDataFrame(rows, "lang string, source string, text string").repartition(4)).collect()
    documents = pa.table(dict(zip(("lang", "source", "text"), map(list, zip(*rows)))))
    assert documents.num_rows == len(rows)
    assert sorted(map(tuple, got)) == sorted(duckdb.sql(SQL).fetchall())


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_band_keeps_every_possible_winner():
    rnd = random.Random(2)
    rows = [(f"{i:03}", rnd.randint(1, 9), rnd.randint(9, 30)) for i in range(200)]
    rnd.shuffle(rows)
    terms = pa.table(dict(zip(("term", "times", "lang_times"), map(list, zip(*rows)))))
    better = [sum(b[0] < a[0] and b[1] >= a[1] and b[2] <= a[2] for b in rows) for a in rows]
    assert sorted(undominated(terms, 3)) == [i for i, n in enumerate(better) if n < 3]
