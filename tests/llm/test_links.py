"""Similarity joins against brute force, on small made-up rows."""

import random

import numpy as np

from tidemark.llm import ngram_join, runs
from tidemark.llm.components import connected_components
from tidemark.llm.embeddings import link_embeddings
from tidemark.llm.ngram_join import link_by_ngrams, part_keys


def _components(ids, links):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chain_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (5, 4), (5, 4), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def _shingles(text, words):
    w = (text or "").lower().split()
    return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def _texts():
    rnd = random.Random(3)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "One"), (6, "two words"), (7, "words two")]
    for family in range(12):
        base = [f"w{rnd.randrange(400)}" for _ in range(rnd.choice([8, 30, 90, 300]))]
        for _ in range(12):
            text = list(base)
            for _ in range(rnd.randrange(6)):
                text[rnd.randrange(len(text))] = f"x{rnd.randrange(99)}"
            rows.append((len(rows) + 1, " ".join(text)))
    return [*rows, rows[20], (None, "lost id")]


def test_ngram_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(runs, "BLOCK_ROWS", 5)   # groups spread over blocks
    monkeypatch.setattr(ngram_join, "FIRST_PARTNERS", 1)   # most sets have to ask again
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for words, percent in ((4, 85), (2, 60)):
        sets = {i: _shingles(t, words) for i, t in rows if i}
        links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
                 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = _components(sets, links)
        got = link_by_ngrams(docs, words, percent).collect()
        assert len(got) == len(rows)
        assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"]} == want
        assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in got if r["doc_id"])
    assert link_by_ngrams(docs.limit(0)).collect() == []


def test_settled_keys_are_not_looked_at_again(spark):
    met = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 12), (3, 12), (3, 13)], "key long, id long")
    near = spark.createDataFrame([(10, 10), (11, 10)], "id long, component_id long")
    first = ngram_join.open_meetings(met, near, None)
    assert sorted(map(tuple, first.collect())) == [(2, 10, 10, True), (2, 12, 12, True), (3, 12, 12, True), (3, 13, 13, True)]
    again = ngram_join.open_meetings(first, near, spark.createDataFrame([(10,)], "id long"))
    assert sorted(map(tuple, again.collect())) == [(2, 10, 10, True), (2, 12, 12, False)]


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(runs, "BLOCK_ROWS", 7)
    rnd = np.random.default_rng(5)
    rows = []
    for _ in range(8):
        base = rnd.standard_normal(16)
        for _ in range(12):
            rows.append((len(rows), [float(x) for x in (base + 0.2 * rnd.standard_normal(16)).astype("f4")], int(rnd.integers(2))))
    rows += [(len(rows) + i, rows[3][1], rows[3][2]) for i in range(5)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    known = list(rows)
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    got = {r["vec_id"]: r for r in link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), cosine=0.93).collect()}
    unit = np.array([v for _, v, _ in known])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = [(i, j) for i in range(len(known)) for j in range(i) if known[i][2] == known[j][2] and unit[i] @ unit[j] >= 0.93]
    want = _components(range(len(known)), links)
    assert len(got) == len(rows) and len(links) > 100
    # Hashing may miss a few pairs right at the threshold, and never adds one.
    assert 0.99 * 2 * len(links) <= sum(r["n_links"] for r in got.values()) <= 2 * len(links)
    assert sum(got[i]["component_id"] == want[i] for i in want) >= 0.98 * len(want)
    assert all(got[i]["kept"] and got[i]["n_links"] == 0 for i in got if i >= 1000)


def test_similar_sets_of_unlike_sizes_meet():
    random = np.random.default_rng(5)
    for percent in (20, 40, 60, 80):
        for size in (*range(5, 60), 300):
            large = np.sort(random.integers(0, 2 ** 64, size, np.uint64))
            small = np.sort(random.permutation(large)[:-(-size * percent // 100)])
            assert len(np.intersect1d(part_keys(large, percent), part_keys(small, percent)))


def test_a_set_gets_its_closest_partners():
    left, right, apart = np.array([0, 0, 0, 1, 3]), np.array([1, 2, 3, 2, 4]), np.array([5, 1, 3, 9, 0])
    everyone = np.ones(5, bool)
    kept, more = ngram_join.closest_partners(left, right, apart, everyone, 1)
    assert kept.tolist() == [0, 1, 4] and more.tolist() == [0, 1, 2, 3]
    kept, more = ngram_join.closest_partners(left, right, apart, everyone, 3)
    assert kept.tolist() == [0, 1, 2, 3, 4] and not len(more)
    kept, more = ngram_join.closest_partners(left, right, apart, np.arange(5) == 1, 1)
    assert kept.tolist() == [0] and more.tolist() == [1]
