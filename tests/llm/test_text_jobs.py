"""Classifiers, filters, mixing and sharding on small made-up rows."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.decontaminate import find_leaks, remove_leaked, tile
from tidemark.llm.language import build_parser, fit_language_parser, identify_language
from tidemark.llm.mixing import mix_sources
from tidemark.llm.quality import classify_quality
from tidemark.llm.queries import URL_RULES
from tidemark.llm.secrets import scan_secrets, written
from tidemark.llm.sharding import assign_shards, numbered, pack
from tidemark.llm.toxicity import drop_toxic, fit_toxicity_model, marginals, score_toxicity
from tidemark.llm.urls import filter_urls

RND = random.Random(11)
WORDS = ["".join(RND.choice("bcdfglmnprst") + RND.choice("aeiou") for _ in range(RND.randint(1, 4))) for _ in range(500)]


def _prose(n):
    return " ".join(RND.choice(WORDS) for _ in range(n))


def test_leaks_are_found_in_any_order_and_clean_texts_stay(spark):
    item = _prose(30).split()
    rows = [(1, " ".join([_prose(40), *item, _prose(40)])), (2, " ".join([*item[15:], _prose(9), *item[:15]])),
            (3, _prose(200)), (4, None), (5, ""), (6, " ".join(item[:9])), (1, " ".join(item).upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("coverage", F.lit("kept"))
    bench = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, ""), (6, "two words")], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in find_leaks(docs, bench).collect())
    assert found == [(1, 9, 1.0), (1, 9, 1.0), (2, 9, 1.0)]
    assert sorted(r["doc_id"] for r in remove_leaked(docs, bench).collect()) == [3, 4, 5, 6]
    assert find_leaks(docs, bench.limit(0)).count() == 0 and remove_leaked(docs.limit(0), bench).count() == 0


def test_tiles_are_longest_first_and_never_overlap():
    # Document words 0-9 match item words 0-9; 20-26 match 5-11.
    at = np.array([*range(6), *range(20, 23)])
    assert tile(at, np.array([*range(6), *range(5, 8)]), 5) == [(0, 0, 10)]


def test_language_of_held_out_texts(spark):
    def text(letters, n):
        return " ".join("".join(RND.choice(letters) for _ in range(RND.randint(2, 7))) for _ in range(n))
    rows = [(i, text("abcdeéghi" if i % 2 else "fghijklmn", 60), "x" if i % 2 else "y") for i in range(60)]
    docs = spark.createDataFrame([*rows, (90, None, "x"), (91, "12 + 3", "y"), (92, "é", None), (93, "語", None)],
                                 "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in identify_language(docs, fit_language_parser(docs.where("doc_id < 30 OR lang IS NULL"))).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert (got[90]["lang_pred"], got[91]["lang_pred"], got[91]["score"]) == ("und", "und", 0.0)
    assert got[93]["lang_pred"] in "xy" and all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in identify_language(docs, build_parser({})).collect()} == {"und"}


def test_every_sampled_text_teaches_its_language(spark):
    # Both languages begin alike and differ in the texts with the highest ids.
    def text(letters):
        return "".join(RND.choice(letters) for _ in range(1000))
    rows = [(i, text("abcd" if i < 120 else "efgh" if i % 2 else "ijkl"), "x" if i % 2 else "y") for i in range(180)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    late = docs.where("doc_id >= 120")
    for bound in (400_000, 20_000):
        got = {r["doc_id"]: r["lang_pred"] for r in identify_language(late, fit_language_parser(docs, most_symbols=bound)).collect()}
        assert got == {i: lang for i, _, lang in rows[120:]}


def test_secrets_equal_a_plain_scan_and_parts_are_linked(spark):
    # All credentials here are made up for the test.
    token = "Zq9Xw8Ev7Rt6By5Nu4Mi3Lo2Kp1Jh0Gf"
    texts = ["password = 'hunter22' é token:abc secret=token: abcdefgh", "AKIA" + "B7" * 9 + " x " + "0af9" * 7, None, "",
             f"é login me@example.org at https://db.example.org with {token}", f"only {token} here", "api_key=abcdef,API-KEY=1"]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(4, texts[4])], "doc_id long, text string")
    got = [(r["doc_id"], r["b"], r["l"]) for r in scan_secrets(rows).select(
        "doc_id", written(F.col("base")).alias("b"), written(F.col("linked")).alias("l")).collect()]
    kinds = {"assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
             "access": (r"(AKIA[A-Z0-9]+)", 20), "hex": (r"([0-9a-f]+)", 24)}
    for i, base, _ in got:
        want = sorted((m.start(), list(kinds).index(k), f"{k}:{m.start()}:{m.end()}") for k, (p, n) in kinds.items()
                      for m in re.finditer(p, texts[i] or "") if len(m[1]) >= n)
        assert base == ",".join(w[2] for w in want)
    linked = {i: x for i, _, x in got}
    assert len(got) == 8 and linked[5] == "" and [x.split(":")[0] for x in linked[4].split(",")] == ["login", "endpoint", "token"]


def test_long_secrets_link_with_what_follows_them(spark):
    # All credentials here are made up for the test.
    key = "Zq9Xw8Ev7Rt6By5N" * 40
    gap = " -" * 200
    texts = [f"me@example.org {key} https://db.example.org", f"me@example.org{gap} {key} https://db.example.org"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def kinds(**reach):
        found = scan_secrets(rows, **reach).select("doc_id", written(F.col("linked"))).collect()
        return {i: [x.split(":")[0] for x in spans.split(",") if x] for i, spans in found}
    assert kinds() == {0: ["token"], 1: []}
    assert kinds(reach=2000) == {i: ["login", "token", "endpoint"] for i in (0, 1)}


def test_url_rules_and_models(spark):
    rules = [("bad.test", "/", "block"), ("good.test", "/", "allow"), ("good.test", "/spam/", "block")]
    urls = [f"http://a.bad.test/casino/win{i}" for i in range(30)] + [f"https://GOOD.test/docs/guide{i}?q" for i in range(30)]
    urls += ["http://other.test/casino/win77", "http://other.test/docs/guide77", "https://good.test/spam/x#y", "no scheme", None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in filter_urls(pages, rules).collect()}
    assert len(got) == len(urls) and got[0]["rule"] == "bad.test/" and got[30]["host"] == "good.test"
    assert [got[i]["verdict"] for i in (60, 61, 62)] == ["block", "allow", "block"]
    assert (got[64]["host"], got[64]["path"], got[64]["rule"]) == ("", "", None)
    assert {r["verdict"] for r in filter_urls(pages, []).collect()} == {"allow"}
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_quality_of_unlabelled_texts(spark):
    rows = [(i, _prose(80) if i % 3 else " ".join(f"{w}!!" for w in _prose(80).upper().split()), f"s{i % 4}", None) for i in range(90)]
    docs = spark.createDataFrame([*rows, (100, None, None, "p"), (101, "", "s1", None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(61, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in classify_quality(docs, labels, F.col("source"), F.col("lang")).collect()}
    assert len(got) == 92 and all(got[i]["kept"] == bool(i % 3) for i in range(90))
    assert {r["quality"] for r in classify_quality(docs, labels.limit(0), F.col("source"), F.col("lang")).collect()} == {0.5}


def test_toxic_texts_are_scored_located_and_dropped(spark):
    # "grobian" stands for an insult.
    rows = [(i, f"{_prose(30)} {'é Grobian' if i % 4 == 0 else 'table'} {_prose(200)}") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "12")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels)
    got = {r["doc_id"]: r for r in score_toxicity(docs, model, ["doc_id"]).collect()}
    assert all((got[i]["toxicity"] >= 0.7) == (i % 4 == 0) for i in range(400))
    assert [rows[0][1][s["start"]:s["end"]] for s in got[0]["toxic_spans"]] == ["Grobian"]
    assert got[900]["toxicity"] == got[901]["toxicity"] == 0.0 and drop_toxic(docs, model).count() == 303
    nothing = fit_toxicity_model(docs, labels.limit(0))
    assert drop_toxic(docs, nothing).count() == 403


def test_forward_backward_equals_all_taggings():
    """Marginals and transitions of short chains, against every tagging."""
    draws = np.random.default_rng(3)
    for steps in range(1, 7):
        evidence, moves = draws.normal(size=(steps, 1)), draws.normal(size=(2, 2))
        taggings = list(product((0, 1), repeat=steps))
        weights = np.exp([sum(evidence[t, 0] * tag for t, tag in enumerate(tags))
                          + sum(moves[a, b] for a, b in zip(tags, tags[1:])) for tags in taggings])
        chances = weights / weights.sum()
        expected = np.array([[sum(p * sum(pair == (i, j) for pair in zip(tags, tags[1:]))
                                  for p, tags in zip(chances, taggings)) for j in (0, 1)] for i in (0, 1)])
        got, pairs = marginals(evidence, np.ones((steps, 1), bool), moves)
        assert np.allclose(got[:, 0], chances @ np.array(taggings)) and np.allclose(pairs, expected)


def test_insults_in_long_texts_are_learnt(spark):
    # "grobian" stands for an insult.
    rows = [(i, f"{_prose(1150)[:7000]} {'Grobian' if i % 2 else 'table'}") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(6000 < len(text) <= 8000 for _, text in rows)
    model = fit_toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    short = spark.createDataFrame([(1, "a Grobian here"), (2, "a table here")], "doc_id long, text string")
    assert [r["doc_id"] for r in drop_toxic(short, model).collect()] == [2]


def test_mixing_reaches_weights_and_repeats_itself(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("abcdefghi").alias("text"), F.when(
        F.col("id") % 6 > 0, "big").when(F.col("id") % 12 == 0, "small").alias("source"), F.lit(1).alias("rate"))
    mixed = mix_sources(docs, {"big": 1.0, "small": 3.0})
    counts = dict(mixed.groupBy("source").count().collect())
    assert set(counts) == {"big", "small"} and mixed.columns == docs.columns
    assert abs(counts["big"] - 1500) < 200 and abs(counts["small"] - 4500) < 350
    assert sorted(mixed.collect()) == sorted(mix_sources(docs, {"big": 1.0, "small": 3.0}).collect())
    assert None in dict(mix_sources(docs).groupBy("source").count().collect()) and mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, "x" * RND.randint(0, 900)) for i in range(1500)] + [(i, None) for i in range(1500, 1520)] + [(3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("old"))
    got = assign_shards(docs, shards=16).collect()
    size, homes = [0] * 16, {}
    for r in got:
        size[r["shard"]] += len(r["text"] or "") + 1
        homes.setdefault(r["text"], set()).add(r["shard"])
    assert len(got) == len(rows) and max(size) - min(size) < 1000 and all(len(h) == 1 for h in homes.values())
    hot = spark.createDataFrame([(i, "same text") for i in range(800)], "doc_id long, text string")
    sizes = [r["count"] for r in assign_shards(hot, shards=4).groupBy("shard").count().collect()]
    assert sum(sizes) == 800 and len(sizes) == 4 and max(sizes) < 320
    assert assign_shards(docs.limit(0), shards=16).count() == 0
    places = numbered(hot.withColumn("k", F.col("doc_id") % 3), "k", ["doc_id"], "at").groupBy("k").agg(
        F.countDistinct("at").alias("n"), F.max("at").alias("m"), F.count("*").alias("c")).collect()
    assert all(r["n"] == r["c"] == r["m"] + 1 for r in places)


@pytest.mark.parametrize("capacity", [10, 17])
def test_packing_takes_few_shards(capacity):
    plan = pack([(s, 3, 3 * s) for s in (1, 2, 3, 5, 7)], None, capacity)
    filled = {}
    for kind, a, b, shard in plan:
        filled[shard] = filled.get(shard, 0) + kind * (b - a)
    assert sum(filled.values()) == 54 and max(filled.values()) <= capacity and len(filled) == -(-54 // capacity)


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
    placed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert placed.where("shard BETWEEN 0 AND 15").count() == kept.count() > 0


def test_short_and_unspaced_items_are_found(spark):
    """Made-up items shorter than a seed, and one in a script without spaces."""
    items = spark.createDataFrame([(1, "name four moons"), (2, "今日は天気がいいですね"), (3, "the"), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Please name: four moons!"), (2, "four moons name the"), (3, "昨日、今日は天気がいいですね。"),
                                  (4, "今日は雨です"), (5, None)], "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()} == {(1, 1), (3, 2)}
    assert {r["doc_id"] for r in remove_leaked(docs, items).collect()} == {2, 4, 5}


def test_secrets_of_very_long_texts(spark):
    """Texts that the test builds: none may exhaust the stack or take quadratic time."""
    texts = ["x@a" + ".b" * 500_000, "7" * 1_000_000, "." * 1_000_000, "http://a.example/x " * 50_000,
             "AKIA" + "A" * 16 + " " + "token=abcdef1 " * 30_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    got = {r["doc_id"]: r for r in scan_secrets(rows).select("doc_id", "n_assign", "n_access", "n_hex", "base").collect()}
    assert [(got[i]["n_assign"], got[i]["n_access"], got[i]["n_hex"]) for i in range(5)] == [
        (0, 0, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (30_000, 1, 0)]
    assert [s["start"] for s in got[4]["base"] if s["kind"] == 0] == [21 + 14 * i for i in range(30_000)]


def test_urls_differ_by_their_query(spark):
    """Made-up addresses that only their query tells apart."""
    urls = [f"https://a.org/fr/{i}?view=article" for i in range(40)] + [f"https://b.net/{i}?aff=casino" for i in range(40)]
    urls += ["https://c.io/5?view=article", "https://c.io/5?aff=casino"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r["page_id"]: r["verdict"] for r in filter_urls(pages, URL_RULES).collect()}
    assert (got[80], got[81]) == ("allow", "block")


def test_shards_keep_to_their_capacity(spark):
    sizes = [1 + i * 37 % 2900 for i in range(3000)]
    docs = spark.createDataFrame([(i, f"{i} ".ljust(n, "x")) for i, n in enumerate(sizes)], "doc_id long, text string")
    held = {}
    for row in assign_shards(docs, capacity=30_000).collect():
        held[row["shard"]] = held.get(row["shard"], 0) + len(row["text"]) + 1
    assert max(held.values()) <= 30_000
    assert len(held) <= 1.02 * sum(held.values()) / 30_000 + 1


def test_columns_named_like_helpers_are_kept(spark):
    docs = spark.createDataFrame([(i, "a b", f"text {i}", i, i, i, i, i) for i in range(50)],
                                 "doc_id long, source string, text string, mix_source int, mix_times int, "
                                 "pack_size int, document int, shard int")
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert all(r["mix_source"] == r["mix_times"] == r["document"] == r["doc_id"] for r in mixed.collect())
    packed = assign_shards(docs, shards=4).collect()
    assert len(packed) == 50 and all(r["pack_size"] == r["document"] == r["doc_id"] for r in packed)
    assert {r["shard"] for r in packed} == {0, 1, 2, 3}
