"""Tokenizer jobs against the tokenizers' own libraries and brute force, on made-up texts."""

import os
import random
import tracemalloc
from collections import Counter

import pytest
import tiktoken
from tokenizers import Tokenizer

from tidemark.llm.alignment import align_tokens, tokenizer_pair, weigh_links
from tidemark.llm.byte_pairs import (PIECES, PairTransducer, decode_tokens, encode_texts, read_ranks, read_vocabulary,
                                     streamed_text)
from tidemark.llm.queries import vocabulary

TEXTS = [None, "", " ", "a", "It's 12345 o'clock,  isn't it?\n\n\tYes", "naïve café — 你好，世界", "🙂🙃 x",
         "<|endoftext|> is text", "<s> too </s>", "ab" * 3000, "aaaaa" * 50, "a▁b", "one two", "one two", "\x00\x01"]


def _texts():
    rnd = random.Random(5)
    alphabets = ["ab", "the of and ", "0123456789abcdef", "".join(map(chr, range(32, 0x500, 3))), " \t\n x"]
    return TEXTS + ["".join(rnd.choices(x, k=rnd.randint(1, 300))) for x in alphabets for _ in range(20)]


@pytest.fixture(scope="module")
def ranks():
    return vocabulary("byte_bpe_multi_50k.tiktoken")


def test_transducer_equals_the_library(ranks):
    library = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=read_ranks(ranks), special_tokens={})
    machine = PairTransducer(read_ranks(ranks))
    for text in _texts():
        assert machine.encode(text or "") == library.encode_ordinary(text or "")


def test_forgetting_changes_nothing(ranks, monkeypatch):
    monkeypatch.setattr("tidemark.llm.byte_pairs.MOST_REMEMBERED", 50)
    small, whole = PairTransducer(read_ranks(ranks)), "".join(x or "" for x in _texts())
    assert "".join(streamed_text(small.tokens, small.encode(whole))) == whole
    monkeypatch.undo()
    assert small.encode(whole) == PairTransducer(read_ranks(ranks)).encode(whole)


def test_rare_words_take_little_memory(ranks):
    machine, rnd = PairTransducer(read_ranks(ranks)), random.Random(7)
    text = " ".join("".join(rnd.choices("abcdefghijklmnop", k=12)) for _ in range(4000))
    tracemalloc.start()
    machine.encode(text)
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 10_000_000


def test_new_words_need_few_merges(ranks, monkeypatch):
    machine, rnd, merged = PairTransducer(read_ranks(ranks)), random.Random(7), []
    merge = machine.merge
    monkeypatch.setattr(machine, "merge", lambda data, *more: merged.append(data) or merge(data, *more))
    machine.encode(" ".join("".join(rnd.choices("abcdefghijklmnop", k=12)) for _ in range(4000)))
    assert len(merged) == len(set(merged)) < 4000    # no token is taken apart twice


def test_decoder_joins_cut_characters(ranks, monkeypatch):
    monkeypatch.setattr("tidemark.llm.byte_pairs.DECODED_AT_ONCE", 1)
    machine = PairTransducer(read_ranks(ranks))
    single = [machine.ranks[bytes([x])] for x in "é🙂z".encode()]
    assert list(streamed_text(machine.tokens, single)) == ["", "é", "", "", "", "🙂", "z", ""]
    assert "".join(streamed_text(machine.tokens, [single[0], single[-1], 10**6])) == "�z�"


def test_round_trip_of_a_table(spark, ranks):
    rows = spark.createDataFrame([(i, x, -i) for i, x in enumerate(_texts())], "id int, text string, token_ids int")
    back = decode_tokens(encode_texts(rows, ranks), ranks).collect()
    assert [(r.id, r.decoded) for r in back] == [(i, x or "") for i, x in enumerate(_texts())]
    assert back[0].token_ids == [] and not encode_texts(rows.limit(0), ranks).collect()


def _spans(ids, table):
    at = 0
    for i in ids:
        yield at, (at := at + len(table[i])), i


@pytest.mark.parametrize("most_broadcast", [1_000_000, 100])
def test_alignment_equals_brute_force(spark, most_broadcast):
    files = [vocabulary(x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    pair = tokenizer_pair(*files)
    own = Tokenizer.from_str(files[0].decode())
    own.encode_special_tokens = True
    texts, expected, held = [x if x is None else x[:400] for x in _texts()], {}, Counter()
    for row, text in enumerate(texts):
        a, b = pair.encode(text or "")
        assert a == (own.encode(f" {text}", add_special_tokens=False).ids if text and text != "a▁b" else [])
        left, right = list(_spans(a, pair.bytes_a)), list(_spans(b, pair.bytes_b))
        ends = sorted({x[1] for x in left} & {x[1] for x in right})
        groups = [[[i for _, y, i in side if start < y <= end] for side in (left, right)]
                  for start, end in zip([0, *ends], ends)]
        links = Counter((i, j) for s, e, i in left for t, f, j in right if s < f and t < e)
        expected[row] = [len(a), len(b), len(ends), sum(len(x) * len(y) for x, y in groups),
                         ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups), links]
        held.update(links.keys())
    best = Counter()
    for (i, _), rows in held.items():
        best[i] = max(best[i], rows)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    got = weigh_links(align_tokens(rows, *files), most_broadcast).drop("text").collect()
    assert len(got) == len(texts)
    for row in got:
        *plain, links = expected[row.id]
        assert list(row) == [row.id, *plain, links.total(), sum(n for x, n in links.items() if held[x] == best[x[0]]),
                             sum(n * held[x] for x, n in links.items())]


def test_missing_vocabulary_is_an_error(tmp_path):
    with pytest.raises(FileNotFoundError):
        read_vocabulary(os.path.join(tmp_path, "none.tiktoken"))

