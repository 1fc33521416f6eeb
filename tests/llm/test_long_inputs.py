"""Very long texts, words and hosts, and benchmarks too large for every task to hold; all made up."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from pluvio.llm import decontamination, toxicity, url_filter

WORDS = [f"w{i}" for i in range(40)]


def overlap(docs: list[tuple], items: list[tuple]) -> dict:
    """What ``benchmark_overlap`` returns, by comparing every window with every document."""
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))

    grams: dict = {}
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            grams.setdefault(tuple(words[k:k + 13]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for size in {len(g) for g in grams}:
            for k in range(len(words) - size + 1):
                if (gram := tuple(words[k:k + size])) in grams:
                    hit |= set(range(k, k + size))
                    found |= grams[gram]
        out[doc] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return out


@pytest.mark.parametrize("held", [0, 10 ** 6])
def test_overlap_with_a_benchmark_of_any_size(spark, monkeypatch, held):
    monkeypatch.setattr(decontamination, "BROADCAST_NGRAMS", held)
    draw = random.Random(6)
    long = [draw.choice(WORDS) for _ in range(100_000)]
    items = [(1, " ".join(long[500:530])), (2, " ".join(long[99_980:])), (3, "W1, w2!"), (4, None), (5, "..."), (6, "never there"), (7, " ".join(long[510:523])),
             (None, " ".join(long[900:920]))]
    docs = [(1, " ".join(long)), (2, " ".join(long[505:525]) + " new" * 50), (3, None), (4, ""), (5, "w1"), (6, "x w1-w2 x"), (7, " ".join(long[500:512]))]
    found = decontamination.benchmark_overlap(spark.createDataFrame([(*d, "") for d in docs], "doc_id long, text string, words string"),
                                              spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = overlap(docs, [(i, t) for i, t in items if i])
    unnamed = overlap(docs, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == {
        i: (n, unnamed[i][1], names, unnamed[i][3]) for i, (n, _, names, _) in expected.items()}


def test_long_words_are_no_burden_to_the_toxicity_grammar():
    grammar, began = toxicity.Grammar({"moron": 3.0}, np.zeros(13)), time.monotonic()
    assert grammar.features("You " + "moron" * 200_000).max() > 0
    assert time.monotonic() - began < 2


def test_long_hosts_are_no_burden_to_the_url_filter(spark):
    began = time.monotonic()
    assert list(url_filter.candidates("a." * 500_000 + "example.com", "/en/x", [1, 4], 2)) == ["example.com/", "example.com/en/", "com/", "com/en/"]
    assert list(url_filter.candidates("com.", "/", [1], 3)) == ["com./"] and not list(url_filter.candidates("", "/", [1], 3))
    assert time.monotonic() - began < 1
