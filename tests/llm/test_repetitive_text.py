"""Repeated strings in texts that consist of little else; all made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pluvio.llm import suffix_dedup


def repetitive_texts(letters: str) -> list[str]:
    """Texts put together from a few passages over a small alphabet, some of them one letter long."""
    draw = random.Random(letters)
    passages = ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 90))) for _ in range(8)] + [letters[0] * 70]
    return ["".join(draw.choices(passages, k=draw.randrange(1, 12))) for _ in range(60)]


@pytest.mark.parametrize("letters, window, trigger", [("ab", 50, 10), ("ab\0", 20, 8), ("aé", 9, 9), ("abc", 12, 1)])
def test_repetitive_texts_keep_each_string_once(spark, letters, window, trigger):
    texts = repetitive_texts(letters)
    first: dict = {}
    expected = {}
    for doc, text in enumerate(texts):
        data, gone = text.encode(), set()
        for k in range(len(data) - window + 1):
            if first.setdefault(data[k:k + window], doc) < doc:
                gone.update(range(k, k + window))
        expected[doc] = bytes(x for k, x in enumerate(data) if k not in gone)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.drop_repeated_bytes(docs, window, trigger).collect()} == expected


def test_dictionary_suffixes_are_in_order():
    # Each phrase ends with the first "#", so no suffix is the beginning of another one.
    phrases = [b"banana#", b"bandana band#", b"a#", b"anana#", b"a\0a#"]
    text = np.frombuffer(b"".join(p + b"?" for p in phrases), np.uint8)
    stops = np.flatnonzero(text == ord("?"))
    ends = stops[np.searchsorted(stops, np.arange(len(text)))]
    ranks = suffix_dedup.dictionary_ranks(text, ends, 20)
    inside = [k for k in range(len(text)) if k < ends[k]]
    suffixes = {k: text[k:ends[k]].tobytes() for k in inside}
    assert sorted(inside, key=lambda k: (ranks[k], k)) == sorted(inside, key=lambda k: (suffixes[k], k))
    assert len(set(ranks[inside].tolist())) == len(set(suffixes.values()))
