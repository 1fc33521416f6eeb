"""How the grammar reads clauses; all sentences are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pluvio.llm import toxicity
from pluvio.llm.toxicity import AFTER, BEFORE, Near


@pytest.mark.parametrize("text, reading", [
    ("I will kill you.", ("threat", True, "said")),
    ("You are a moron.", ("insult", True, "said")),
    ("What a moron!", ("insult", False, "said")),
    ("You are not a moron.", ("insult", True, "denied")),
    ("Ich werde dich schlagen nicht", ("threat", True, "denied")),
    ("'moron', he said", ("insult", True, "reported")),
    ("She wrote that moron", ("insult", True, "reported")),
    ("moron and then a very long rest in which he said", ("insult", False, "said")),
    ("They said so. A moron", ("insult", False, "said")),
])
def test_context_on_both_sides(text, reading):
    features = toxicity.Grammar({"moron ": 3.0}, np.zeros(13)).features(text)
    assert toxicity.READINGS[int(features.argmax())] == reading and np.count_nonzero(features) == 1


def test_a_composed_transducer_writes_what_its_parts_write_in_turn():
    draw = random.Random(2)
    for whole, parts in ((BEFORE, [Near("target", "aimed", 5), Near("negation", "denied", 2), Near("report", "reported", 7)]),
                         (AFTER, [Near("target", "aimed", 4), Near("negation", "denied", 2), Near("report", "reported", 4)])):
        for _ in range(200):
            symbols = [(draw.choice(["insult", "threat", "target", "negation", "report", "other", "other"]), frozenset()) for _ in range(20)]
            expected = symbols
            for part in parts:
                state, out = part.start, []
                for symbol in expected:
                    state, symbol = part.step(state, symbol)
                    out.append(symbol)
                expected = out
            assert whole.read(symbols) == expected
