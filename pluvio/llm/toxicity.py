"""Scoring toxic texts with a weighted finite-state grammar.

Words become symbols: an insult, a threat, a target, a negation, a report or anything else. One
transducer each marks insults and threats near a target, a negation or a report, and passes the
symbols on. The three are composed into one that reads a clause forwards, for what stands before a
word, and another that reads it backwards, for what follows. So each insult or threat gets a reading
(such as "an insult, aimed at someone, not denied"). Only the matched clauses of a text count.

The words and stems that insult, their weights and the weight of each reading are learnt from
a bounded sample of labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The classifier is fitted on so many labelled texts at most, none longer than this in bytes.
SAMPLE_TEXTS, SAMPLE_BYTES = 5_000, 20_000
# How surprising a stem's link with toxic texts must be (twice the log-likelihood ratio).
EVIDENCE = 24.0
LONGEST_STEM = 12

# Word lists of the grammar in English, German, French and Spanish.
INSULTS = ("idiot", "moron", "stupid", "loser", "pathetic", "worthless", "scum", "dumb", "trottel", "abschaum", "dummkopf",
           "imbécile", "crétin", "abruti", "imbécil", "estúpido", "estúpida")
THREATS = frozenset("kill hurt destroy shoot stab töten umbringen schlagen tuer frapper matar golpear".split())
TARGETS = frozenset("you your yours he she they him her them du dich dir ihr euch tu toi vous il elle ils te tú usted ustedes él ella".split())
NEGATIONS = frozenset("not never no nobody isn't aren't nicht nie kein keine pas jamais aucun nunca jamás ningún".split())
REPORTS = frozenset("said says called quoted wrote claimed sagte nannte schrieb dit disait écrit dijo llamó escribió".split())

_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
READINGS = [(what, aimed, how) for what in ("insult", "threat") for aimed in (False, True) for how in ("said", "denied", "reported")]


# A word's class and what is known of its surroundings.
Symbol = tuple[str, frozenset[str]]
KINDS = {word: kind for kind, words in (("threat", THREATS), ("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS)) for word in words}


@dataclass(frozen=True)
class Near:
    """A transducer that adds ``mark`` to insults and threats up to ``reach`` words behind one of class ``kind``."""

    kind: str
    mark: str
    reach: int
    start = 0

    def step(self, state: int, symbol: Symbol) -> tuple[int, Symbol]:
        kind, marks = symbol
        if kind == self.kind:
            return self.reach, symbol
        return max(0, state - 1), (kind, marks | {self.mark} if state and kind in ("insult", "threat") else marks)


class Composed:
    """Two transducers as one: the second reads what the first writes. Steps are remembered."""

    def __init__(self, first: Near | Composed, second: Near):
        self.first, self.second, self.start = first, second, (first.start, second.start)
        self.steps: dict = {}

    def step(self, state: tuple, symbol: Symbol) -> tuple[tuple, Symbol]:
        if (state, symbol) not in self.steps:
            one, between = self.first.step(state[0], symbol)
            two, out = self.second.step(state[1], between)
            self.steps[state, symbol] = (one, two), out
        return self.steps[state, symbol]

    def read(self, symbols: list[Symbol]) -> list[Symbol]:
        state, out = self.start, []
        for symbol in symbols:
            state, symbol = self.step(state, symbol)
            out.append(symbol)
        return out


BEFORE = Composed(Composed(Near("target", "aimed", 5), Near("negation", "denied", 2)), Near("report", "reported", 7))
AFTER = Composed(Composed(Near("target", "aimed", 4), Near("negation", "denied", 2)), Near("report", "reported", 4))


def readings(kinds: list[str]) -> list[Symbol]:
    """The word classes of a clause with what stands on both sides of each."""
    return AFTER.read(BEFORE.read([(kind, frozenset()) for kind in kinds])[::-1])[::-1]


@dataclass
class Grammar:
    """Weights of insulting stems (a final space marks a whole word) and of clause readings."""

    stems: dict[str, float]
    readings: np.ndarray

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem in [*self.stems, *(f"{w} " for w in sorted(THREATS))]:
            found.add_word(stem.rstrip(" "), len(stem.rstrip(" ")))
        found.make_automaton()
        return found

    def weight(self, word: str) -> float:
        known = [self.stems.get(f"{word} ", 0.0), *(self.stems.get(word[:k], 0.0) for k in range(3, min(len(word), self.longest + 1)))]
        return max(known)

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.stems), default=0)

    def clauses(self, text: str) -> Iterator[str]:
        """Clauses in which a word begins like an insult or a threat."""
        done = 0
        for last, size in self.automaton.iter(text):
            start = last + 1 - size
            if start < done or start and text[start - 1].isalpha():
                continue
            begin = max(done, *(text.rfind(mark, done, start) + 1 for mark in ".!?;:\n"))
            end = _CLAUSE_END.search(text, last)
            done = end.end() if end else len(text)
            yield text[begin:done]

    def features(self, text: str) -> np.ndarray:
        """The weight of matched clauses by reading, damped so that repeats add ever less."""
        total = np.zeros(len(READINGS))
        for clause in self.clauses(text.lower()):
            words = _WORD.findall(clause)
            weights = [0.0 if word in KINDS else self.weight(word) for word in words]
            kinds = ["insult" if weight else KINDS.get(word, "other") for word, weight in zip(words, weights)]
            for (kind, marks), weight in zip(readings(kinds), weights):
                if kind in ("insult", "threat"):
                    how = "reported" if "reported" in marks else "denied" if "denied" in marks else "said"
                    total[READINGS.index((kind, "aimed" in marks, how))] += weight or 1
        return np.log1p(total)

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(self.readings[0] + self.features(text) @ self.readings[1:])))))


def _signs(words: set[str]) -> set[str]:
    """The stems that some words continue."""
    return {w[:k] for w in words for k in range(3, min(len(w) - 1, LONGEST_STEM) + 1)}


def _telling(toxic: list[set[str]], clean: list[set[str]]) -> dict[str, float]:
    """Signs that toxic texts have far more often, shortest first, with their log odds."""
    bad = Counter(s for signs in toxic for s in signs)
    bad = Counter({s: n for s, n in bad.items() if n > 2})
    good = Counter(s for signs in clean for s in signs & bad.keys())
    share, out = len(toxic) / max(1, len(toxic) + len(clean)), {}
    for sign in sorted(bad, key=lambda s: (len(s), s)):
        a, b = bad[sign], good[sign]
        evidence = 2 * (a * math.log(a / (a + b) / share) + (b * math.log(b / (a + b) / (1 - share)) if b else 0))
        if a >= 4 * b and evidence >= EVIDENCE:
            out[sign] = math.log((a + 0.5) / (len(toxic) + 1) / ((b + 0.5) / (len(clean) + 1)))
    return out


def learn_stems(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Words that insult (with a final space), then the shortest stems of further such words."""
    toxic, clean = ([set(_WORD.findall(text.lower())) for text in texts] for texts in (toxic, clean))
    known = _telling(toxic, clean)
    seen = set().union(*clean)
    known |= {word: 3.0 for word in INSULTS if word not in known and word not in seen}
    learnt = {f"{word} ": weight for word, weight in known.items()}
    stems = _telling(*([_signs(words - known.keys()) for words in texts] for texts in (toxic, clean)))
    return learnt | {s: w for s, w in stems.items() if not any(s[:k] in stems for k in range(3, len(s)))}


def fit_readings(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, the constant first, by Newton's method with a mild penalty."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-3, *[0.3] * features.shape[1]])
    prior = np.array([0.0, *[1.0] * features.shape[1]])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (toxic - p) - penalty @ (weights - prior))
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame) -> Grammar:
    """A grammar learnt from texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks.

    Takes the ``SAMPLE_TEXTS`` labelled documents with the smallest hash of their id. Half of
    them show which words insult, the other half how much each reading tells. Rows without text
    or label are passed over; without any label only the word lists of the grammar serve.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_TEXTS))
    sample = (docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES)
              .join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id"))
    texts, toxic = sample["text"].to_pylist(), np.array(sample["toxic"].to_pylist(), dtype=float)
    stems = learn_stems([t for t, y in zip(texts[::2], toxic[::2]) if y], [t for t, y in zip(texts[::2], toxic[::2]) if not y])
    grammar = Grammar(stems, np.zeros(1 + len(READINGS)))
    features = np.array([grammar.features(t) for t in texts[1::2]]).reshape(-1, len(READINGS))
    grammar.readings = fit_readings(features, toxic[1::2]) if len(features) else np.array([-2.0, *[1.0] * len(READINGS)])
    return grammar


def score(docs: DataFrame, grammar: Grammar, keep: float | None = None) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of each whole text, one row per row of ``docs``.

    Null and empty texts get the score of a text without matches. With ``keep``, the rows of
    ``docs`` with a smaller score come back instead, with all their columns.
    """
    stems, readings, at = grammar.stems, grammar.readings, docs.columns.index("text") if keep is not None else 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Grammar(stems, readings)
        for batch in batches:
            scores = pa.array([own.score(text.as_py() or "") for text in batch.column(at)], pa.float64())
            yield (pa.record_batch([batch.column(0), scores], names=["doc_id", "score"]) if keep is None
                   else batch.filter(pc.less(scores, keep)))

    if keep is not None:
        return docs.mapInArrow(run, docs.schema)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
