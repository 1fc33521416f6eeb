"""Language identification by cross-parsing.

A text is cut from left to right into the longest phrases that occur in a language's sample.
A text in that language needs few phrases, since long stretches of it occur there. Each
language's sample is a suffix automaton, which follows all its substrings at once; texts are
cut into rows of equal length so that one array operation moves all of them by a letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.text import slices

# A language is learnt from so many texts at most, and from so many bytes of these.
SAMPLE_TEXTS, SAMPLE_BYTES = 60, 24_000
SHORT = 40
ROW, SLICE_BYTES = 512, 2 << 20
# Letters: one class for each ASCII letter (either case) and each byte beyond ASCII, 0 for others.
_CLASS = np.zeros(256, dtype=np.int32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)


def letters(data: np.ndarray) -> np.ndarray:
    """Letter classes of some bytes. Everything between words is 0, once per gap."""
    found = _CLASS[data]
    return found[(found > 0) | np.concatenate([[True], found[:-1] > 0])] if len(found) else found


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions by state of the smallest automaton that reads exactly the substrings of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


class Parser:
    """Counts phrases of texts against samples of several languages."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        texts = [letters(np.frombuffer(samples[x], np.uint8)) for x in self.languages]
        # Letters that no sample holds share the last column: they never continue a phrase.
        used = np.unique(np.concatenate(texts)) if texts else np.zeros(0, np.int64)
        self.column = np.full(155, len(used), dtype=np.int32)
        self.column[used] = np.arange(len(used))
        self.width = len(used) + 1
        tables, self.roots, base = [], [], 0
        for text in texts:
            moves = suffix_automaton(self.column[text])
            table = np.full((len(moves), self.width), -1, dtype=np.int32)
            for state, ways in enumerate(moves):
                table[state, list(ways.keys())] = np.array(list(ways.values()), dtype=np.int32) + base
            tables.append(table)
            self.roots.append(base)
            base += len(moves)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)

    def phrases(self, text: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """Phrases per text and language. ``text`` holds letters, ``owner`` each letter's text."""
        counts = np.zeros((texts, len(self.languages)), dtype=np.int64)
        if not len(text):
            return counts
        size = np.bincount(owner, minlength=texts)
        rows = -(-size // ROW)
        of = np.repeat(np.arange(texts), rows)
        first = np.cumsum(size) - size
        start = np.repeat(first, rows) + ROW * (np.arange(len(of)) - np.repeat(np.cumsum(rows) - rows, rows))
        length = np.minimum(ROW, np.repeat(first + size, rows) - start)
        order = np.argsort(-length, kind="stable")
        of, start, length = of[order], start[order], length[order]
        column = self.column[text]
        alive = np.searchsorted(-length, -np.arange(ROW), side="left")
        for k, root in enumerate(self.roots):
            state = np.full(len(of), root, dtype=np.int32)
            found = np.ones(len(of), dtype=np.int64)
            for step in range(int(length[0])):
                n = int(alive[step])
                letter = column[start[:n] + step]
                new = self.table[state[:n] * self.width + letter]
                stuck = np.flatnonzero(new < 0)
                if len(stuck):
                    found[stuck] += 1
                    again = self.table[root * self.width + letter[stuck]]
                    new[stuck] = np.where(again < 0, root, again)
                state[:n] = new
            counts[:, k] = np.bincount(of, weights=found, minlength=texts)
        return counts


def learn(docs: DataFrame) -> dict[str, bytes]:
    """A text sample for each value of ``lang``, from the documents with the smallest id hashes.

    Rows without text or language are passed over. At most ``SAMPLE_TEXTS`` texts and
    ``SAMPLE_BYTES`` bytes serve per language, and of each text the first eighth of
    ``SAMPLE_BYTES`` in characters. Texts of up to ``SHORT`` characters serve only where a
    language has no longer ones.
    """
    part = F.substring("text", 1, SAMPLE_BYTES // 8)
    first = F.row_number().over(Window.partitionBy("lang").orderBy("short", F.xxhash64("doc_id"), "doc_id"))
    rows = (docs.where("lang is not null and text <> ''").select("lang", "doc_id", part.alias("text"), (F.length("text") <= SHORT).alias("short"))
            .withColumn("place", first).where(F.col("place") <= SAMPLE_TEXTS)).collect()
    longer, samples = {r.lang for r in rows if not r.short}, {}
    for row in sorted((r for r in rows if not r.short or r.lang not in longer), key=lambda r: (r.lang, r.place)):
        samples[row.lang] = (samples.get(row.lang, b"") + row.text.encode() + b"\n")[:SAMPLE_BYTES]
    return samples


_PARSERS: dict[int, Parser] = {}


def identify(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """The language whose sample needs the fewest phrases for each whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1: how far the runner-up is behind),
    one row per row of ``docs``; other columns are ignored. Equal counts go to the first
    language in name order. Without a letter, a text or a language to choose from it is ``und``.
    """
    key = hash(tuple(sorted(samples.items())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _PARSERS.get(key) or _PARSERS.setdefault(key, Parser(samples))
        for batch in batches:
            for row, data, offsets in slices(batch.column(1), SLICE_BYTES):
                texts = len(offsets) - 1
                found = _CLASS[data]
                owner = np.repeat(np.arange(texts), np.diff(offsets))
                kept = (found > 0) | np.concatenate([[True], found[:-1] > 0])[:len(found)]
                counts = own.phrases(found[kept], owner[kept], texts)
                some = np.bincount(owner[(found > 0) & (found < 27)], minlength=texts) > 0
                # Beyond ASCII, only the characters themselves tell letters from symbols.
                for k in np.flatnonzero(~some & (np.bincount(owner[found > 0], minlength=texts) > 0)):
                    some[k] = any(map(str.isalpha, data[offsets[k]:offsets[k + 1]].tobytes().decode(errors="replace")))
                names, scores = ["und"] * texts, np.zeros(texts)
                if own.languages:
                    best = counts.argmin(axis=1)
                    ranked = np.sort(counts, axis=1)
                    second = ranked[:, 1] if len(own.languages) > 1 else 2 * ranked[:, 0]
                    scores = np.where(some, 1 - ranked[:, 0] / np.maximum(second, 1), 0.0)
                    names = [own.languages[b] if s else "und" for b, s in zip(best, some)]
                yield pa.record_batch([batch.column(0).slice(row, texts), pa.array(names, pa.string()), pa.array(scores)],
                                      names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
