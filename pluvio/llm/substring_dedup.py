"""Removing word sequences that an earlier document already has.

Each text is cut into super-k-mers: runs of windows that share a minimiser (the smallest
hash of three words inside a window). A super-k-mer travels as one packed string to the
bucket of its minimiser, where sorting brings equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.llm.pieces import Elements, Shape, covered_ranges, merged_ranges, running, with_ranges
from pluvio.llm.text import text_bytes

WINDOW_WORDS = 13
MINIMISER_WORDS = 3


def first_owner(labels: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The smallest document among the rows that share a label, for each row."""
    order = np.argsort(labels, kind="stable")
    ordered = labels[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.minimum.reduceat(docs[order], heads)
    out = np.empty_like(docs)
    out[order] = np.repeat(least, np.diff(np.append(heads, len(order))))
    return out


def _match(width: int, gram: int):
    def match(data: np.ndarray, unit: Elements, at: np.ndarray, docs: np.ndarray) -> np.ndarray:
        return first_owner(running(unit.grams)(at, at + width - gram + 1), docs)

    return match


def drop_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, minimiser: int = MINIMISER_WORDS) -> DataFrame:
    """Texts without the words that a smaller document already has in the same sequence.

    A word goes if a window of ``window`` words around it also starts in a document with a
    smaller ``doc_id``. Windows are judged on the texts as given and never cross documents.
    Returns ``doc_id``, ``kept`` (remaining words joined by one space), ``n_words`` and
    ``n_removed``, one row per row of ``docs``; other columns are ignored.

    A null or empty text has no words. Rows that repeat a ``doc_id`` count as one document
    and get the same result. A row without ``doc_id`` is returned whole and compared with none.
    """
    shape = Shape("words", window, min(minimiser, window))
    ranges = covered_ranges(docs, shape, _match(shape.width, shape.gram))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, found in zip(text_bytes(batch.column(1)), batch.column(2)):
                words = text.as_py().split()
                total.append(len(words))
                if found.is_valid:
                    spans = found.values.flatten()
                    at, rest = 0, []
                    for start, stop in merged_ranges(*(x.to_numpy() for x in spans)):
                        rest += words[at:start]
                        at = stop
                    words = rest + words[at:]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
                                   pa.array(removed, pa.int64())], names=["doc_id", "kept", "n_words", "n_removed"])

    return with_ranges(docs, ranges).mapInArrow(keep, "doc_id long, kept string, n_words long, n_removed long")
