"""Removing byte strings that an earlier document already has, by prefix-free parsing.

Triggers cut the texts into phrases: in every window, the gram with the smallest rolling hash is one, so
equal strings are cut alike wherever they stand. A phrase runs up to the end of a trigger and holds none
before it, so no phrase suffix is the beginning of another one with the same trigger. That is why two small
orders are enough to put all strings around a trigger into corpus order:

- the suffixes of the dictionary, which holds each distinct phrase once, however often it is repeated,
- the suffixes of the parse, which are what follows each phrase in its text.

A string is a phrase suffix and the beginning of what follows. Strings are equal if they have the same
suffix and stand next to each other in the parse's order, with enough bytes in common. The strings of each
trigger meet in one bucket, so Spark orders the corpus trigger by trigger and no task needs it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.llm.pieces import Elements, Shape, covered_ranges, merged_ranges, running, windows_within, with_ranges
from pluvio.llm.substring_dedup import first_owner
from pluvio.llm.text import eights, text_bytes

WINDOW_BYTES = 50
TRIGGER_BYTES = 10


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.zeros(len(keys), dtype=np.uint64)
    new[1:] = ordered[1:] != ordered[:-1]
    out = np.empty_like(new)
    out[order] = np.cumsum(new, dtype=np.uint64)
    return out


def dictionary_ranks(text: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Where the suffix from each byte of ``text`` up to its phrase's end stands in suffix order.

    ``ends`` holds the end of the phrase for each byte; one spare byte follows every phrase. No phrase is
    longer than ``width``. Ranks by eight bytes are joined: as many following ranks as fit in 64 bits
    order so many times the bytes.
    """
    places = np.arange(len(text))
    beyond = np.maximum(8 - (ends - places), 0).astype(np.uint64) * np.uint64(8)
    keys, span = eights(text)[:-1].byteswap(), 8
    # A shift by all 64 bits is undefined, so the spare bytes are set apart.
    keys = keys >> np.minimum(beyond, np.uint64(56)) << np.minimum(beyond, np.uint64(56))
    while True:
        ranks = _ranks(keys) + np.uint64(1)
        ranks[places == ends] = 0
        if span >= width:
            return ranks
        bits = int(ranks.max()).bit_length()
        keys = np.zeros(len(text), np.uint64)
        for step in range(min(64 // bits, -(-width // span))):
            keys = keys << np.uint64(bits) | ranks[np.minimum(places + step * span, ends)]
        span *= 64 // bits


def parse_order(data: np.ndarray, after: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of what follows each place, and how many bytes each has in common with the one before it."""
    view = eights(data)
    blocks = [view[np.minimum(after + at, len(data))].byteswap() for at in range(0, depth, 8)] or [np.zeros(len(after), np.uint64)]
    order = np.lexsort(blocks[::-1])
    common, same = np.zeros(len(after), np.int64), np.ones(len(after), dtype=bool)
    same[:1] = False
    for block in blocks:
        differ = np.zeros(len(after), np.uint64)
        differ[1:] = block[order][1:] ^ block[order][:-1]
        for shift in range(56, -8, -8):
            same &= differ >> np.uint64(shift) == 0
            common += same
    return order, common


def _match(width: int, gram: int):
    def match(data: np.ndarray, unit: Elements, at: np.ndarray, docs: np.ndarray) -> np.ndarray:
        if not len(at):
            return docs
        # All windows of a piece have the same smallest gram. Its places are the triggers.
        first, size = unit.offsets[:-1], np.diff(unit.offsets) - gram + 1
        key = np.minimum.reduceat(unit.grams, np.stack([first, first + size], axis=1).ravel()[:-1])[::2]
        inside, _ = windows_within(unit.offsets, gram)
        triggers = inside[unit.grams[inside] == np.repeat(key, size)]

        # A phrase runs from the first window that meets a trigger up to the trigger's end.
        met = np.searchsorted(triggers, at)
        head = np.flatnonzero(np.diff(met, prepend=-1))
        phrase = np.repeat(np.arange(len(head)), np.diff(np.append(head, len(at))))
        begin, last = at[head], triggers[met[head]]
        _, entry, entry_of = np.unique(running(unit.grams)(begin, last + 1), return_index=True, return_inverse=True)
        length = last[entry] + gram - begin[entry]
        starts = np.cumsum(length + 1) - (length + 1)
        source = np.arange(int(length.sum()) + len(length)) + np.repeat(begin[entry] - starts, length + 1)
        text = data[np.minimum(source, len(data) - 1)]
        ranks = dictionary_ranks(text, np.repeat(starts + length, length + 1), width)
        suffix = ranks[starts[entry_of[phrase]] + at - begin[phrase]]

        # What a window still needs behind its phrase tells how far the parse has to agree.
        order, common = parse_order(data, last + gram, width - gram)
        need = (at + width - last[phrase] - gram).astype(np.uint16)
        by_need = np.argsort(need, kind="stable")
        bounds = np.searchsorted(need[by_need], np.arange(width - gram + 2))
        follows, place, classes = np.empty(len(at), np.uint64), np.empty(len(order), np.int64), 0
        for depth, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
            if low < high:
                place[order] = np.cumsum(common < depth) + classes
                follows[by_need[low:high]] = place[phrase[by_need[low:high]]]
                classes += len(order) + 1
        return first_owner(suffix * np.uint64(classes + 1) + follows, docs)

    return match


def drop_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, trigger: int = TRIGGER_BYTES) -> DataFrame:
    """Texts without the bytes that a smaller document already has in the same string.

    A byte goes if a string of ``window`` bytes around it also starts in a document with a
    smaller ``doc_id``. Strings are judged on the texts as given, may overlap and never cross
    documents. Returns ``doc_id``, ``kept`` (remaining bytes; a cut may fall inside a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs), one row per row of
    ``docs``; other columns are ignored.

    A null text is empty. Rows that repeat a ``doc_id`` count as one document and get the
    same result. A row without ``doc_id`` is returned whole and compared with none.
    """
    shape = Shape("bytes", window, min(trigger, window))
    ranges = covered_ranges(docs, shape, _match(shape.width, shape.gram))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed, spans = [], [], [], []
            for text, found in zip(text_bytes(batch.column(1)), batch.column(2)):
                data, runs = text.as_py(), []
                total.append(len(data))
                if found.is_valid:
                    runs = merged_ranges(*(x.to_numpy() for x in found.values.flatten()))
                    edges = [0, *(x for run in runs for x in run), len(data)]
                    data = b"".join(data[x:y] for x, y in zip(edges[::2], edges[1::2]))
                removed.append(total[-1] - len(data))
                spans.append(len(runs))
                kept.append(data)
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (total, removed, spans))],
                                  names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_ranges(docs, ranges).mapInArrow(keep, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
