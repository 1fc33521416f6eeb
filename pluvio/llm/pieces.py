"""Finding strings that also start in an earlier document, without comparing documents.

Two equal windows have the same smallest gram. So each text is cut wherever the smallest
gram of the sliding window changes, and a piece (a run of windows and the elements they
span) goes to the bucket of its smallest gram. Equal windows always meet in one bucket,
and a piece of many overlapping windows travels as one string.

Copies inside one slice of the input are settled before the shuffle: only the copy of the
smallest document travels, so a passage that a third of all documents share reaches its
bucket once per slice. The other copies are already known to be covered.

Rows between the two halves are ``(bucket, payload)``, where a payload packs the pieces of
one slice for one bucket. Results are ranges ``(doc_id, start, stop)`` of covered elements.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.text import eights, grams, mix, slices, word_hashes, words

# Bytes of text cut at one time, and bytes of pieces that a bucket should hold.
SLICE_BYTES = {"bytes": 2 << 20, "words": 6 << 20}
BUCKET_BYTES = 32 << 20
# Pieces are most of what is shuffled, so they are packed tightly.
LEVEL = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_RANGES = "doc_id long, start long, stop long"


@dataclass(frozen=True)
class Shape:
    """What a window is: ``width`` elements (bytes or words), cut by grams of ``gram``."""

    unit: str
    width: int
    gram: int

    @property
    def reach(self) -> int:
        """Grams in a window."""
        return self.width - self.gram + 1


@dataclass
class Elements:
    """The elements of some texts: byte bounds, offsets per text and gram hashes."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    grams: np.ndarray


def elements(data: np.ndarray, offsets: np.ndarray, shape: Shape) -> Elements:
    if shape.unit == "words":
        starts, ends, per_text = words(data, offsets)
        return Elements(starts, ends, per_text, grams(word_hashes(data, starts, ends), shape.gram))
    view, size = eights(data), max(0, len(data) - shape.gram + 1)
    out = view[:size] * _ODD
    if shape.gram > 8:
        out ^= out >> np.uint64(32)
        out += view[shape.gram - 8:shape.gram - 8 + size]
    else:
        out = view[:size] & np.uint64((1 << (8 * shape.gram)) - 1)
    at = np.arange(len(data) + 1)
    return Elements(at[:-1], at[1:], offsets, mix(out))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest and len(values) > rest else values[:max(0, len(values) - rest)]


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse; kept, since every slice needs them."""
    if len(_POWERS[0]) < size:
        for k, factor in enumerate((int(_ODD), pow(int(_ODD), -1, 1 << 64))):
            steps = np.full(size, np.uint64(factor), dtype=np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS


def running(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any ranges of ``values``, each in constant time."""
    powers, back = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:len(values)], out=total[1:])
    return lambda start, stop: mix((total[stop] - total[start]) * back[start] + (stop - start).astype(np.uint64))


def windows_within(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window of ``width`` starts and stays in its text, and the text's number."""
    room = np.maximum(np.diff(offsets) - width + 1, 0)
    text = np.repeat(np.arange(len(room)), room)
    first = np.repeat(offsets[:-1] - (np.cumsum(room) - room), room)
    return np.arange(len(text)) + first, text


def _pack(doc: np.ndarray, start: np.ndarray, size: np.ndarray, text: bytes) -> bytes:
    """Rows in order of document and start, as small steps laid out byte plane by byte plane."""
    steps = np.diff(start, prepend=np.int64(0))
    first = np.flatnonzero(np.diff(doc, prepend=~doc[:1]))
    steps[first] = start[first]
    heads = np.concatenate([np.diff(doc, prepend=np.int64(0)), steps, size]).astype("<i8")
    planes = heads.view(np.uint8).reshape(-1, 8).T.tobytes()
    return zstandard.ZstdCompressor(level=LEVEL).compress(struct.pack("<q", len(doc)) + planes + text)


def _unpack(payload: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    plain = zstandard.ZstdDecompressor().decompress(payload)
    (n,) = struct.unpack_from("<q", plain)
    heads = np.frombuffer(plain, dtype=np.uint8, count=24 * n, offset=8).reshape(8, -1).T.copy().view("<i8").ravel()
    doc, steps = np.cumsum(heads[:n]), heads[n:2 * n]
    first = np.flatnonzero(np.diff(doc, prepend=~doc[:1]))
    total = np.cumsum(steps)
    return doc, total - np.repeat(total[first] - steps[first], np.diff(np.append(first, n))), heads[2 * n:], plain[8 + 24 * n:]


def _cut(doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, shape: Shape, buckets: int
         ) -> Iterator[tuple[int, bytes]]:
    """Pieces of one slice for each bucket, and ranges already known to be covered."""
    unit = elements(data, offsets, shape)
    at, text = windows_within(unit.offsets, shape.width)
    if not len(at):
        return
    key = smallest(unit.grams, shape.reach)[at]
    change = np.flatnonzero((key[1:] != key[:-1]) | (text[1:] != text[:-1])) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change, [len(at)]]) - 1
    key, doc = key[first], doc_ids[text[first]]
    start, stop = at[first], at[last] + shape.width
    inside = start - unit.offsets[text[first]]
    content = running(unit.grams)(start, stop - shape.gram + 1)
    del at, text, change, first, last
    order = np.lexsort((doc, content))
    head = np.concatenate([[True], content[order][1:] != content[order][:-1]])
    least = np.empty_like(doc)
    least[order] = doc[order][head][np.cumsum(head) - 1]
    sent = doc == least
    rows = np.flatnonzero(sent)
    bucket = (key[rows] % np.uint64(buckets)).astype(np.int64)
    rows = rows[np.argsort(bucket, kind="stable")]
    bounds = np.searchsorted(np.sort(bucket), np.arange(buckets + 1)) if buckets < len(rows) else None
    if bounds is None:
        found, begins = np.unique(np.sort(bucket), return_index=True)
        bounds = np.append(begins, len(rows))
    else:
        found = np.arange(buckets)
    low, high, view = unit.starts[start], unit.ends[stop - 1], memoryview(data)
    for b, i, j in zip(found.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        if i < j:
            own = rows[i:j]
            strings = b"".join([view[x:y] for x, y in zip(low[own].tolist(), high[own].tolist())])
            yield b, b"P" + _pack(doc[own], inside[own], high[own] - low[own], strings)
    if len(known := np.flatnonzero(~sent)):
        spot = int(doc[known[0]]) % buckets
        yield spot, b"R" + _pack(doc[known], inside[known], (stop - start)[known], b"")


def _merged(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Overlapping and touching ranges of a document as one."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    if len(doc):
        new = np.concatenate([[True], doc[1:] != doc[:-1]])
        # Starts ascend, so with one width per piece a range can only join its predecessor's end.
        base = np.cumsum(new).astype(np.int64) * (int(stop.max()) + 1)
        far = np.maximum.accumulate(stop + base) - base
        head = new | np.concatenate([[True], start[1:] > far[:-1]])
        begin = np.flatnonzero(head)
        doc, start, stop = doc[begin], start[begin], far[np.append(begin[1:], len(far)) - 1]
    return pa.record_batch([pa.array(doc.astype(np.int64)), pa.array(start.astype(np.int64)), pa.array(stop.astype(np.int64))],
                           names=["doc_id", "start", "stop"])


# Gives for each window the smallest document in which an equal one starts. It gets the bytes
# and elements of distinct pieces, the windows' positions, and each window's first document.
Match = Callable[[np.ndarray, Elements, np.ndarray, np.ndarray], np.ndarray]


@dataclass
class Pieces:
    """Pieces that met in a bucket: documents, first element, byte bounds in ``data``."""

    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> Pieces:
        view = memoryview(self.data)
        strings = [view[x:y] for x, y in zip(self.bounds[rows].tolist(), self.bounds[rows + 1].tolist())]
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        return Pieces(np.frombuffer(b"".join(strings), dtype=np.uint8), self.doc[rows], self.start[rows],
                      np.concatenate([[0], np.cumsum(sizes)]))


def _read(payloads: list[bytes]) -> Pieces:
    doc, start, size, text = zip(*map(_unpack, payloads))
    return Pieces(np.frombuffer(b"".join(text), dtype=np.uint8), np.concatenate(doc), np.concatenate(start),
                  np.concatenate([[0], np.cumsum(np.concatenate(size))]))


def _known_by(pieces: Pieces, shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    """Per piece its smallest gram, a hash of its content and its elements; and the sides of that gram.

    A window holds the smallest gram and, on one side of it at least, half of the other
    elements. So two pieces can only share a window if they agree in the gram with that half to
    its left, or with that half to its right. Sides are rows of piece and hash, two for each
    place where the gram stands (fewer at the ends).
    """
    known, sides, half = [], [], (shape.width - shape.gram) // 2
    for first, last in _chunks(np.diff(pieces.bounds)):
        offsets = pieces.bounds[first:last + 1]
        unit = elements(pieces.data[offsets[0]:offsets[-1]], offsets - offsets[0], shape)
        begin, close, count = unit.offsets[:-1], unit.offsets[1:] - shape.gram + 1, np.diff(unit.offsets)
        key = np.minimum.reduceat(np.append(unit.grams, ~np.uint64(0)), np.stack([begin, close], axis=1).ravel())[::2]
        spots = np.flatnonzero(unit.grams == np.repeat(key, count)[:len(unit.grams)])
        of = np.searchsorted(unit.offsets, spots, side="right") - 1
        content = running(unit.grams)
        for low, high, salt in ((spots - half, spots + 1, 0), (spots, spots + half + 1, 1)):
            fits = (low >= begin[of]) & (high <= close[of])
            sides.append(np.stack([(of[fits] + first).astype(np.uint64), content(low[fits], high[fits]) ^ np.uint64(salt)]))
        known.append(np.stack([key, content(begin, close), count.astype(np.uint64)]))
    return np.concatenate(known, axis=1), np.concatenate(sides, axis=1)


def _several(side: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each side occurs in several documents."""
    order = np.argsort(side)
    head = np.flatnonzero(_heads(side[order]))
    out = np.empty(len(side), dtype=bool)
    out[order] = np.repeat(np.minimum.reduceat(doc[order], head) != np.maximum.reduceat(doc[order], head),
                           np.diff(np.append(head, len(order))))
    return out


def _chunks(sizes: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring rows with about ``most`` bytes each."""
    total, row = np.concatenate([[0], np.cumsum(sizes)]), 0
    while row < len(sizes):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + most, side="right")) - 1)
        yield row, stop
        row = stop


def _heads(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new value begins in columns sorted together."""
    new = np.zeros(len(sorted_columns[0]), dtype=bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _meet(payloads: Iterator[bytes], shape: Shape, match: Match) -> Iterator[pa.RecordBatch]:
    """Settle one bucket: which windows of its pieces also start in a smaller document."""
    packed = []
    for payload in payloads:
        if payload[:1] == b"R":
            doc, start, size, _ = _unpack(payload[1:])
            yield _merged(doc, start, start + size)
        else:
            packed.append(payload[1:])
    if not packed:
        return
    pieces = _read(packed)
    (key, content, count), (side_of, side) = _known_by(pieces, shape)
    count = count.astype(np.int64)
    order, content_of = np.lexsort((pieces.doc, content, key)), content
    key, content, doc = key[order], content[order], pieces.doc[order]
    by_key, by_content = _heads(key), _heads(key, content)
    begins = np.flatnonzero(by_key)
    group = np.cumsum(by_key) - 1
    texts = np.add.reduceat(by_content.astype(np.int64), begins)[group]
    # One text under a key: its windows are equal as a whole, and the first document keeps them.
    least = doc[np.flatnonzero(by_content)][np.cumsum(by_content) - 1]
    whole = order[(texts == 1) & (doc > least)]
    yield _merged(pieces.doc[whole], pieces.start[whole], pieces.start[whole] + count[whole])
    # Several texts under a key, from several documents: compare their windows.
    apart = (np.minimum.reduceat(doc, begins) != np.maximum.reduceat(doc, begins))[group]
    rest, group = order[(texts > 1) & apart], group[(texts > 1) & apart]
    if not len(rest):
        return
    # Of these, only pieces with a side that another document has can share a window.
    near = np.zeros(len(pieces.doc), dtype=bool)
    near[rest] = True
    asked = near[side_of := side_of.astype(np.int64)]
    side_of, side = side_of[asked], side[asked]
    near[:] = False
    if len(side):
        near[side_of[_several(side, pieces.doc[side_of])]] = True
    rest, group = rest[near[rest]], group[near[rest]]
    if not len(rest):
        return
    # The dictionary: each distinct piece once, with its first document; then its occurrences.
    texts = np.flatnonzero(_heads(group, content_of[rest]))
    uses = np.diff(np.append(texts, len(rest)))
    entries, owner = rest[texts], pieces.doc[rest[texts]]
    firsts = np.flatnonzero(_heads(group[texts]))
    sizes = np.add.reduceat(np.diff(pieces.bounds)[entries], firsts)
    firsts = np.append(firsts, len(entries))
    texts = np.append(texts, len(rest))
    for low, high in _chunks(sizes):
        low, high = firsts[low], firsts[high]
        own = pieces.take(entries[low:high])
        unit = elements(own.data, own.bounds, shape)
        at, entry = windows_within(unit.offsets, shape.width)
        earliest = match(own.data, unit, at, owner[low:high][entry])
        # Every occurrence of an entry has the entry's windows.
        begins, many = np.searchsorted(entry, np.arange(high - low)), np.bincount(entry, minlength=high - low)
        users, of = rest[texts[low]:texts[high]], np.repeat(np.arange(high - low), uses[low:high])
        for i, j in _chunks(many[of]):
            total = np.concatenate([[0], np.cumsum(many[of[i:j]])])
            window, user = windows_within(total, 1)
            window += (begins[of[i:j]] - total[:-1])[user]
            covered = pieces.doc[users[i:j]][user] > earliest[window]
            window, user = window[covered], users[i:j][user[covered]]
            begin = at[window] - unit.offsets[entry[window]] + pieces.start[user]
            yield _merged(pieces.doc[user], begin, begin + shape.width)


def covered_ranges(docs: DataFrame, shape: Shape, match: Match) -> DataFrame:
    """Ranges of elements covered by a window that also starts in a smaller document.

    ``docs`` has ``doc_id`` and ``text``. The number of buckets follows the amount of text,
    so that a bucket's pieces fit in one task at any size.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-4 * total // BUCKET_BYTES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in slices(batch.column(1), SLICE_BYTES[shape.unit]):
                out = list(_cut(ids[row:row + len(offsets) - 1], data, offsets, shape, buckets))
                if out:
                    yield pa.record_batch([pa.array([b for b, _ in out], pa.int64()), pa.array([p for _, p in out], pa.binary())],
                                          names=["bucket", "payload"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _meet((p for batch in batches for p in batch.column("payload").to_pylist()), shape, match)

    packed = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(cut, "bucket long, payload binary")
    return packed.groupBy("bucket").applyInArrow(_typed(meet), _RANGES)


def _typed(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Carry the type hints that choose the batch-wise form of applyInArrow."""

    def each_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)

    each_group.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return each_group


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each document's id and text with its covered ranges (null where it has none)."""
    found = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return docs.select("doc_id", "text").join(found, "doc_id", "left")


def merged_ranges(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Sorted maximal runs of one document's ranges."""
    batch = _merged(np.zeros(len(starts), np.int64), starts, stops)
    return list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
