"""Array-at-a-time word handling for Arrow text columns.

Texts arrive as one byte buffer with offsets, so words of thousands of documents are
found and hashed with a few array operations and no Python string per word. Every
whole text is covered; slices only bound the memory used at one time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_C1, _C2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
# Words are runs of anything but ASCII white space.
NOT_WHITE = ~WHITE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, so that every input bit reaches every output bit."""
    x ^= x >> np.uint64(30)
    x *= _C1
    x ^= x >> np.uint64(27)
    x *= _C2
    x ^= x >> np.uint64(31)
    return x


def slices(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows with about ``most_bytes`` of text each.

    Yields the first row, the run's bytes and its offsets (one more than rows). A null
    text counts as empty. One text longer than the limit is a run of its own.
    """
    if not pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def words(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray = NOT_WHITE
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and per-text offsets of the words in ``data``.

    A word is a longest run of bytes that ``kept`` allows and never crosses a text.
    """
    inside = kept[data]
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one integer; zeros follow the end."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:len(data)] = data
    return np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    view, length = eights(data), ends - starts
    hashes = length.astype(np.uint64)
    at, left, todo = starts, length, None
    while len(at):
        block = view[at] & _LOW_BYTES[np.minimum(left, 8)]
        if todo is None:
            hashes = mix(hashes * _C2 ^ block)
            todo = np.flatnonzero(left > 8)
            at, left = at[todo] + 8, left[todo] - 8
        else:
            hashes[todo] = mix(hashes[todo] * _C2 ^ block)
            more = left > 8
            todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return hashes


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` neighbouring values, in order."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        out *= _C1
        out += hashes[k:k + size]
    return mix(out)


def text_bytes(column: pa.Array) -> pa.Array:
    """A text column as binary, nulls empty; slicing it copies nothing."""
    out = column.cast(pa.large_binary())
    return pc.fill_null(out, b"") if out.null_count else out
