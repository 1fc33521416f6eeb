"""Judging urls by a list of rules in a sorted array of digests.

The rules' 64-bit hashes lie sorted in one file, which every task maps into memory, so that the
processes of a machine share one copy however long the list is. Keys are looked up by binary
search, many at a time, and each hit is confirmed on the stored rule itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class DigestArray:
    """Strings with a flag each, found by hash: a count, the sorted hashes, ends, flags, strings."""

    def __init__(self, path: str):
        self.raw = np.memmap(path, dtype=np.uint8, mode="r")
        n = int(self.raw[:8].view("<i8")[0])
        self.keys = self.raw[8:8 + 8 * n].view("<u8")
        self.ends = self.raw[8 + 8 * n:16 + 16 * n].view("<i8")
        self.flags = self.raw[16 + 16 * n:16 + 17 * n]
        self.strings = self.raw[16 + 17 * n:]

    @staticmethod
    def packed(entries: dict[str, bool]) -> bytes:
        rows = sorted((xxhash.xxh64_intdigest(text.encode()), text.encode(), flag) for text, flag in entries.items())
        keys = np.array([x[0] for x in rows], dtype="<u8")
        ends = np.cumsum([0, *(len(x[1]) for x in rows)]).astype("<i8")
        return b"".join([np.array([len(rows)], "<i8").tobytes(), keys.tobytes(), ends.tobytes(), bytes(x[2] for x in rows), *(x[1] for x in rows)])

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The row of each text, or -1."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        low, high = np.searchsorted(self.keys, hashes), np.searchsorted(self.keys, hashes, side="right")
        out = np.full(len(texts), -1)
        for i in np.flatnonzero(low < high).tolist():
            # Several rules may share a hash; only the one with this very text counts.
            out[i] = next((row for row in range(low[i], high[i]) if self.text(row) == texts[i]), -1)
        return out

    def text(self, row: int) -> bytes:
        return self.strings[self.ends[row]:self.ends[row + 1]].tobytes()


def parts(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.split("#", 1)[0].split("?", 1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def candidates(host: str, path: str, lengths: list[int], labels: int) -> Iterator[str]:
    """Every rule that could fit: the host or a domain above it, with a beginning of the path.

    No rule has more than ``labels`` labels in its host.
    """
    known = host.rsplit(".", labels)[-labels:]
    for i in range(len(known)):
        if domain := ".".join(known[i:]):
            yield from (domain + path[:n] for n in lengths if n <= len(path))


def judge(pages: DataFrame, rules: dict[str, bool], otherwise: bool = True) -> DataFrame:
    """What the longest fitting rule says of each ``url``: ``page_id``, ``host``, ``path``, ``rule``, ``allowed``.

    A rule is a host and the beginning of a path (``example.com/en/``) and allows or blocks; it
    fits its host and all subdomains. Where none fits, ``rule`` is null and ``otherwise`` holds,
    as for a null or empty url. Gives one row per row of ``pages``; other columns are ignored.
    """
    context, packed = pages.sparkSession.sparkContext, DigestArray.packed(rules)
    lengths = sorted({len(rule) - len(rule.partition("/")[0]) for rule in rules})
    labels = max((rule.partition("/")[0].count(".") + 1 for rule in rules), default=1)
    name = f"url-rules-{sha256(packed).hexdigest()[:16]}"
    # Spark hands the file to each executor and removes it with the application.
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    if not os.path.exists(path):
        with open(path, "wb") as file:
            file.write(packed)
        context.addFile(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = DigestArray(SparkFiles.get(name))
        for batch in batches:
            split = [parts(url) for url in batch.column(1).to_pylist()]
            tried = [(i, text.encode()) for i, own in enumerate(split) for text in candidates(*own, lengths, labels)]
            rule: list[bytes | None] = [None] * len(split)
            allowed = [otherwise] * len(split)
            for (i, text), row in zip(tried, known.find([text for _, text in tried])):
                if row >= 0 and len(text) > len(rule[i] or b""):
                    rule[i], allowed[i] = text, bool(known.flags[row])
            hosts, paths = zip(*split) if split else ((), ())
            yield pa.record_batch([batch.column(0), pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                                   pa.array(rule, pa.binary()).cast(pa.string()), pa.array(allowed, pa.bool_())],
                                  names=["page_id", "host", "path", "rule", "allowed"])

    return pages.select("page_id", F.col("url").cast("string")).mapInArrow(
        run, "page_id long, host string, path string, rule string, allowed boolean")
