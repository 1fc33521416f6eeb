"""Linking documents whose word shingles overlap, by a grouped prefix join.

Shingles are ordered from rare to frequent. Two sets that are similar enough share a shingle
among the first quarter or so of either (the prefix). Documents with the same size and the
same prefix form one group, and only groups are joined on prefix shingles. The number of
shared prefix shingles bounds the similarity, which rejects most pairs of groups; the rest
are expanded to their members and verified on the full sets.

Large families of near copies are linked without listing their pairs: each member is first
verified against one leader, and only members of different components are compared then.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.components import components
from pluvio.llm.text import LOWER, grams, mix, slices, word_hashes, words
from pluvio.session import run_dir

SHINGLE_WORDS = 5
PERCENT = 75
SLICE_BYTES = 4 << 20
# Counters that estimate how frequent shingles are: one for so many bytes of text, up to a limit
# of 64 MB. Any order of shingles is right; a good one is fast.
COUNTED_BYTES, FEWEST, MOST, BLOCK = 200, 1 << 16, 1 << 24, 1 << 12
# Bits that tell which documents to read again. More documents than bits only cost time.
MARKS = 1 << 23
# Prefix shingles that a bucket should hold.
BUCKET_ROWS = 400_000
# Groups that share a shingle are first compared with one of them, with more where they are many.
LEADERS, MANY = 8, 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and their offsets."""
    data = LOWER[data]
    starts, ends, per_text = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    size = np.diff(per_text)
    room = np.maximum(size - n + 1, 0)
    first = np.repeat(per_text[:-1] - (np.cumsum(room) - room), room)
    values, text = grams(hashes, n)[np.arange(len(first)) + first], np.repeat(np.arange(len(size)), room)
    short = np.flatnonzero((size > 0) & (size < n))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(n - 1):
            has = size[short] > k
            whole[has] = mix(whole[has] * np.uint64(3) + hashes[per_text[short[has]] + k])
        values, text = np.concatenate([values, whole]), np.concatenate([text, short])
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(size) + 1))


def prefix_length(size, percent: int):
    """Shingles of which a similar set has at least one: all but those it could lack, and one."""
    return size - (percent * size + 99) // 100 + 1


def overlap(size_a, size_b, percent: int):
    """Shingles that two sets of these sizes must share to be similar."""
    return (percent * (size_a + size_b) + 99 + percent) // (100 + percent)


def _sets(batches: Iterator[pa.RecordBatch], n: int):
    for batch in batches:
        for row, data, offsets in slices(batch.column(1), SLICE_BYTES):
            yield batch.column(0).slice(row, len(offsets) - 1), *shingle_sets(data, offsets, n)


def _frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """Roughly how often each shingle occurs, by counters that shingles share."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(MOST, max(FEWEST, 1 << (size // COUNTED_BYTES).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0), SLICE_BYTES):
                data = LOWER[data]
                starts, ends, _ = words(data, offsets)
                total += np.bincount((grams(word_hashes(data, starts, ends), n) % np.uint64(counters)).astype(np.int64), minlength=counters)
        if total.any():
            packed = [zstandard.compress(x.tobytes(), 1) for x in total.reshape(-1, BLOCK)]
            yield pa.record_batch([pa.array(range(len(packed)), pa.int64()), pa.array(packed, pa.binary())], names=["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zstandard.decompress(x), np.int64) for x in table["counts"].to_pylist())
        return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block long, counts binary"
    out = np.zeros((counters // BLOCK, BLOCK), dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).toLocalIterator():
        out[row.block] = np.frombuffer(row.counts, np.int64)
    return np.minimum(out.ravel(), (1 << 31) - 1).astype(np.int32)


def _features(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, how frequent its rarest shingle is, a digest of the set, and the prefix."""
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, n))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequency.value
        for ids, values, bounds in _sets(batches, n):
            size = np.diff(bounds)
            rank = often[(values % np.uint64(len(often))).astype(np.int64)]
            order = np.lexsort((rank, np.repeat(np.arange(len(size)), size)))
            ordered, taken = values[order], np.where(size > 0, prefix_length(size, percent), 0)
            content = [blake2b(values[i:j], digest_size=16).digest() for i, j in zip(bounds[:-1], bounds[1:])]
            prefix = [ordered[i:i + k].tobytes() for i, k in zip(bounds[:-1], taken)]
            rarest = np.append(rank[order], 0)[np.minimum(bounds[:-1], len(values))].astype(np.int64)
            yield pa.record_batch([ids, pa.array(size.astype(np.int64)), pa.array(rarest), pa.array(content, pa.binary()),
                                   pa.array(prefix, pa.binary())], names=["doc_id", "size", "rarest", "content", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, size long, rarest long, content binary, prefix binary")


def _shared_prefixes(groups: DataFrame, buckets: int) -> DataFrame:
    """Prefix shingles that several groups have: each group with the shingle's leaders, by ``turn``.

    Those lead whose rarest shingle is the most frequent: the text that a family of near copies
    was made from has no shingle of its own, and each copy is closer to it than to other copies.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column(3).to_pylist()
            values = np.frombuffer(b"".join(prefixes), np.uint64)
            count = np.fromiter((len(x) // 8 for x in prefixes), np.int64, len(prefixes))
            bucket = ((values >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            rows = [np.repeat(batch.column(k).to_numpy(), count)[order] for k in range(3)]
            rows.append((np.arange(len(values)) - np.repeat(np.cumsum(count) - count, count))[order])
            found, at = np.unique(bucket[order], return_index=True)
            packed = [zstandard.compress(b"".join([values[order[i:j]].tobytes(), *(x[i:j].tobytes() for x in rows)]), 1)
                      for i, j in zip(at, np.append(at[1:], len(order)))]
            yield pa.record_batch([pa.array(found), pa.array(packed, pa.binary())], names=["bucket", "rows"])

    def meet(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(zstandard.decompress(x), np.uint64).reshape(5, -1) for x in table["rows"].to_pylist()]
        value, ids, size, rarest, place = np.concatenate(parts, axis=1)
        order = np.lexsort((mix(ids.copy()), ~rarest, value))
        value, ids, size = value[order], ids[order].astype(np.int64), size[order].astype(np.int64)
        head = np.ones(len(value), dtype=bool)
        head[1:] = value[1:] != value[:-1]
        at = np.flatnonzero(head)
        count = np.diff(np.append(at, len(value)))
        tables = []
        for turn in range(LEADERS):
            kept = count > (MANY if turn else 1)
            rows = np.arange(len(value))[np.repeat(kept, count)]
            lead = np.repeat(at[kept] + turn, count[kept])
            tables.append(pa.table({"shingle": value[rows].view(np.int64), "id": ids[rows], "size": size[rows], "place": place[order][rows].view(np.int64), "leader": ids[lead],
                                    "leader_size": size[lead], "turn": np.full(len(rows), turn)}))
        return pa.concat_tables(tables)

    return (groups.select("id", "size", "rarest", "prefix").mapInArrow(deal, "bucket long, rows binary").groupBy("bucket")
            .applyInArrow(meet, "shingle long, id long, size long, place long, leader long, leader_size long, turn long"))


def _likely(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs of similar size that share enough prefix shingles to reach the similarity: ``a``, ``b``.

    Whatever they share beyond the prefixes is at most the longer rest of the two.
    """
    def rest(size: str):
        return F.floor((percent * F.col(size) + 99) / 100) - 1

    needed = F.ceil(percent * (F.col("size_a") + F.col("size_b")) / (100 + percent))
    near = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return pairs.where(near & (F.col("shared") >= needed - F.greatest(rest("size_a"), rest("size_b")))).select("a", "b")


def _verified(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough. Only the documents named are read again."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(MARKS // 8, dtype=np.uint8)
        for batch in batches:
            slot = (mix(batch.column(0).to_numpy().astype(np.uint64)) % np.uint64(MARKS)).astype(np.int64)
            np.bitwise_or.at(bits, slot >> 3, np.left_shift(1, slot & 7).astype(np.uint8))
        used = np.flatnonzero(bits)
        yield pa.record_batch([pa.array(used), pa.array(bits[used].astype(np.int64))], names=["byte", "bits"])

    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    marks = np.zeros(MARKS // 8, dtype=np.uint8)
    found = named.mapInArrow(mark, "byte long, bits long").groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow()
    marks[found["byte"].to_numpy()] = found["bits"].to_numpy()
    marks = docs.sparkSession.sparkContext.broadcast(marks)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slot = (mix(batch.column(0).to_numpy().astype(np.uint64)) % np.uint64(MARKS)).astype(np.int64)
                yield batch.filter(pa.array((marks.value[slot >> 3] >> (slot & 7) & 1).astype(bool)))

        for ids, values, bounds in _sets(marked(), n):
            yield pa.record_batch([ids, pa.array([values[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])], pa.binary())],
                                  names=["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                x, y = (x, y) if len(x) < len(y) else (y, x)
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()) if len(x) else 0
                similar.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    sets = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(again, "doc_id long, shingles binary").dropDuplicates(["doc_id"])
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _across(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of a bucket that share rare shingles but stand in different components so far.

    Of two sets that must share ``m`` shingles, the rarest ``n - m + 1`` of either (``n`` is its
    size) hold the first common one. So only pairs that share a shingle there are compared.
    """
    shingle, ids, size, component, place = (table[x].to_numpy() for x in ("shingle", "id", "size", "component", "place"))
    order = np.lexsort((component, shingle))
    shingle, ids, size, component, place = shingle[order], ids[order], size[order], component[order], place[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = shingle[1:] != shingle[:-1]
    end = np.append(np.flatnonzero(new)[1:], len(ids))[np.cumsum(new) - 1]
    new[1:] |= component[1:] != component[:-1]
    # Each row is paired with the rows of later components under its shingle.
    after = np.append(np.flatnonzero(new)[1:], len(ids))[np.cumsum(new) - 1]
    count, found = end - after, []
    total = np.cumsum(count)
    for low in range(0, int(total[-1]), 1 << 20):
        first, last = np.searchsorted(total, [low, low + (1 << 20)], side="right")
        some = slice(first if low else 0, last if low + (1 << 20) < total[-1] else len(ids))
        left = np.repeat(np.arange(len(ids))[some], count[some])
        right = np.arange(len(left)) - np.repeat(np.cumsum(count[some]) - count[some], count[some]) + np.repeat(after[some], count[some])
        near = 100 * np.minimum(size[left], size[right]) >= percent * np.maximum(size[left], size[right])
        must = overlap(size[left], size[right], percent)
        near &= (place[left] <= size[left] - must) & (place[right] <= size[right] - must)
        left, right = left[near], right[near]
        swap = ids[left] > ids[right]
        left, right = np.where(swap, right, left), np.where(swap, left, right)
        pairs = np.unique(np.stack([ids[left], ids[right]]), axis=1)
        found.append(pa.table({"a": pairs[0], "b": pairs[1]}))
    return pa.concat_tables(found) if found else pa.table({n: pa.array([], pa.int64()) for n in ("a", "b")})


def similar_documents(docs: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Components of documents linked by similar word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Two documents
    link when the shingles they share are at least ``percent`` hundredths of those that
    either has. Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest
    ``doc_id`` reachable by links), one row per row of ``docs``; other columns are ignored.

    A text of fewer words than a shingle counts as one shingle. A null or empty text has
    none and links with nothing. Rows that repeat a ``doc_id`` count as one document. A row
    without ``doc_id`` links with nothing and has no component.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "similar-documents")
    docs = docs.select("doc_id", "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    features = stored(_features(docs, shingle, percent), "features")
    full = features.where("size > 0 and doc_id is not null")
    # Copies of one set are one node, and sets with equal size and prefix one group.
    sets = full.groupBy("size", "content").agg(F.min(F.struct("doc_id", F.xxhash64("prefix").alias("lead"))).alias("first"))
    sets = stored(sets.select("size", "content", F.col("first.doc_id").alias("id"), F.col("first.lead").alias("lead")), "sets")
    groups = full.groupBy("size", F.xxhash64("prefix").alias("lead")).agg(F.min(F.struct("doc_id", "rarest", "prefix")).alias("first"))
    groups = groups.select(F.col("first.doc_id").alias("id"), "size", "first.rarest", "first.prefix")
    total = full.agg(F.sum(F.octet_length("prefix"))).first()[0] or 0
    buckets = max(1, -(-total // (8 * BUCKET_ROWS)))
    shared = stored(_shared_prefixes(groups, buckets), "shared")
    members = sets.join(sets.groupBy("size", "lead").agg(F.min("id").alias("group")), ["size", "lead"]).select("id", "group", "size")

    to_leader = (shared.where("id <> leader").groupBy(F.col("leader").alias("a"), F.col("id").alias("b"))
                 .agg(F.first("leader_size").alias("size_a"), F.first("size").alias("size_b"), F.count(F.lit(1)).alias("shared")))
    in_group = members.where("id <> group").select(F.col("group").alias("a"), F.col("id").alias("b"))
    links = stored(_verified(docs, stored(_likely(to_leader, percent).unionByName(in_group), "near-leader"), shingle, percent), "links")
    linked = components(links)

    # What no leader settled: pairs that share prefix shingles across components. The members of one
    # group share all of them, also where no other group does; a key of the group stands for these.
    within = members.where("id <> group").select(F.xxhash64("group").alias("shingle"), F.lit(0).cast("long").alias("place"), "group").distinct()
    rows = (shared.where("turn = 0").select("shingle", "place", F.col("id").alias("group")).unionByName(within).join(members, "group")
            .join(linked, F.col("id") == F.col("node"), "left")
            .select("shingle", "id", "size", "place", F.coalesce("component", "id").alias("component"),
                    F.pmod(F.xxhash64("shingle"), F.lit(buckets)).alias("bucket")))
    across = rows.groupBy("bucket").applyInArrow(lambda table: _across(table, percent), "a long, b long").distinct()
    more = _verified(docs, stored(across, "across"), shingle, percent)
    linked = components(more.unionByName(linked.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    nodes = sets.join(linked, F.col("id") == F.col("node"), "left").select(
        "size", "content", F.coalesce("component", "id").alias("component"))
    found = features.select("doc_id", "size", "content").join(nodes, ["size", "content"], "left")
    alone = F.col("component").isNull() | F.col("doc_id").isNull()
    return found.select("doc_id", F.col("size").alias("n_shingles"),
                        F.when(alone, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))
