"""Mining hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are dealt out into parts of bounded size, and every anchor visits every part. In a part,
vectors lie in buckets of similar length, the longest first, and each bucket keeps every coordinate
as a sorted list. A vector that reaches a score must have its value at the anchor's largest
coordinates, the focus, within a range that follows from the score and both lengths. Two binary
searches find who lies in a range; only vectors in all ranges are scored. Where the ranges leave
most of a bucket, it is scored whole, which costs less than picking. All scores are exact integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors of a part and of a bucket; anchors of a block and scored at once; coordinates in focus.
PART, BUCKET, BLOCK, AT_ONCE, FOCUS = 32768, 2048, 4096, 512, 4
# Below this share of a bucket, vectors are picked by their coordinates.
FEW = 0.1
NONE = np.iinfo(np.int64).min


class Bucket:
    """Vectors of similar length in order of their ids, with a sorted list per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.exact = self.vectors.astype(np.float64)
        self.longest = float(np.sqrt((self.exact ** 2).sum(axis=1)).max())
        self.largest = float(np.abs(self.exact).max(initial=0.0))
        self.order = np.argsort(self.exact, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.exact, self.order, axis=0)

    def scores(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray | None:
        """Inner products with each query; ``NONE`` where a score is certainly below its floor.

        Nothing at all if no vector here can reach any floor.
        """
        exact = queries.astype(np.float64)
        norms = np.sqrt((exact ** 2).sum(axis=1))
        reach = norms * self.longest * (1 + 1e-9)
        whole = np.flatnonzero(reach >= floors)
        if not len(whole):
            return None
        out = np.full((len(queries), len(self.ids)), NONE)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(floors[whole] / reach[whole], nan=-1.0, neginf=-1.0)
        # Only a score well above zero narrows a range.
        narrow = whole[cosine > 0]
        if len(narrow):
            picked = self._pick(exact[narrow], norms[narrow], cosine[cosine > 0])
            for query, rows in zip(narrow, picked):
                if rows is not None:
                    out[query, rows] = self.vectors[rows] @ queries[query]
            whole = np.setdiff1d(whole, narrow[[rows is not None for rows in picked]])
        # Sums below 2 ** 53 are exact in floating point, which is much faster.
        small = self.largest * float(np.abs(exact).max(initial=0.0)) * queries.shape[1] < 1 << 53
        out[whole] = (exact[whole] @ self.exact.T).astype(np.int64) if small else queries[whole] @ self.vectors.T
        return out

    def _pick(self, queries: np.ndarray, norms: np.ndarray, cosine: np.ndarray) -> list[np.ndarray | None]:
        """The vectors that each query's focus coordinates allow, or None where they are many."""
        focus = np.argsort(-np.abs(queries), axis=1)[:, :FOCUS]
        share = np.take_along_axis(queries, focus, axis=1) / norms[:, None]
        # Both as angles: the vector's may differ from the query's by that of the cosine at most.
        angle, spread = np.arccos(np.clip(share, -1, 1)), np.arccos(np.clip(cosine, -1, 1))[:, None]
        slack = 1e-6 * (self.longest + 1)
        low = self.longest * np.cos(np.minimum(angle + spread, np.pi)) - slack
        high = self.longest * np.cos(np.maximum(angle - spread, 0)) + slack
        starts, ends = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for coordinate in np.unique(focus):
            at = focus == coordinate
            starts[at] = np.searchsorted(self.sorted[:, coordinate], low[at], side="left")
            ends[at] = np.searchsorted(self.sorted[:, coordinate], high[at], side="right")
        picked: list[np.ndarray | None] = []
        for coordinates, first, last in zip(focus, starts, ends):
            if (last - first).min() > FEW * len(self.ids):
                picked.append(None)
                continue
            rows = None
            for k in np.argsort(last - first):
                within = self.order[first[k]:last[k], coordinates[k]]
                rows = within if rows is None else np.intersect1d(rows, within)
            picked.append(rows)
        return picked


def _buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    order = np.argsort(-(vectors.astype(np.float64) ** 2).sum(axis=1), kind="stable")
    parts = np.array_split(order, -(-len(ids) // BUCKET))
    return [Bucket(ids[rows], labels[rows], vectors[rows]) for rows in parts]


def _best(buckets: list[Bucket], ids: np.ndarray, labels: np.ndarray, queries: np.ndarray,
          low: np.ndarray, high: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query and each of its score ranges, ids and scores of the ``k`` best vectors.

    ``same`` says whether their label must be the query's own or another. ``NONE`` scores fill up.
    """
    found = np.zeros((*low.shape, k), np.int64)
    best = np.full((*low.shape, k), NONE)
    for bucket in buckets:
        # No vector matters that beats neither the range's start nor what was found for it.
        floors = np.maximum(low, best[:, :, -1]).min(axis=1).astype(np.float64)
        scores = bucket.scores(queries, np.where(floors == NONE, -np.inf, floors))
        if scores is None:
            continue
        scores[(labels[:, None] == bucket.labels) != same] = NONE
        scores[ids[:, None] == bucket.ids] = NONE
        for slot in range(low.shape[1]):
            fits = np.where((scores >= low[:, slot, None]) & (scores <= high[:, slot, None]), scores, NONE)
            few = min(k, fits.shape[1])
            least = np.partition(fits, fits.shape[1] - few, axis=1)[:, -few]
            rows, columns = np.nonzero((fits >= least[:, None]) & (fits != NONE))
            if not len(rows):
                continue
            # Ties are many only where vectors repeat; ids are in order, so the first ones win.
            order = np.lexsort((columns, -fits[rows, columns], rows))
            rows, columns = rows[order], columns[order]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            rows, columns, place = rows[place < k], columns[place < k], place[place < k]
            more, scored = np.zeros((len(ids), k), np.int64), np.full((len(ids), k), NONE)
            more[rows, place], scored[rows, place] = bucket.ids[columns], fits[rows, columns]
            all_ids, all_scores = np.hstack([found[:, slot], more]), np.hstack([best[:, slot], scored])
            # The complement turns the order round without overflow.
            order = np.lexsort((all_ids, ~all_scores))[:, :k]
            found[:, slot] = np.take_along_axis(all_ids, order, axis=1)
            best[:, slot] = np.take_along_axis(all_scores, order, axis=1)
    return found, best


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _meet(vectors: DataFrame, anchors: DataFrame, same: bool, k: int, parts: int, blocks: int) -> DataFrame:
    """The ``k`` best vectors for each anchor and each of its score ``ranges``, from every part."""
    def dealt(df: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own), F.size("vector").alias("size"), every)

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        rows: list[list[np.ndarray]] = []
        if left.num_rows and right.num_rows:
            buckets = _buckets(left["vec_id"].to_numpy(), left["label"].to_numpy(), _matrix(left["vector"], left.num_rows))
            for start in range(0, right.num_rows, AT_ONCE):
                some = right.slice(start, AT_ONCE)
                ids, counts = some["vec_id"].to_numpy(), np.array([len(r) for r in some["ranges"].to_pylist()])
                # Missing ranges hold nothing: their start lies above their end.
                low, high = np.ones((len(ids), counts.max()), np.int64), np.zeros((len(ids), counts.max()), np.int64)
                at = np.repeat(np.arange(len(ids)), counts), np.concatenate([np.arange(n) for n in counts])
                ranges = some["ranges"].combine_chunks().flatten()
                low[at], high[at] = ranges.field("low").to_numpy(), ranges.field("high").to_numpy()
                low[low > high] = np.iinfo(np.int64).max
                found, best = _best(buckets, ids, some["label"].to_numpy(), _matrix(some["vector"], len(ids)), low, high, same, k)
                query, slot, place = np.nonzero(best != NONE)
                rows.append([ids[query], slot, found[query, slot, place], best[query, slot, place]])
        columns = [np.concatenate(c) for c in zip(*rows)] or [np.zeros(0, np.int64)] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor_id", "slot", "vec_id", "score"), columns)})

    keys = ["part", "block", "size"]
    found = (dealt(vectors, "part", parts, "block", blocks).repartition(parts * blocks, *keys).groupBy(*keys)
             .cogroup(dealt(anchors, "block", blocks, "part", parts).repartition(parts * blocks, *keys).groupBy(*keys))
             .applyInArrow(search, "anchor_id long, slot long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
         lowest: int = 50, highest: int = 95) -> DataFrame:
    """Hard negatives for each anchor and positive.

    Both tables have ``vec_id``, ``label`` and integer ``vector``; other columns are ignored. An
    anchor's positives are the ``positives`` other rows of its label with the largest inner product.
    For each, the ``negatives`` best rows of other labels are returned whose score lies between
    ``lowest`` and ``highest`` percent of the positive's; a positive with a negative score has none.
    Equal scores go by the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null in any of the three columns take no part, and vectors meet only those of
    their own size. Fewer rows give fewer results, none give none. A repeated anchor is one anchor;
    a repeated vector counts as often as it occurs.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.select("vec_id", F.col("label").cast("long").alias("label"), "vector").where(
            "vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")

    vectors = whole(vectors)
    anchors = whole(anchors).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("own")).select(
        F.col("anchor_id").alias("vec_id"), "own.*")
    parts, blocks = (max(1, -(-df.count() // most)) for df, most in ((vectors, PART), (anchors, BLOCK)))

    everything = F.expr(f"array(named_struct('low', {-2 ** 62}L, 'high', {2 ** 62}L))")
    near = _meet(vectors, anchors.withColumn("ranges", everything), True, positives, parts, blocks)
    # Slots number the positives of an anchor, best first.
    near = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"),
                       F.col("score").alias("positive_score"))
    # In whole numbers; the range of a negative score is empty.
    low = f"if(positive_score < 0, 1, (positive_score * {lowest} + 99) div 100)"
    high = f"if(positive_score < 0, 0, positive_score * {highest} div 100)"
    ranges = F.transform(F.array_sort(F.collect_list(F.struct("slot", F.expr(low).alias("low"), F.expr(high).alias("high")))),
                         lambda r: F.struct(r["low"].alias("low"), r["high"].alias("high"))).alias("ranges")
    wanted = anchors.join(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(ranges), "vec_id")
    far = _meet(vectors, wanted, False, negatives, parts, blocks)
    return far.join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
