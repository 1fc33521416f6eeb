"""Per-key time-ordered sequence operators that stay balanced when one key is hot.

A window partitioned by station alone would put a busy station's whole history
into one task. These operators partition by (key, time bucket) instead and
repair the bucket edges with a summary holding one row per key and bucket:

1. inside each (key, bucket) a window computes the neighbour or running value;
2. a partially aggregated summary keeps each bucket's edge row or total;
3. a window over that summary (one row per bucket, so small even for a hot key)
   carries edges across empty and non-empty buckets;
4. the carried value joins back on (key, bucket) where the inner window had none.

Only one shuffle moves observation rows; the summary is tiny in comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.functions.time import MICROS_PER_DAY

BUCKET = "_bucket"


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _with_bucket(df: DataFrame, order: str, bucket_micros: int) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(F.unix_micros(F.col(order)) / F.lit(bucket_micros)))


def with_neighbour(df: DataFrame, key: str | list[str], order: str, cols: list[str],
                   name: str = "prev", direction: str = "previous",
                   bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add struct column ``name`` with ``order`` and ``cols`` of the neighbouring row.

    ``direction`` is ``previous`` (the row just before in ``order`` within the
    same key) or ``next``. The struct is null at the start (or end) of a key.
    ``order`` must be a timestamp column, unique within a key.
    """
    keys = _keys(key)
    previous = direction == "previous"
    packed = F.struct(*[F.col(c) for c in [order] + [c for c in cols if c != order]])
    staged = _with_bucket(df, order, bucket_micros)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order)
    inner = (F.lag(packed) if previous else F.lead(packed)).over(w)
    staged = staged.withColumn("_inner", inner)

    edge = F.max_by(packed, F.col(order)) if previous else F.min_by(packed, F.col(order))
    summary = _with_bucket(df, order, bucket_micros).groupBy(*keys, BUCKET).agg(edge.alias("_edge"))
    ws = Window.partitionBy(*keys).orderBy(BUCKET)
    carried = summary.select(*keys, BUCKET,
                             (F.lag("_edge") if previous else F.lead("_edge")).over(ws).alias("_carry"))
    return (staged.join(carried, [*keys, BUCKET], "left")
            .withColumn(name, F.coalesce(F.col("_inner"), F.col("_carry")))
            .drop("_inner", "_carry", BUCKET))


def with_running_max_before(df: DataFrame, key: str | list[str], order: str, value: Column,
                            name: str, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add ``name``: the greatest non-null ``value`` over the rows of the same key before this one."""
    keys = _keys(key)
    staged = _with_bucket(df, order, bucket_micros).withColumn("_v", value)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_inner", F.max("_v").over(w))
    summary = staged.groupBy(*keys, BUCKET).agg(F.max("_v").alias("_bucket_max"))
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, BUCKET, F.max("_bucket_max").over(ws).alias("_carry"))
    return (staged.join(carried, [*keys, BUCKET], "left")
            .withColumn(name, F.greatest(F.col("_inner"), F.col("_carry")))
            .drop("_inner", "_carry", "_v", BUCKET))
