"""Bucketed neighbour and running operators equal plain per-key windows, across bucket edges."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.operators.sequences import with_neighbour, with_running_max_before


def sample(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    data = []
    for key, n in (("hot", 400), ("a", 30), ("b", 1)):
        t = start
        for _ in range(n):
            t += dt.timedelta(minutes=rng.choice([5, 40, 130, 600, 3000]))
            data.append((key, t, rng.random() < 0.3))
    return spark.createDataFrame(data, "k string, t timestamp, v boolean")


def test_previous_and_next_match_lag_and_lead(spark):
    df = sample(spark)
    w = Window.partitionBy("k").orderBy("t")
    plain = df.select("k", "t", F.lag("t").over(w).alias("p"), F.lag("v").over(w).alias("pv"),
                      F.lead("t").over(w).alias("n"))
    prev = with_neighbour(df, "k", "t", ["v"], bucket_micros=3_600_000_000)
    both = with_neighbour(prev, "k", "t", [], name="next", direction="next", bucket_micros=3_600_000_000)
    got = both.select("k", "t", F.col("prev.t").alias("p"), F.col("prev.v").alias("pv"),
                      F.col("next.t").alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_running_max_before_matches_window(spark):
    df = sample(spark)
    value = F.when(~F.col("v"), F.unix_micros("t"))
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.select("k", "t", F.max(value).over(w).alias("m"))
    got = with_running_max_before(df, "k", "t", value, "m", bucket_micros=3_600_000_000).select("k", "t", "m")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_hot_key_is_split_over_buckets(spark):
    df = sample(spark)
    plan = with_neighbour(df, "k", "t", ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan
