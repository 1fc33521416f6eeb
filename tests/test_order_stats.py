"""Percentiles and co-occurrence on small invented rows, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random

from pluvio.operators.cooccurrence import rain_cooccurrence
from pluvio.operators.order_stats import nearest_rank_percentiles
from tests.helpers import rows


def test_percentiles_with_a_busy_group_and_ties(spark):
    draw = random.Random(3)
    values = {"busy": [draw.choice([-2.5, 0.0, 1.25, 1.5, draw.gauss(0, 50)]) for _ in range(3000)], "two": [7.0, 7.5], "one": [-1.0]}
    given = [(k, v) for k, vs in values.items() for v in vs] + [("one", None), ("none", None)]
    expected = [(k, *[sorted(vs)[math.ceil(len(vs) * p / 100) - 1] for p in (1, 50, 95, 100)]) for k, vs in sorted(values.items())]
    df = spark.createDataFrame(given, "k string, v double").repartition(5)
    for width in (1.0, 0.01, 1000.0):
        out = nearest_rank_percentiles(df, "k", "v", {"p1": 1, "p50": 50, "p95": 95, "p100": 100}, width)
        assert rows(out.select("k", "p1", "p50", "p95", "p100")) == expected


def test_cooccurrence_is_the_same_for_any_block_size(spark):
    draw = random.Random(4)
    start = dt.date(2024, 1, 30)
    days = {s: {start + dt.timedelta(days=d): draw.random() < 0.3 for d in range(12) if draw.random() < 0.6} for s in ["é", "Z", "a", *"bcdefgh"]}
    days["dry"] = {start: False}
    expected = []
    for a in sorted(days):
        for b in sorted(days):
            shared = days[a].keys() & days[b].keys()
            both, either = sum(days[a][d] and days[b][d] for d in shared), sum(days[a][d] or days[b][d] for d in shared)
            if a < b and both:
                expected.append((a, b, len(shared), both, either, both / either))
    df = spark.createDataFrame([(s, d, r) for s, ds in days.items() for d, r in ds.items()], "station_id string, observation_date date, rainy boolean")
    for block in (3, 100):
        assert sorted(rows(rain_cooccurrence(df, block))) == expected
    assert rain_cooccurrence(df.limit(0)).count() == 0
