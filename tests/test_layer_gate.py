"""Silver that fails its checks blocks gold; repaired coordinates release it."""

from __future__ import annotations

import pytest
from pluvio.plans import feed
from pluvio.sources import tables


def test_second_ingest_changes_neither_landing_nor_quarantine(spark, odd, scratch):
    from pluvio.operators import feed as feed_ops

    polls = tables.feed_polls(spark, odd)
    counts = []
    for _ in range(2):
        feed_ops.load_features(spark, polls, f"{scratch}/landing", f"{scratch}/quarantine")
        counts.append([spark.read.parquet(f"{scratch}/{t}").count() for t in ("landing", "quarantine")])
    assert counts[0] == counts[1] and min(counts[0]) > 0
    assert counts[0][1] == feed.quarantine_bad_features(spark, odd).select("poll_id", "feature_index").distinct().count()
