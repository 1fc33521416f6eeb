"""Alerts from streamed documents against a plain loop, for several ways to cut the stream; all made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from pluvio.schemas import FEED_POLL_SCHEMA
from pluvio.streaming import rain_starts

START = dt.datetime(2024, 2, 28, 20)


def polls(seed: int) -> list[tuple]:
    """Overlapping documents with corrected values, late and faulty observations."""
    draw, out = random.Random(seed), []
    for poll in range(40):
        station, polled = draw.choice("ABC"), START + dt.timedelta(hours=draw.randrange(80), minutes=draw.randrange(60))
        features = []
        for _ in range(draw.randrange(7)):
            at = START + dt.timedelta(hours=3 * draw.randrange(26))
            features.append({"geometry": {"coordinates": [1, 2]}, "properties": {
                "stationId": draw.choice([station, station, station, None]), "timestamp": at.isoformat() + "+00:00",
                "textDescription": draw.choice(["Clear", "Light RAIN", None]), "precipitationLast3Hours": draw.choice([{}, {"value": 0}, {"value": 1.5}, {"x": 1}])}})
        out.append((poll, station, polled, 200, draw.choice([json.dumps({"features": features})] * 9 + [None])))
    return out


def expected(rows: list[tuple]) -> list[tuple]:
    first: dict = {}
    for poll, _, polled, _, body in sorted(rows, key=lambda r: (r[2], r[0])):
        for f in json.loads(body or "{}").get("features", []):
            p = f["properties"]
            amount = p["precipitationLast3Hours"]
            if p["stationId"] and "x" not in amount:
                rains = (amount.get("value") or 0) > 0 or "rain" in (p["textDescription"] or "").lower()
                first.setdefault((p["stationId"], dt.datetime.fromisoformat(p["timestamp"]).replace(tzinfo=None)), (rains, polled))
    keys = sorted(first)
    return [(b[0], b[1], a[1], first[b][1], (first[b][1] - b[1]).total_seconds() / 60) for a, b in zip(keys, keys[1:])
            if a[0] == b[0] and first[b][0] and not first[a][0]]


@pytest.mark.parametrize("batches", [1, 5])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, scratch, batches):
    rows = polls(batches)
    random.Random(1).shuffle(rows)
    source = f"{scratch}/source"
    for k in range(batches):
        spark.createDataFrame(rows[k::batches], FEED_POLL_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        # Every call is a restart from the checkpoint; the second one finds nothing new.
        for _ in range(2 if k == 0 else 1):
            rain_starts.follow_rain_starts(spark, spark.readStream.schema(FEED_POLL_SCHEMA).parquet(source),
                                           f"{scratch}/observations", f"{scratch}/days", f"{scratch}/checkpoint")
    found = sorted(map(tuple, rain_starts.rain_start_alerts(spark, f"{scratch}/days").collect()))
    assert [r[:4] for r in found] == [r[:4] for r in expected(rows)]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in expected(rows)]) and len(found) > 3


def test_no_documents_no_alerts(spark, scratch):
    assert rain_starts.rain_start_alerts(spark, f"{scratch}/none").count() == 0
