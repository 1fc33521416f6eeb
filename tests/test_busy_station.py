"""Chains and gaps of one station that has nearly all rows, against plain loops; all made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from pluvio.operators import coverage, precipitation
from pluvio.schemas import FEED_POLL_SCHEMA

START = dt.datetime(2024, 1, 30)
HOURS_3 = dt.timedelta(hours=3)


def test_precipitation_of_a_station_that_reports_every_few_minutes(spark):
    draw = random.Random(3)
    times = sorted({START + dt.timedelta(minutes=draw.randrange(4 * 1440)) for _ in range(2500)})
    rows = [("A", t, draw.choice([0.0, 0.5, 1.25, None])) for t in times]
    # Rows of B lie over months, exactly three hours apart or a little less.
    rows += [("B", START + k * HOURS_3 - dt.timedelta(seconds=k % 2), 1.0) for k in range(300)] + [("C", START, None), ("C", START + HOURS_3, 0.0)]
    df = spark.createDataFrame(rows, "station_id string, observation_time timestamp, precipitation_last_3h_mm double").repartition(4)
    months: dict = {}
    last: dict = {}
    for station, time, mm in rows:
        month = months.setdefault((station, time.date().replace(day=1)), [0.0, 0.0, 0])
        month[0] += mm or 0
        if mm and (station not in last or time - last[station] >= HOURS_3):
            last[station] = time
            month[1] += mm
            month[2] += 1
    found = {(r.station_id, r.month): [r.reported_mm, r.distinct_mm, r.counted_rows] for r in precipitation.precip_without_overlap(df).collect()}
    assert found == {k: pytest.approx(v) for k, v in months.items()}


def test_gaps_of_a_station_that_is_polled_all_the_time(spark):
    draw, polls, spans = random.Random(4), [], []
    for poll in range(150):
        station = "B" if poll % 30 == 0 else "A"
        begin = START + dt.timedelta(minutes=draw.randrange(20 * 1440))
        times = [begin + dt.timedelta(minutes=m) for m in draw.sample(range(200), draw.randrange(4))]
        spans += [(station, min(times), max(times))] if times else []
        features = [{"properties": {"timestamp": t.isoformat() + "Z"}} for t in times] + [{"properties": {"timestamp": "2024-13-01T00:00:00Z"}}, {}, None]
        polls.append((poll, station, START, 503, json.dumps({"features": features})))
    polls += [(900, "C", START, 200, None), (901, "C", START, 200, "{}"), (902, "A", *polls[1][2:])]
    landed = [(draw.choice("AABC"), START + dt.timedelta(minutes=m)) for m in draw.sample(range(20 * 1440), 2000)]
    expected = []
    for station in "AB":
        until = None
        for _, begin, end in sorted(s for s in spans if s[0] == station):
            if until and begin > until:
                expected.append((station, until, begin, sum(i == station and until < t < begin for i, t in landed)))
            until = max(until or end, end)
    found = coverage.coverage_gaps(spark.createDataFrame(polls, FEED_POLL_SCHEMA),
                                   spark.createDataFrame(landed, "station_id string, observation_time timestamp"))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 20
