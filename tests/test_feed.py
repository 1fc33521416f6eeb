"""Feed documents: decoding one feature, each malformed variation, and a brute-force replay.

The documents here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pluvio.operators import feed
from pluvio.sources import tables

GOOD = {
    "geometry": {"coordinates": [-73.5, 40.5]},
    "properties": {
        "stationId": "A", "stationName": "Alpha", "timestamp": "2024-01-31T21:30:00-05:00",
        "textDescription": "Light Rain", "temperature": {"value": 0}, "dewpoint": {"value": None},
        "windGust": {}, "visibility": None, "precipitationLast3Hours": {"value": 1.5},
        "elevation": {"value": 7}, "unmodelled": [1, 2],
    },
}


def polls(spark, bodies):
    data = [(i + 1, "A", dt.datetime(2024, 2, 1, 3, i), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, "poll_id long, station_id string, polled_at timestamp, "
                                       "status_code int, body string")


def test_decodes_a_feature(spark):
    row = feed.flatten_features(polls(spark, [json.dumps({"features": [GOOD]})])).collect()[0]
    assert row.observation_time == dt.datetime(2024, 2, 1, 2, 30)
    assert row.temperature_c == 0.0 and row.precipitation_last_3h_mm == 1.5 and row.elevation_m == 7.0
    assert (row.longitude, row.latitude) == (-73.5, 40.5)
    assert row.dewpoint_c is None and row.wind_gust_kmh is None and row.visibility_m is None
    payload = json.loads(row.payload)
    assert payload["unmodelled"] == [1, 2] and payload["dewpoint"] == {"value": None}
    assert "geometry" not in payload and "coordinates" not in row.payload


def variant(change):
    f = json.loads(json.dumps(GOOD))
    change(f)
    return f


VARIANTS = [
    (lambda f: f.pop("properties"), "no_properties"),
    (lambda f: f.pop("geometry"), "no_geometry"),
    (lambda f: f.update(geometry=None), "no_geometry"),
    (lambda f: f["geometry"].pop("coordinates"), "short_coordinates"),
    (lambda f: f["geometry"].update(coordinates=[-73.5]), "short_coordinates"),
    (lambda f: f["properties"].update(temperature={"unitCode": "x"}), "no_value"),
    (lambda f: f["properties"].pop("stationId"), "no_station_id"),
    (lambda f: f["properties"].update(stationId=None), "no_station_id"),
    (lambda f: f["properties"].pop("timestamp"), "no_timestamp"),
    (lambda f: f["properties"].update(timestamp=None), "no_timestamp"),
    (lambda f: f["properties"].update(timestamp="2024-12-12T25:61:00Z"), "bad_timestamp"),
    (lambda f: f["properties"].update(timestamp="2024-01-31 21:30:00"), "bad_timestamp"),
]


@pytest.mark.parametrize("change,reason", VARIANTS)
def test_each_malformed_feature_is_quarantined(spark, scratch, change, reason):
    doc = polls(spark, [json.dumps({"features": [variant(change)]})])
    found = [(r.feature_index, r.reason) for r in feed.quarantine(doc).collect()]
    assert found == [(0, reason)]
    with pytest.raises(Exception):
        feed.load_features(spark, doc, f"{scratch}/landing", strict=True)


def test_unusable_documents(spark):
    doc = polls(spark, [None, json.dumps({"type": "x"}), json.dumps({"features": []}), "not json"])
    reasons = sorted((r.poll_id, r.reason) for r in feed.quarantine(doc).collect())
    assert reasons == [(1, "no_body"), (2, "no_features"), (4, "no_features")]


def test_first_version_wins_and_replay_adds_nothing(spark, scratch):
    newer = variant(lambda f: f["properties"].update(temperature={"value": 5}))
    docs = polls(spark, [json.dumps({"features": [GOOD]}), json.dumps({"features": [newer, GOOD]})])
    landing = f"{scratch}/landing"
    added = feed.load_features(spark, docs, landing).added.collect()
    assert len(added) == 1 and added[0].temperature_c == 0.0 and added[0].poll_id == 1
    assert feed.load_features(spark, docs, landing).added.count() == 0
    assert spark.read.parquet(landing).count() == 1


def _reason(f):
    if not isinstance(f, dict) or not isinstance(f.get("properties"), dict):
        return "no_properties"
    g = f.get("geometry")
    if not isinstance(g, dict):
        return "no_geometry"
    c = g.get("coordinates")
    if not isinstance(c, list) or len(c) < 2:
        return "short_coordinates"
    p = f["properties"]
    members = ["temperature", "dewpoint", "relativeHumidity", "windDirection", "windSpeed", "windGust",
               "barometricPressure", "visibility", "precipitationLast3Hours", "elevation"]
    if any(isinstance(p.get(m), dict) and p[m] and "value" not in p[m] for m in members):
        return "no_value"
    if p.get("stationId") is None:
        return "no_station_id"
    if p.get("timestamp") is None:
        return "no_timestamp"
    try:
        t = dt.datetime.fromisoformat(p["timestamp"].replace("Z", "+00:00"))
        if t.tzinfo is None:
            return "bad_timestamp"
    except ValueError:
        return "bad_timestamp"
    return None


def test_quarantine_matches_a_plain_python_reading(spark, odd):
    expected = []
    feature_count = 0
    for r in tables.feed_polls(spark, odd).collect():
        if r.body is None:
            expected.append((r.poll_id, None, "no_body"))
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("features"), list):
            expected.append((r.poll_id, None, "no_features"))
            continue
        for i, f in enumerate(doc["features"]):
            feature_count += 1
            reason = _reason(f)
            if reason:
                expected.append((r.poll_id, i, reason))
    polls_df = tables.feed_polls(spark, odd)
    got = sorted((r.poll_id, r.feature_index, r.reason) for r in feed.quarantine(polls_df).collect())
    assert got == sorted(expected, key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    assert feed.flatten_features(polls_df).count() == feature_count
