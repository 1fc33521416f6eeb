"""Gauge comparison and restated station days on small invented rows."""

from __future__ import annotations

import datetime as dt
import json

from pluvio.operators import clean, gauge_check, marts, restatement, writers
from pluvio.operators.layers import PARTITION_COL, Lake, with_month_partition
from pluvio.plans.incremental import read_landing, seed_landing
from pluvio.schemas import OBSERVATION_COLUMNS
from tests.helpers import rows, same_rows

NOON = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)
DAY = NOON.date()


def landing(spark, given):
    """Landing rows of (station, time, amount, load time); the other columns stay null."""
    types = {"observation_time": "timestamp", "ingested_at": "timestamp", "station_id": "string",
             "station_name": "string", "weather_description": "string", "payload": "string"}
    schema = ", ".join(f"{c} {types.get(c, 'double')}" for c in OBSERVATION_COLUMNS)
    places = ["station_id", "observation_time", "precipitation_last_3h_mm", "ingested_at"]
    return spark.createDataFrame([tuple(dict(zip(places, r)).get(c) for c in OBSERVATION_COLUMNS) for r in given], schema)


def test_gauge_neighbours_cross_the_date_line_and_ties_go_by_name(spark):
    # d and e stand at one place; f has no place; g never reports.
    stations = spark.createDataFrame(
        [("a", 179.9, 0.0), ("b", -179.9, 0.0), ("c", 179.5, 0.0), ("e", -179.0, 0.0), ("d", -179.0, 0.0),
         ("far", 0.0, 80.0), ("f", None, 0.0), ("g", 179.9, 0.0)], "station_id string, longitude double, latitude double")
    wet = {"a": 0.0, "b": 1.0, "c": 1.0, "d": 1.0, "e": 0.0, "f": 0.0, "far": 1.0}
    obs = landing(spark, [(s, NOON, mm, NOON) for s, mm in wet.items()]
                  + [(s, NOON + dt.timedelta(days=1), 1.0, NOON) for s in "abc"])
    out = {r.station_id: r for r in gauge_check.gauge_check(obs, stations).collect()}
    assert sorted(out) == ["a", "b", "c", "d", "e", "far"]
    assert [out["a"][c] for c in ("compared_days", "lone_dry_days", "lone_rainy_days")] == [1, 1, 0]
    assert out["far"].compared_days == 1 and out["far"].mean_neighbour_km > 5000
    degree = 3.141592653589793 * 6371 / 180
    assert abs(out["a"].mean_neighbour_km - degree * (0.2 + 0.4 + 1.1) / 3) < 1e-6


def test_gauge_check_without_rows_or_enough_stations(spark):
    stations = spark.createDataFrame([("a", 1.0, 1.0), ("b", 2.0, 1.0)], "station_id string, longitude double, latitude double")
    assert gauge_check.gauge_check(landing(spark, []), stations).count() == 0
    assert rows(gauge_check.gauge_check(landing(spark, [("a", NOON, 1.0, None)]), stations)) == [("a", 0, 0, 0, None)]


def document(poll_id, hours, values):
    """A made-up feed document polled some hours after noon, holding (station, hour, amount)."""
    features = [{"geometry": {"coordinates": [1.0, 2.0]},
                 "properties": {"stationId": s, "timestamp": (NOON + dt.timedelta(hours=h)).isoformat(),
                                "precipitationLast3Hours": {"value": mm}}} for s, h, mm in values]
    return poll_id, "a", NOON + dt.timedelta(hours=hours), 200, json.dumps({"features": features})


def test_restating_twice_changes_nothing_more(spark, scratch):
    lake, path = Lake(scratch), f"{scratch}/LANDING/observations"
    late = NOON + dt.timedelta(hours=9)
    obs = landing(spark, [("a", NOON, 1.0, NOON), ("b", NOON, 1.0, late), ("c", NOON, 2.0, None), ("d", NOON, 4.0, NOON)])
    seed_landing(spark, obs, path)
    writers.write_table(with_month_partition(marts.station_daily_rain(clean.silver_observations(obs)), "observation_date"),
                        lake.station_day, PARTITION_COL)
    polls = spark.createDataFrame(
        [document(1, 3, [("a", 0, 5.0), ("b", 0, 9.0), ("c", 0, None), ("new", 0, 0.0)]),
         document(2, 4, [("a", 0, 3.0), ("a", 1, 0.0)])],
        "poll_id long, station_id string, polled_at timestamp, status_code int, body string")

    changed = rows(restatement.restate_from_feed(spark, polls, path, lake))
    assert changed == [("a", DAY, 1.0, 3.0, True, True), ("c", DAY, 2.0, 0.0, True, False), ("new", DAY, None, 0.0, None, False)]
    assert restatement.restate_from_feed(spark, polls, path, lake).count() == 0
    rebuilt = marts.station_daily_rain(clean.silver_observations(read_landing(spark, path)))
    assert read_landing(spark, path).count() == 6
    assert same_rows(rows(spark.read.parquet(lake.station_day).select(*rebuilt.columns)), rows(rebuilt))
