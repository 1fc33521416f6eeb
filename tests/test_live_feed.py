"""Reading live feeds; the documents and stations are made up."""

from __future__ import annotations

import json
import socket

import pytest

from pluvio.sources import station_feed


def feature(station: str | None, time: str | None, **members) -> dict:
    return {"geometry": {"coordinates": [1.5, -2]}, "properties": {"stationId": station, "timestamp": time, **members}}


def served(folder: str, name: str, features: list) -> str:
    with open(f"{folder}/{name}.json", "w", encoding="utf-8") as f:
        json.dump({"features": features}, f, ensure_ascii=False)
    return f"file://{folder}/{name}.json"


def test_every_feed_is_one_partition_with_all_its_features(spark, scratch):
    feeds = {"A": served(scratch, "a", [feature("A", "2024-03-01T10:00:00-05:00", stationName="Kér ", temperature={"value": 0}, extra=1),
                                        feature("B", "never", temperature={}), {}]),
             "B": served(scratch, "b", []), "7": served(scratch, "c", [feature(None, None)])}
    found = station_feed.read_feeds(spark, feeds)
    assert found.rdd.getNumPartitions() == 3
    rows = {(r.polled_station_id, r.feature_index): r for r in found.collect()}
    assert set(rows) == {("A", 0), ("A", 1), ("A", 2), ("7", 0)}
    first = rows["A", 0]
    assert (first.station_id, first.station_name, str(first.observation_time)) == ("A", "Kér ", "2024-03-01 15:00:00")
    assert (first.temperature_c, first.longitude, first.latitude, json.loads(first.payload)["extra"]) == (0.0, 1.5, -2.0, 1)
    assert rows["A", 1].observation_time is None and rows["A", 1].temperature_c is None and rows["A", 2].payload is None


def test_no_feeds_no_rows(spark):
    assert station_feed.read_feeds(spark, {}).count() == 0


def test_a_feed_that_answers_with_an_error_fails_the_run(spark, scratch):
    feeds = {"A": served(scratch, "a", []), "B": f"file://{scratch}/missing.json"}
    with pytest.raises(Exception, match="missing.json"):
        station_feed.read_feeds(spark, feeds).collect()


class Line(socket.socket):
    """One end of a connection within this process."""

    def setsockopt(self, *args) -> None:
        """A line has no network options."""


@pytest.mark.parametrize("said", [b"", b"HTTP/1.1 200 OK\r\nContent-Length: 100\r\n\r\n{\"features\""])
def test_a_silent_feed_fails(monkeypatch, said):
    here, there = socket.socketpair()
    line = Line(fileno=here.detach())

    def connect(address, timeout, source=None):
        line.settimeout(timeout)
        return line

    monkeypatch.setattr(socket, "create_connection", connect)
    there.sendall(said)
    reader = station_feed.StationFeedReader({"A": "http://feed.example/A"}, 0.2)
    with pytest.raises(OSError, match="timed out"):
        list(reader.read(*reader.partitions()))
    there.close()
