"""Daily runs that are repeated, interrupted or late; all rows are made up."""

from __future__ import annotations

import datetime as dt
from pluvio.operators.mart_feed import MartFeed
from pluvio.operators.replication_runs import ReplicationRuns
from pluvio.schemas import CHANGE_COLUMNS
from tests.helpers import rows
from tests.test_streaming import obs_rows

JAN, MAR = dt.datetime(2024, 1, 5, 9), dt.datetime(2024, 3, 5, 9)
DAYS = [dt.date(2024, 4, 1), dt.date(2024, 4, 2), dt.date(2024, 4, 3)]


def changes(spark):
    """Station, time, amount, position, operation and day; one is delivered twice, one comes after a later one."""
    listed = [("A", JAN, 5.0, 3, "U", 0), ("A", JAN, 5.0, 3, "U", 0), ("B", JAN, 1.0, 2, "I", 0), ("A", MAR, None, 6, "D", 1), ("A", MAR, 7.0, 1, "U", 2),
              ("C", MAR, 1.0, 7, "I", 2), ("C", MAR, None, 8, "D", 2), ("B", JAN, None, 9, "D", 2), ("B", JAN, 2.0, 10, "I", 2)]
    full = None
    for station, time, mm, seq, op, day in listed:
        row = obs_rows(spark, [(station, time, mm, None, None)]).selectExpr(
            "*", f"{seq}L as _seq", f"'{op}' as _op", f"timestamp'{DAYS[day]} 23:59:59' as _commit_ts").select(*CHANGE_COLUMNS)
        full = row if full is None else full.union(row)
    return full


def test_the_mart_feed_gives_the_mart_after_every_run(spark, scratch):
    feed, snapshot = changes(spark), obs_rows(spark, [("A", JAN, 1.0, None, None), ("A", MAR, 2.0, None, None)])
    runs = ReplicationRuns(spark, f"{scratch}/runs")
    marts = MartFeed(runs, f"{scratch}/feed")
    runs.seed(snapshot)
    marts.publish(0)
    for day in DAYS:
        for _ in range(2):
            marts.publish(runs.run(feed, day))
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    # The last run deletes B's row and brings it back with another amount.
    assert rows(marts.rows().where("run > 0").drop("run")) == sorted([
        (DAYS[0], "A", january, "changed", 5.0, 1, 1), (DAYS[0], "B", january, "added", 1.0, 1, 1),
        (DAYS[1], "A", march, "removed", None, None, None), (DAYS[2], "B", january, "changed", 2.0, 1, 1)], key=str)
    assert rows(marts.mart(99999999)) == [("A", january, 5.0, 1, 1), ("B", january, 2.0, 1, 1)]


def test_several_runs_search_the_snapshot_once(spark, scratch):
    feed = changes(spark).localCheckpoint()
    snapshot = obs_rows(spark, [("A", JAN, 1.0, None, None), ("A", MAR, 2.0, None, None), ("D", JAN, 3.0, None, None)])
    results = []
    for once in (True, False):
        runs = ReplicationRuns(spark, f"{scratch}/{once}")
        runs.seed(snapshot)
        named = runs.named_snapshot(feed) if once else None
        for day in DAYS:
            last = runs.run(feed, day, named)
        results.append((rows(runs.log()), rows(runs.bronze()), rows(runs.replaced_versions(0, last))))
        if once:
            # No change names D.
            assert rows(named.select("station_id", "observation_time")) == [("A", JAN), ("A", MAR)]
    assert results[0] == results[1]
