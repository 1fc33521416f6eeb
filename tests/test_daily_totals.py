"""What daily runs keep between them; all rows are made up."""

from __future__ import annotations

from pluvio.operators.mart_feed import MartFeed
from pluvio.operators.replication_runs import ReplicationRuns
from pluvio.schemas import KEY
from tests.helpers import rows
from tests.test_replication_runs import DAYS, JAN, MAR, changes
from tests.test_streaming import obs_rows


def test_station_days_are_carried_from_run_to_run(spark, scratch):
    feed = changes(spark).localCheckpoint()
    runs = ReplicationRuns(spark, f"{scratch}/runs")
    marts = MartFeed(runs, f"{scratch}/feed")
    runs.seed(obs_rows(spark, [("A", JAN, 0.1, None, None), ("A", MAR, 0.2, None, None)]))
    marts.publish(0)
    for day in DAYS:
        last = runs.run(feed, day)
        marts.publish(last)
    totals = marts._days(last).selectExpr("station_id", "observation_date", "observations", "raining", "cast(mm as double)")
    assert rows(totals) == [("A", JAN.date(), 1, 1, 5.0), ("B", JAN.date(), 1, 1, 2.0)]


def test_a_run_stores_only_what_it_changes(spark, scratch):
    feed = changes(spark).localCheckpoint()
    runs = ReplicationRuns(spark, f"{scratch}/runs")
    marts = MartFeed(runs, f"{scratch}/feed")
    runs.seed(obs_rows(spark, [("A", JAN, 0.1, None, None), ("A", MAR, 0.2, None, None)]))
    marts.publish(0)
    first, second, third = (runs.run(feed, day) for day in DAYS)
    replaced = [rows(runs.replaced_versions(after, run).select(*KEY, "_seq", "_op"))
                for after, run in ((0, first), (first, second), (second, third), (0, third))]
    a, b, c = ("A", JAN, 0, None), ("A", MAR, 0, None), ("A", MAR, 6, "D")
    # The last run names A's deleted row again, and B's, which the first run had brought.
    assert replaced == [[a], [b], [c, ("B", JAN, 2, "I")], [a, b]]
    # Two runs are published together, the last one by itself.
    marts.publish(second)
    marts.publish(third)
    stored = [rows(marts._day_changes([run]).selectExpr("station_id", "observation_date", "observations", "raining", "cast(mm as double)"))
              for run in (second, third)]
    assert stored == [[("A", JAN.date(), 0, 0, 4.9), ("A", MAR.date(), -1, -1, -0.2), ("B", JAN.date(), 1, 1, 1.0)],
                      [("B", JAN.date(), 0, 0, 1.0)]]
    assert rows(marts.mart(99999999).selectExpr("station_id", "monthly_precip_mm")) == [("A", 5.0), ("B", 2.0)]


def test_rows_without_a_station_or_time_are_carried(spark, scratch):
    """Changes without a station count as one key; those without a time count nowhere."""
    feed = changes(spark).where("_seq in (2, 9, 10)").selectExpr(
        "_seq", "_op", "_commit_ts", "cast(null as string) station_id", "* except (_seq, _op, _commit_ts, station_id)").localCheckpoint()
    untimed = feed.where("_seq = 2").selectExpr("* except (_seq, observation_time)", "50L _seq", "cast(null as timestamp) observation_time")
    feed = feed.unionByName(untimed).localCheckpoint()
    runs = ReplicationRuns(spark, f"{scratch}/runs")
    marts = MartFeed(runs, f"{scratch}/feed")
    runs.seed(obs_rows(spark, [("A", JAN, 0.1, None, None)]))
    marts.publish(0)
    for day in (DAYS[0], DAYS[2]):
        last = runs.run(feed, day)
        marts.publish(last)
    assert rows(runs.log().where("run_date is not null").select("changes_read", "keys_added", "keys_removed", "bronze_rows")) == [(2, 0, 0, 2), (2, 1, 0, 2)]
    assert rows(marts._days(last).selectExpr("station_id", "observations", "cast(mm as double)")) == [("A", 1, 0.1), (None, 1, 2.0)]
