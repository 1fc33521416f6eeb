"""Streaming jobs on small invented rows landing as files, with a stop and restart."""

from __future__ import annotations

import datetime as dt
from pluvio.schemas import OBSERVATION_SCHEMA
from pluvio.streaming import jobs, sinks


def obs_rows(spark, data):
    full = [(sid, "N", t, None, None, None, None, None, None, None, None, p, text, 1.0, 2.0, 3.0, "{}", ing)
            for sid, t, p, text, ing in data]
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def land(spark, df, folder, i):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/slice={i:04d}")


def stream(spark, folder):
    return (spark.readStream.schema(OBSERVATION_SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(f"{folder}/slice=*"))


T0 = dt.datetime(2024, 3, 1, 10, 0)


def test_latest_conditions_ignore_late_rows_and_survive_restart(spark, scratch):
    src, sink, ck = f"{scratch}/src", f"{scratch}/latest", f"{scratch}/ck"
    land(spark, obs_rows(spark, [("A", T0, 0.0, "Clear", T0), ("B", T0, 1.0, "Rain", T0)]), src, 0)
    jobs.latest_conditions(spark, stream(spark, src), sink, ck)
    late = dt.datetime(2024, 2, 1)
    land(spark, obs_rows(spark, [("A", late, 5.0, "Rain", T0),
                                 ("B", T0 + dt.timedelta(hours=1), 0.0, "Clear", T0)]), src, 1)
    jobs.latest_conditions(spark, stream(spark, src), sink, ck)
    got = {r.station_id: (r.observation_time, r.is_raining)
           for r in jobs.current_conditions(spark, sink).collect()}
    assert got == {"A": (T0, False), "B": (T0 + dt.timedelta(hours=1), False)}


def test_hourly_rain_leaves_out_rows_loaded_too_late(spark, scratch):
    src, sink, ck = f"{scratch}/src", f"{scratch}/hourly", f"{scratch}/ck"
    h = dt.timedelta(hours=1)
    land(spark, obs_rows(spark, [("A", T0, 1.0, "Rain", T0 + h), ("A", T0 + 0.5 * h, 0.0, "Clear", T0 + h)]),
         src, 0)
    jobs.hourly_rain(spark, stream(spark, src), sink, ck)
    land(spark, obs_rows(spark, [("A", T0 + 0.2 * h, 2.0, "Rain", T0 + 6.5 * h),
                                 ("A", T0 + 0.3 * h, 9.0, "Rain", T0 + 7.5 * h)]), src, 1)
    jobs.hourly_rain(spark, stream(spark, src), sink, ck)
    rows = sinks.read_table(spark, sink, ["station_id", "window_start", "observations", "raining_rows",
                                          "max_precip_mm"]).collect()
    assert [tuple(r) for r in rows] == [("A", T0, 3, 2, 2.0)]


def test_streams_accept_a_first_batch_without_kept_rows(spark, scratch):
    h = dt.timedelta(hours=1)
    land(spark, obs_rows(spark, [("A", T0, 0.0, "Clear", T0 + 60 * h)]), f"{scratch}/src", 0)
    for _ in range(2):
        source = stream(spark, f"{scratch}/src")
        jobs.hourly_rain(spark, source, f"{scratch}/hourly", f"{scratch}/ck-h")
        jobs.rain_episodes(spark, source, f"{scratch}/rows", f"{scratch}/episodes", f"{scratch}/ck-e")
        land(spark, obs_rows(spark, [("A", T0 + h, 2.0, "Rain", T0 + h)]), f"{scratch}/src", 1)
    assert sinks.read_table(spark, f"{scratch}/hourly", ["observations"]).count() == 1
    assert sinks.read_table(spark, f"{scratch}/episodes", ["raining_rows"]).first().raining_rows == 1


def test_a_late_row_joins_two_episodes_of_different_months(spark, scratch):
    h, night = dt.timedelta(hours=1), dt.datetime(2024, 3, 31, 22)
    run = lambda: jobs.rain_episodes(spark, stream(spark, f"{scratch}/src"), f"{scratch}/rows",
                                     f"{scratch}/episodes", f"{scratch}/ck")
    land(spark, obs_rows(spark, [("A", night, 1.0, "Rain", night), ("A", night + 5 * h, 1.0, "Rain", night + 5 * h)]),
         f"{scratch}/src", 0)
    run()
    assert spark.read.parquet(f"{scratch}/episodes").count() == 2
    land(spark, obs_rows(spark, [("A", night + 3 * h, 1.0, "Rain", night + 6 * h)]), f"{scratch}/src", 1)
    run()
    got = spark.read.parquet(f"{scratch}/episodes").select("episode_start", "episode_end", "raining_rows").collect()
    assert [tuple(r) for r in got] == [(night, night + 5 * h, 3)]


def test_finished_hours_leave_the_state(spark, scratch):
    src, progress = f"{scratch}/src", []
    original = sinks.start

    def start(*args, **kwargs):
        query = original(*args, **kwargs)
        query.awaitTermination()
        progress.extend(query.recentProgress)
        return query

    sinks.start = start
    try:
        for day in range(3):
            t = T0 + dt.timedelta(days=day)
            land(spark, obs_rows(spark, [("A", t, 1.0, "Rain", t)]), src, day)
            jobs.hourly_rain(spark, stream(spark, src), f"{scratch}/hourly", f"{scratch}/ck")
    finally:
        sinks.start = original
    assert sum(op.numRowsRemoved for p in progress for op in p.stateOperators) >= 2
    assert sinks.read_table(spark, f"{scratch}/hourly", ["observations"]).count() == 3


def test_a_row_dated_in_the_future_costs_no_later_hour(spark, scratch):
    h, ahead = dt.timedelta(hours=1), T0 + dt.timedelta(days=30)
    rows = [[("A", T0, 1.0, "Rain", T0), ("A", ahead, 2.0, "Rain", T0)], [("A", T0 + h, 1.0, "Rain", T0 + h), ("A", ahead, 3.0, "Clear", T0 + h)],
            [("A", ahead, 0.0, "Clear", ahead)]]
    for i, batch in enumerate(rows):
        land(spark, obs_rows(spark, batch), f"{scratch}/src", i)
        jobs.hourly_rain(spark, stream(spark, f"{scratch}/src"), f"{scratch}/hourly", f"{scratch}/ck")
    found = jobs.hourly_counts(spark, f"{scratch}/hourly").orderBy("window_start").collect()
    assert [tuple(r)[1:] for r in found] == [(T0, T0 + h, 1, 1, 1.0), (T0 + h, T0 + 2 * h, 1, 1, 1.0), (ahead, ahead + h, 3, 2, 3.0)]


def test_current_conditions_stay_small_over_many_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "SLOTS", 2)
    for i in range(5):
        t = T0 + dt.timedelta(hours=i)
        land(spark, obs_rows(spark, [("A", t, float(i), None, t), (f"B{i}", t, 1.0, None, t)]), f"{scratch}/src", i)
    jobs.latest_conditions(spark, stream(spark, f"{scratch}/src"), f"{scratch}/latest", f"{scratch}/ck")
    found = {r.station_id: r.precipitation_last_3h_mm for r in jobs.current_conditions(spark, f"{scratch}/latest").collect()}
    assert found == {"A": 4.0} | {f"B{i}": 1.0 for i in range(5)}
    # Station A stands once in each slot, not once for every batch.
    assert spark.read.parquet(f"{scratch}/latest").count() == 7
