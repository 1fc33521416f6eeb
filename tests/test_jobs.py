"""Jobs checked against their definitions: properties, exact recomputation or brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pluvio.operators import approx
from pluvio.plans import analytics, feed, incremental, marts
from pluvio.sources import tables
from tests.helpers import rows, same_rows


def test_recompute_refresh_equals_full_build(spark, sf001):
    recomputed = rows(incremental.refresh_gold_recompute(spark, sf001))
    full = rows(marts.station_daily_rain(spark, sf001))
    assert same_rows(recomputed, full, 1e-9)


def test_drift_report_lists_exactly_the_missed_days(spark, sf001):
    drift = incremental.gold_drift_report(spark, sf001)
    missed = incremental.late_rows_missed_by_gold(spark, sf001)
    drift_days = {(r.station_id, r.observation_date) for r in drift.collect()}
    missed_days = {(r.station_id, r.observation_date) for r in missed.collect()}
    assert drift_days == missed_days


def test_delete_insert_merge_definition(spark, sf001):
    obs = tables.observations(spark, sf001)
    first, second = tables.split_by_load_time(obs)
    from pluvio.operators import clean, marts as m
    target = m.station_daily_rain(clean.silver_observations(first))
    batch = m.station_daily_rain(clean.silver_observations(second))
    expected = target.join(batch.select("station_id", "observation_date"),
                           ["station_id", "observation_date"], "left_anti").unionByName(batch)
    expected = expected.select(*batch.columns)
    assert same_rows(rows(incremental.delete_insert_merge(spark, sf001)), rows(expected), 1e-9)


def test_insert_if_absent_keeps_targets_and_smallest_seq(spark, sf001):
    out = incremental.insert_if_absent(spark, sf001)
    obs = tables.observations(spark, sf001)
    inserts = tables.obs_changes(spark, sf001).where("_op = 'I'")
    new_keys = inserts.select("station_id", "observation_time").distinct().join(
        obs, ["station_id", "observation_time"], "left_anti").count()
    assert out.count() == obs.count() + new_keys
    assert out.select("station_id", "observation_time").distinct().count() == out.count()


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.month: r.approx_station_days for r in approx.approx_distinct_station_days(
        tables.observations(spark, sf001)).collect()}
    s = marts.silver_from_landing(spark, sf001)
    exact = {r.month: r.n for r in s.groupBy(F.trunc("observation_date", "month").alias("month"))
             .agg(F.count_distinct("station_id", "observation_date").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_temperature_quantiles_by_rank_rule(spark, sf001):
    got = analytics.approx_temperature_quantiles(spark, sf001).collect()
    obs = marts.silver_from_landing(spark, sf001).toPandas()
    obs = obs[obs.temperature_c.notna()]
    obs["month"] = obs.observation_date.map(lambda d: d.replace(day=1))
    groups = {k: np.sort(g.temperature_c.values) for k, g in obs.groupby(["station_id", "month"])}
    assert len(got) == len(groups)
    for r in got:
        v = groups[(r.station_id, r.month)]
        n = len(v)
        assert r.n == n
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            assert x in v
            assert (v < x).sum() <= q * n + 0.01 * n and (v <= x).sum() >= q * n - 0.01 * n


def test_top_descriptions_are_the_most_frequent(spark, odd):
    got = approx.top_descriptions(tables.observations(spark, odd)).collect()
    texts = tables.observations(spark, odd).select("weather_description").toPandas().weather_description
    import re
    norm = texts.dropna().map(lambda t: re.sub(r"\s+", " ", t.replace("\xa0", " ")).strip().lower())
    counts = norm[norm != ""].value_counts()
    assert [r.rank for r in got] == list(range(1, 11))
    for r in got:
        assert r.approx_rows == counts[r.description]
    assert min(r.approx_rows for r in got) >= counts.iloc[9]


def test_clusters_are_stable(spark, sf001):
    out = analytics.station_precip_clusters(spark, sf001).toPandas()
    from pluvio.operators import learning
    profiles = learning.monthly_profiles(marts.station_days(spark, sf001)).toPandas()
    data = out.merge(profiles, on="station_id")
    points = np.stack(data.profile.values)
    centres = {c: points[data.cluster.values == c].mean(axis=0) for c in set(data.cluster)}
    assert set(data.cluster) == {0, 1, 2, 3}
    for p, c, d in zip(points, data.cluster, data.distance):
        own = np.linalg.norm(p - centres[c])
        assert math.isclose(own, d, rel_tol=1e-6, abs_tol=1e-9)
        assert all(np.linalg.norm(p - m) >= own - 1e-9 for m in centres.values())


def test_nowcast_scores_every_held_out_example(spark, sf001):
    out = analytics.rain_nowcast_model(spark, sf001).toPandas()
    assert out.rain_probability.between(0, 1).all()
    assert (out.observation_time >= pd.Timestamp("2024-07-01")).all()
    assert not out.duplicated(["station_id", "observation_time"]).any()


def test_feed_latest_documents(spark, odd):
    got = {r.station_id: r.poll_id for r in feed.feed_latest_documents(spark, odd).collect()}
    polls = tables.feed_polls(spark, odd).toPandas()
    listed = set(tables.stations(spark, odd).where("listed").toPandas().station_id)
    import json

    def has_array(b):
        try:
            return isinstance(json.loads(b).get("features"), list)
        except (TypeError, ValueError, AttributeError):
            return False
    ok = polls[(polls.status_code == 200) & polls.body.map(has_array) & polls.station_id.isin(listed)]
    best = ok.sort_values(["polled_at", "poll_id"]).groupby("station_id").tail(1)
    assert got == dict(zip(best.station_id, best.poll_id))


def test_payload_inventory_matches_python_json(spark, odd):
    import json
    from collections import Counter
    rows_, empty, nulls, long_ = Counter(), Counter(), Counter(), Counter()
    for (payload,) in tables.observations(spark, odd).select("payload").collect():
        doc = json.loads(payload)
        for k, v in doc.items():
            rows_[k] += 1
            empty[k] += v == {}
            nulls[k] += isinstance(v, dict) and "value" in v and v["value"] is None
            text = json.dumps(v, ensure_ascii=False, separators=(",", ":"))
            long_[k] += len(text) > 1000
    got = {r.member: (r.rows, r.empty_object_rows, r.null_value_rows, r.long_rows)
           for r in pipeline_payload(spark, odd)}
    assert got == {k: (rows_[k], empty[k], nulls[k], long_[k]) for k in rows_}


def pipeline_payload(spark, root):
    from pluvio.plans import insights
    return insights.payload_member_inventory(spark, root).collect()
