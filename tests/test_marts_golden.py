"""Silver and the rain marts on small invented rows with results worked out by hand.

The rows exercise: overlapping three-hour amounts summed as reported, two nulls
giving no rain, a local time that falls on the next UTC day and month, upper
case text, "Snow Grains" matching while "Drizzle" does not, any amount counting
as rain, a row without time, and a late row for an earlier day.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvio.operators import clean, incremental, layers, marts
from pluvio.operators.layers import Lake
from pluvio.schemas import OBSERVATION_SCHEMA
from tests.helpers import rows

U = dt.timezone.utc
BATCH1 = [
    ("A", "Alpha", dt.datetime(2024, 1, 30, 10, 0, tzinfo=U), 1.5, "Light Rain"),
    ("A", "Alpha", dt.datetime(2024, 1, 30, 11, 0, tzinfo=U), 2.0, "Cloudy"),
    ("A", "Alpha", dt.datetime(2024, 1, 31, 9, 0, tzinfo=U), None, None),
    ("A", "Alpha", dt.datetime(2024, 1, 31, 21, 30, tzinfo=dt.timezone(dt.timedelta(hours=-5))), 0.0, "RAIN"),
    ("B", "Beta", dt.datetime(2024, 1, 30, 12, 0, tzinfo=U), None, "Snow Grains"),
    ("B", "Beta", dt.datetime(2024, 1, 31, 12, 0, tzinfo=U), 0.0, "Drizzle"),
    ("B", "Beta", dt.datetime(2024, 2, 2, 8, 0, tzinfo=U), 4.25, "Snow"),
    ("B", "Beta", None, 9.0, "Rain"),
]
BATCH2 = [
    ("B", "Beta", dt.datetime(2024, 2, 2, 20, 0, tzinfo=U), 0.75, "Rain"),
    ("A", "Alpha", dt.datetime(2024, 2, 3, 6, 0, tzinfo=U), 0.0, "Clear"),
    ("A", "Alpha", dt.datetime(2024, 1, 31, 15, 0, tzinfo=U), 6.0, "Rain"),
]


def bronze(spark, batch):
    data = []
    for sid, name, t, amount, text in batch:
        data.append((sid, name, t, None, None, None, None, None, None, None, None, amount, text,
                     -73.5, 40.5, 7.0, "{}", None))
    schema = OBSERVATION_SCHEMA
    relaxed = schema.fromJson({**schema.jsonValue(), "fields": [
        {**f, "nullable": True} for f in schema.jsonValue()["fields"]]})
    return spark.createDataFrame(data, relaxed)


def day_rows(df):
    return rows(df.select("station_id", F.col("observation_date").cast("string"), "was_raining",
                          "total_precip_mm", F.date_format("first_observation", "HH:mm"),
                          F.date_format("last_observation", "HH:mm")))


FIRST_DAYS = [
    ("A", "2024-01-30", True, 3.5, "10:00", "11:00"),
    ("A", "2024-01-31", False, 0.0, "09:00", "09:00"),
    ("A", "2024-02-01", True, 0.0, "02:30", "02:30"),
    ("B", "2024-01-30", True, 0.0, "12:00", "12:00"),
    ("B", "2024-01-31", False, 0.0, "12:00", "12:00"),
    ("B", "2024-02-02", True, 4.25, "08:00", "08:00"),
]
INCREMENTAL_DAYS = sorted(FIRST_DAYS[:3] + [("A", "2024-02-03", False, 0.0, "06:00", "06:00")]
                          + FIRST_DAYS[3:5] + [("B", "2024-02-02", True, 5.0, "08:00", "20:00")])
FULL_DAYS = sorted([("A", "2024-01-31", True, 6.0, "09:00", "15:00") if r[:2] == ("A", "2024-01-31") else r
                    for r in INCREMENTAL_DAYS])


def month_rows(df):
    return rows(df.select("station_id", F.col("month").cast("string"), "monthly_precip_mm",
                          "days_with_data", "rainy_days"))


def region_rows(df):
    return rows(df.select(F.col("month").cast("string"), "rainy_days_in_month", "total_days_observed"),
                order=True)


def test_silver_drops_untimed_and_flags_rain(spark):
    silver = clean.silver_observations(bronze(spark, BATCH1))
    assert silver.count() == 7
    flags = {(r.station_id, r.weather_description): r.is_raining for r in silver.collect()}
    assert flags[("B", "Snow Grains")] is True
    assert flags[("B", "Drizzle")] is False
    assert flags[("A", None)] is False
    assert flags[("A", "RAIN")] is True


def test_first_build(spark):
    days = marts.station_daily_rain(clean.silver_observations(bronze(spark, BATCH1)))
    assert day_rows(days) == sorted(FIRST_DAYS)
    assert month_rows(marts.station_monthly_precip(days)) == [
        ("A", "2024-01-01", 3.5, 2, 1), ("A", "2024-02-01", 0.0, 1, 1),
        ("B", "2024-01-01", 0.0, 2, 1), ("B", "2024-02-01", 4.25, 1, 1)]
    region = marts.region_months_sorted(marts.region_monthly_rainy_days(marts.region_daily_rain(days)))
    assert region_rows(region) == [("2024-01-01", 1, 2), ("2024-02-01", 2, 2)]


def test_full_build(spark):
    days = marts.station_daily_rain(clean.silver_observations(bronze(spark, BATCH1 + BATCH2)))
    assert day_rows(days) == FULL_DAYS
    assert month_rows(marts.station_monthly_precip(days)) == [
        ("A", "2024-01-01", 9.5, 2, 2), ("A", "2024-02-01", 0.0, 2, 1),
        ("B", "2024-01-01", 0.0, 2, 1), ("B", "2024-02-01", 5.0, 1, 1)]


@pytest.mark.parametrize("late", ["drop", "recompute"])
def test_incremental_runs(spark, scratch, late):
    lake = Lake(scratch)
    silver1 = clean.silver_observations(bronze(spark, BATCH1))
    silver2 = clean.silver_observations(bronze(spark, BATCH2))
    silver_all = clean.silver_observations(bronze(spark, BATCH1 + BATCH2))
    incremental.refresh_gold(spark, silver1, lake)
    incremental.refresh_gold(spark, silver_all, lake, batch_silver=silver2, late=late)
    stored = incremental.stored_marts(spark, lake)
    if late == "drop":
        assert day_rows(stored["station_day"]) == INCREMENTAL_DAYS
        assert month_rows(stored["station_month"]) == [
            ("A", "2024-01-01", 3.5, 2, 1), ("A", "2024-02-01", 0.0, 2, 1),
            ("B", "2024-01-01", 0.0, 2, 1), ("B", "2024-02-01", 5.0, 1, 1)]
        assert region_rows(stored["region_month"].orderBy("month")) == [
            ("2024-01-01", 1, 2), ("2024-02-01", 2, 3)]
    else:
        assert day_rows(stored["station_day"]) == FULL_DAYS
        assert month_rows(stored["station_month"]) == [
            ("A", "2024-01-01", 9.5, 2, 2), ("A", "2024-02-01", 0.0, 2, 1),
            ("B", "2024-01-01", 0.0, 2, 1), ("B", "2024-02-01", 5.0, 1, 1)]
        assert region_rows(stored["region_month"].orderBy("month")) == [
            ("2024-01-01", 2, 2), ("2024-02-01", 2, 3)]


def test_replaying_a_refresh_changes_nothing(spark, scratch):
    lake = Lake(scratch)
    silver_all = clean.silver_observations(bronze(spark, BATCH1 + BATCH2))
    incremental.refresh_gold(spark, clean.silver_observations(bronze(spark, BATCH1)), lake)
    incremental.refresh_gold(spark, silver_all, lake)
    before = day_rows(incremental.stored_station_days(spark, lake))
    incremental.refresh_gold(spark, silver_all, lake)
    assert day_rows(incremental.stored_station_days(spark, lake)) == before


def test_written_layers_round_trip(spark, scratch):
    lake = Lake(scratch)
    silver = layers.write_silver(spark, clean.silver_observations(bronze(spark, BATCH1)), lake)
    assert silver.count() == 7
    gold = layers.write_gold_full(spark, silver, lake)
    assert day_rows(gold["station_day"]) == sorted(FIRST_DAYS)
