"""Analysis jobs over the landing table and the marts built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import gauge_check, insights, marts, payloads, precipitation
from pluvio.plans.marts import silver_from_landing, station_days
from pluvio.schemas import DOUBLE_COLUMNS
from pluvio.sources import tables


def _station_months(spark: SparkSession, root: str) -> DataFrame:
    return marts.station_monthly_precip(station_days(spark, root))


def _region_months(spark: SparkSession, root: str) -> DataFrame:
    return marts.region_monthly_rainy_days(marts.region_daily_rain(station_days(spark, root)))


def wettest_station_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The station with the most precipitation in each month, ties kept."""
    return insights.wettest_station_per_month(_station_months(spark, root))


def monthly_precip_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each station's month-on-month change and overall linear trend of precipitation."""
    return insights.monthly_precip_trend(_station_months(spark, root))


def rainy_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Observed days against rainy days per station and month."""
    return insights.rainy_day_coverage(_station_months(spark, root))


def precip_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each station month's precipitation is for that station."""
    return insights.precip_anomaly_scores(_station_months(spark, root))


def precip_without_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Monthly precipitation per station, with and without what overlapping amounts report twice."""
    return precipitation.precip_without_overlap(tables.observations(spark, root))


def bronze_payload_audit(spark: SparkSession, root: str) -> DataFrame:
    """How often each bronze column agrees with the raw properties stored beside it."""
    return payloads.payload_audit(tables.observations(spark, root), tables.obs_changes(spark, root))


def rain_gauge_check(spark: SparkSession, root: str) -> DataFrame:
    """How often each station disagrees about rain with the nearest stations reporting that day."""
    return gauge_check.gauge_check(tables.observations(spark, root), tables.stations(spark, root))


def region_rainy_days_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Regional rainy days per month against the same month a year earlier."""
    return marts.region_months_sorted(insights.region_rainy_days_yoy(_region_months(spark, root)))


def rain_onset(spark: SparkSession, root: str) -> DataFrame:
    """Observations where a station goes from dry to raining."""
    return insights.rain_onsets(silver_from_landing(spark, root))


def rain_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive raining observations per station."""
    return insights.rain_episodes(silver_from_landing(spark, root))


def rain_transition_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per station, how likely rain follows a dry or a raining observation."""
    return insights.rain_transition_rates(silver_from_landing(spark, root))


def station_observation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods over three hours in which a station sent nothing."""
    return insights.observation_gaps(tables.observations(spark, root))


def station_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Days inside each station's observed span on which it sent nothing."""
    return insights.missing_days(tables.observations(spark, root))


def station_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, span, days, name spellings and late rows per station."""
    return insights.activity_summary(tables.observations(spark, root))


def station_rolling_week_precip(spark: SparkSession, root: str) -> DataFrame:
    """Precipitation and rainy days over the seven days ending on each day with data."""
    return insights.rolling_week_precip(silver_from_landing(spark, root))


def daily_rain_share(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, stations reporting and the share of them reporting rain."""
    return insights.daily_rain_share(silver_from_landing(spark, root))


def station_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling under which each station appears."""
    return insights.name_variants(tables.observations(spark, root))


def observation_profile(spark: SparkSession, root: str) -> DataFrame:
    """Non-null count, minimum, maximum and mean of every numeric landing column."""
    return insights.observation_profile(tables.observations(spark, root), DOUBLE_COLUMNS)


def payload_member_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Top-level members of the raw properties text and how often they are empty or long."""
    return payloads.member_inventory(tables.observations(spark, root))


# SQL stating the expected result, for DuckDB over the landing table `observations`.
_SILVER = marts.SILVER_SQL

RAIN_ONSET_SQL = f"""
SELECT station_id, observation_time_utc AS onset_time, prev_time AS previous_time
FROM (SELECT *, lag(is_raining) OVER w AS prev_rain, lag(observation_time_utc) OVER w AS prev_time
      FROM ({_SILVER}) s WINDOW w AS (PARTITION BY station_id ORDER BY observation_time_utc))
WHERE is_raining AND prev_rain = false
"""

RAIN_EPISODES_SQL = f"""
SELECT station_id, min(observation_time_utc) AS episode_start, max(observation_time_utc) AS episode_end,
       count(*) AS raining_rows, max(precipitation_last_3h_mm) AS peak_precip_mm
FROM (SELECT *, sum(CASE WHEN is_raining THEN 0 ELSE 1 END) OVER
             (PARTITION BY station_id ORDER BY observation_time_utc) AS dry_before
      FROM ({_SILVER}) s)
WHERE is_raining
GROUP BY station_id, dry_before
"""

RAIN_TRANSITION_RATES_SQL = f"""
SELECT station_id,
       count_if(NOT prev) AS dry_pairs, count_if(prev) AS rain_pairs,
       CASE WHEN count_if(NOT prev) > 0
            THEN count_if(NOT prev AND is_raining) / count_if(NOT prev) END AS p_rain_after_dry,
       CASE WHEN count_if(prev) > 0
            THEN count_if(prev AND is_raining) / count_if(prev) END AS p_rain_after_rain
FROM (SELECT *, lag(is_raining) OVER (PARTITION BY station_id ORDER BY observation_time_utc) AS prev
      FROM ({_SILVER}) s)
WHERE prev IS NOT NULL
GROUP BY station_id
"""

OBSERVATION_GAPS_SQL = """
SELECT station_id, prev AS gap_start, observation_time AS gap_end,
       (epoch_us(observation_time) - epoch_us(prev)) / 3600000000.0 AS gap_hours
FROM (SELECT station_id, observation_time,
             lag(observation_time) OVER (PARTITION BY station_id ORDER BY observation_time) AS prev
      FROM observations)
WHERE epoch_us(observation_time) - epoch_us(prev) > 3 * 3600000000
"""

MISSING_DAYS_SQL = """
WITH d AS (SELECT DISTINCT station_id, CAST(timezone('UTC', observation_time) AS DATE) AS d FROM observations),
     s AS (SELECT station_id, min(d) AS lo, max(d) AS hi FROM d GROUP BY station_id),
     c AS (SELECT station_id, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS d
           FROM s WHERE hi - lo > 1)
SELECT station_id, d AS missing_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.station_id = c.station_id AND d.d = c.d)
"""

ACTIVITY_SUMMARY_SQL = """
SELECT station_id, count(*) AS observations, min(observation_time) AS first_observation,
       max(observation_time) AS last_observation,
       count(DISTINCT CAST(timezone('UTC', observation_time) AS DATE)) AS days_with_data,
       count(DISTINCT station_name) AS names,
       count_if(epoch_us(ingested_at) - epoch_us(observation_time) > 24 * 3600000000) AS late_rows
FROM observations GROUP BY station_id
"""

ROLLING_WEEK_SQL = f"""
WITH d AS (SELECT station_id, observation_date, sum(coalesce(precipitation_last_3h_mm, 0)) AS p,
                  bool_or(is_raining) AS r
           FROM ({_SILVER}) s GROUP BY 1, 2)
SELECT a.station_id, a.observation_date, sum(b.p) AS week_precip_mm,
       count_if(b.r) AS rainy_days_in_week, count(*) AS days_in_week
FROM d a JOIN d b ON a.station_id = b.station_id
 AND b.observation_date BETWEEN a.observation_date - 6 AND a.observation_date
GROUP BY 1, 2
"""

DAILY_RAIN_SHARE_SQL = f"""
SELECT observation_date, count(DISTINCT station_id) AS stations_observed,
       count(DISTINCT CASE WHEN is_raining THEN station_id END) AS stations_raining,
       count(DISTINCT CASE WHEN is_raining THEN station_id END) / count(DISTINCT station_id) AS rain_share
FROM ({_SILVER}) s GROUP BY observation_date
"""

WETTEST_STATION_SQL = f"""
SELECT month, station_id, r AS monthly_precip_mm
FROM (SELECT month, station_id, round(monthly_precip_mm, 2) AS r,
             max(round(monthly_precip_mm, 2)) OVER (PARTITION BY month) AS top
      FROM ({marts.STATION_MONTH_SQL}) m)
WHERE r = top
"""

MONTHLY_TREND_SQL = f"""
SELECT station_id, month, monthly_precip_mm,
       monthly_precip_mm - lag(monthly_precip_mm) OVER (PARTITION BY station_id ORDER BY month) AS change_mm,
       regr_slope(monthly_precip_mm, year(month) * 12 + month(month)) OVER (PARTITION BY station_id)
         AS slope_mm_per_month
FROM ({marts.STATION_MONTH_SQL}) m
"""

RAINY_DAY_COVERAGE_SQL = f"""
SELECT station_id, month, days_with_data, rainy_days, rainy_days / days_with_data AS rainy_share
FROM ({marts.STATION_MONTH_SQL}) m
"""

ANOMALY_SCORES_SQL = f"""
SELECT station_id, month, monthly_precip_mm,
       CASE WHEN count(*) OVER w >= 3 AND stddev_samp(monthly_precip_mm) OVER w <> 0
            THEN (monthly_precip_mm - avg(monthly_precip_mm) OVER w) / stddev_samp(monthly_precip_mm) OVER w
       END AS z_score
FROM ({marts.STATION_MONTH_SQL}) m WINDOW w AS (PARTITION BY station_id)
"""

RAINY_DAYS_YOY_SQL = f"""
SELECT a.month, a.rainy_days_in_month, b.rainy_days_in_month AS prior_year_rainy_days,
       a.rainy_days_in_month - b.rainy_days_in_month AS change_days, a.total_days_observed
FROM ({marts.REGION_MONTH_SQL}) a
LEFT JOIN ({marts.REGION_MONTH_SQL}) b ON b.month = a.month - INTERVAL 12 MONTH
"""

NAME_VARIANTS_SQL = """
WITH t AS (SELECT DISTINCT station_id, station_name, CAST(timezone('UTC', observation_time) AS DATE) AS d
           FROM observations),
     m AS (SELECT station_id, d FROM t GROUP BY 1, 2 HAVING count(*) > 1),
     r AS (SELECT t.station_id, t.station_name, count(*) AS n FROM t JOIN m USING (station_id, d) GROUP BY 1, 2)
SELECT o.station_id, o.station_name, count(*) AS rows, min(observation_time) AS first_seen,
       max(observation_time) AS last_seen, coalesce(any_value(r.n), 0) AS renamed_days
FROM observations o LEFT JOIN r ON o.station_id = r.station_id
 AND o.station_name IS NOT DISTINCT FROM r.station_name
GROUP BY 1, 2
"""
