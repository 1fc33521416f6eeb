"""The rain marts: station day, station month, region day and region month.

Station days group silver by station id, station name and UTC day. The name is
part of the group, so a station renamed within a day gives two rows for it,
and the monthly count of days with data counts both. Precipitation is summed
as reported: each value covers the trailing three hours and consecutive
observations overlap, so the total can count the same rain more than once.

Every mart is one hash aggregation with a partial (map-side) step, so a busy
station is reduced to one row per day before anything is shuffled. The monthly
marts read station days, never observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.time import month_start


def station_daily_rain(silver: DataFrame) -> DataFrame:
    """Per station, name and UTC day: any rain, total precipitation, first and last time."""
    return (silver
            .groupBy("station_id", "station_name", "observation_date")
            .agg(F.bool_or("is_raining").alias("was_raining"),
                 F.sum(F.coalesce(F.col("precipitation_last_3h_mm"), F.lit(0.0)))
                 .alias("total_precip_mm"),
                 F.min("observation_time_utc").alias("first_observation"),
                 F.max("observation_time_utc").alias("last_observation")))


def station_monthly_precip(station_day: DataFrame) -> DataFrame:
    """Per station and month: total precipitation, station-day rows and rainy ones."""
    return (station_day
            .groupBy("station_id", month_start("observation_date").alias("month"))
            .agg(F.sum("total_precip_mm").alias("monthly_precip_mm"),
                 F.count(F.lit(1)).alias("days_with_data"),
                 F.count_if(F.col("was_raining")).alias("rainy_days")))


def region_daily_rain(station_day: DataFrame) -> DataFrame:
    """Per UTC day: whether any station day of that date rained."""
    return (station_day
            .groupBy("observation_date")
            .agg(F.bool_or("was_raining").alias("region_was_raining")))


def region_monthly_rainy_days(region_day: DataFrame) -> DataFrame:
    """Per month: rainy days and observed days, each calendar day counted once."""
    return (region_day
            .groupBy(month_start("observation_date").alias("month"))
            .agg(F.count_if(F.col("region_was_raining")).alias("rainy_days_in_month"),
                 F.count(F.lit(1)).alias("total_days_observed")))


def region_months_sorted(region_month: DataFrame) -> DataFrame:
    """The regional mart in month order."""
    return region_month.orderBy("month")


# SQL stating the expected marts, for DuckDB over the landing table `observations`.
SILVER_SQL = """
SELECT station_id, station_name,
       observation_time AS observation_time_utc,
       CAST(timezone('UTC', observation_time) AS DATE) AS observation_date,
       temperature_c, dewpoint_c, relative_humidity, wind_direction_deg, wind_speed_kmh,
       wind_gust_kmh, barometric_pressure_pa, visibility_m, precipitation_last_3h_mm,
       (coalesce(precipitation_last_3h_mm, 0) > 0
        OR coalesce(regexp_matches(weather_description, '[Rr][Aa][Ii][Nn]'), false)) AS is_raining,
       weather_description, longitude, latitude, elevation_m, ingested_at
FROM observations
WHERE observation_time IS NOT NULL
"""

STATION_DAY_SQL = f"""
SELECT station_id, station_name, observation_date,
       bool_or(is_raining) AS was_raining,
       sum(coalesce(precipitation_last_3h_mm, 0)) AS total_precip_mm,
       min(observation_time_utc) AS first_observation,
       max(observation_time_utc) AS last_observation
FROM ({SILVER_SQL}) silver
GROUP BY station_id, station_name, observation_date
"""

STATION_MONTH_SQL = f"""
SELECT station_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
       sum(total_precip_mm) AS monthly_precip_mm,
       CAST(count(*) AS BIGINT) AS days_with_data,
       CAST(count_if(was_raining) AS BIGINT) AS rainy_days
FROM ({STATION_DAY_SQL}) station_day
GROUP BY 1, 2
"""

REGION_DAY_SQL = f"""
SELECT observation_date, bool_or(was_raining) AS region_was_raining
FROM ({STATION_DAY_SQL}) station_day
GROUP BY observation_date
"""

REGION_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', observation_date) AS DATE) AS month,
       CAST(count_if(region_was_raining) AS BIGINT) AS rainy_days_in_month,
       CAST(count(*) AS BIGINT) AS total_days_observed
FROM ({REGION_DAY_SQL}) region_day
GROUP BY 1
ORDER BY 1
"""
