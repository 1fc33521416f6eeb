"""Training rows for next-day rain forecasts, without knowledge that came later.

A forecast for a day is made at its midnight (UTC) and may use only rows that were observed before and had
landed by then. Each observation is known from one midnight on and leaves the last week at another, so
it is counted in at the first and out at the second. Running sums over a station's days then give
what was known each day, without meeting every observation with every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.rain import rain_flag
from pluvio.functions.time import MICROS_PER_DAY, utc_date


def next_day_rain_training(obs: DataFrame) -> DataFrame:
    """One row per station and day with observations: what was known at midnight, and whether it ``rained``.

    ``last_observation``, ``last_pressure_pa`` and ``last_humidity`` are those of the station's newest known row,
    however old. ``known_rows_7d`` and ``rainy_rows_7d`` count rows observed in the seven days before.
    ``region_rain_share`` is the share of stations with rain among those known from the last 24 hours; null
    without any. Rows without a load time are never known, but count for ``rained``.
    """
    landed = F.date_from_unix_date(F.ceil(F.unix_micros("ingested_at") / F.lit(MICROS_PER_DAY)).cast("int"))
    # greatest() passes over nulls, but a row that never landed is never known.
    rows = obs.select("station_id", "observation_time", "barometric_pressure_pa", "relative_humidity", rain_flag().alias("rains"),
                      utc_date("observation_time").alias("day"), landed.alias("landed"))
    rows = rows.withColumn("known", F.when(F.col("landed").isNotNull(), F.greatest("landed", F.date_add("day", 1))))
    gone = F.date_add("day", 8)

    def event(day, rows_change=0, latest=None, rained=None):
        newest = F.struct(F.col("observation_time").alias("at"), "barometric_pressure_pa", "relative_humidity")
        return F.struct(day.alias("day"), F.lit(rows_change).alias("known"), (F.lit(rows_change) * F.col("rains").cast("int")).alias("rainy"),
                        F.when(F.lit(latest is not None), newest).alias("newest"), F.when(F.lit(rained is not None), F.col("rains")).alias("rained"))

    in_week = F.col("known") < gone
    events = F.concat(F.array(event(F.col("day"), rained=True)),
                      F.when(F.col("known").isNotNull(), F.array(event(F.col("known"), latest=True))).otherwise(F.array()),
                      F.when(in_week, F.array(event(F.col("known"), 1), event(gone, -1))).otherwise(F.array()))
    days = (rows.select("station_id", F.inline(events)).groupBy("station_id", "day")
            .agg(F.sum("known").alias("known"), F.sum("rainy").alias("rainy"), F.max("newest").alias("newest"), F.bool_or("rained").alias("rained")))
    so_far = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = days.select("station_id", F.col("day").alias("forecast_date"), F.max("newest").over(so_far).alias("newest"),
                        F.sum("known").over(so_far).alias("known_rows_7d"), F.sum("rainy").over(so_far).alias("rainy_rows_7d"), "rained")

    # A row from the last 24 hours can only be known at the next midnight.
    stations = rows.where(F.col("known") == F.date_add("day", 1)).groupBy("station_id", "known").agg(F.bool_or("rains").alias("rains"))
    region = stations.groupBy(F.col("known").alias("forecast_date")).agg(F.avg(F.col("rains").cast("int")).alias("region_rain_share"))
    return known.where(F.col("rained").isNotNull()).join(region, "forecast_date", "left").select(
        "station_id", "forecast_date", F.col("newest.at").alias("last_observation"), F.col("newest.barometric_pressure_pa").alias("last_pressure_pa"),
        F.col("newest.relative_humidity").alias("last_humidity"), "known_rows_7d", "rainy_rows_7d", "region_rain_share", "rained")


# The same rows for DuckDB, meeting every station day with all rows known by then.
NEXT_DAY_RAIN_TRAINING_SQL = """
WITH o AS (
  SELECT *, CAST(timezone('UTC', observation_time) AS DATE) AS day,
         coalesce(precipitation_last_3h_mm, 0) > 0 OR coalesce(weather_description, '') ILIKE '%rain%' AS rains
  FROM observations),
days AS (SELECT station_id, day, timezone('UTC', CAST(day AS TIMESTAMP)) AS cutoff, bool_or(rains) AS rained FROM o GROUP BY ALL),
known AS (
  SELECT d.station_id, d.day, max(o.observation_time) AS last_observation,
         arg_max_null(o.barometric_pressure_pa, o.observation_time) AS pressure, arg_max_null(o.relative_humidity, o.observation_time) AS humidity,
         count_if(o.observation_time >= d.cutoff - INTERVAL 7 DAY) AS n, count_if(o.rains AND o.observation_time >= d.cutoff - INTERVAL 7 DAY) AS rainy
  FROM days d JOIN o ON o.station_id = d.station_id AND o.observation_time < d.cutoff AND o.ingested_at <= d.cutoff GROUP BY ALL),
stations AS (
  SELECT c.day, o.station_id, bool_or(o.rains) AS rains FROM (SELECT DISTINCT day, cutoff FROM days) c
  JOIN o ON o.observation_time >= c.cutoff - INTERVAL 24 HOUR AND o.observation_time < c.cutoff AND o.ingested_at <= c.cutoff GROUP BY ALL),
region AS (SELECT day, avg(CAST(rains AS INT)) AS share FROM stations GROUP BY day)
SELECT d.station_id, d.day AS forecast_date, k.last_observation, k.pressure AS last_pressure_pa, k.humidity AS last_humidity,
       coalesce(k.n, 0) AS known_rows_7d, coalesce(k.rainy, 0) AS rainy_rows_7d, r.share AS region_rain_share, d.rained
FROM days d LEFT JOIN known k USING (station_id, day) LEFT JOIN region r USING (day)
"""
