"""Approximate summaries, percentiles, learned models and station co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.time import MICROS_PER_HOUR, month_start
from pluvio.operators import approx, cooccurrence, forecast_training, learning, writers
from pluvio.operators.marts import SILVER_SQL
from pluvio.operators.order_stats import nearest_rank_percentiles
from pluvio.plans.marts import silver_from_landing, station_days
from pluvio.session import run_dir
from pluvio.sources import tables

LATE_MINUTES = 1440.0


def approx_distinct_station_days(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct station days per UTC month."""
    return approx.approx_distinct_station_days(tables.observations(spark, root))


def next_day_rain_training(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The stored table that trains next-day rain forecasts, with what was known before each day began."""
    path = f"{(lake_root or run_dir(spark, 'training')).rstrip('/')}/GOLD/next_day_rain"
    rows = forecast_training.next_day_rain_training(tables.observations(spark, root))
    writers.write_table(rows.withColumn("month", month_start("forecast_date")), path, "month")
    return spark.read.parquet(path).drop("month")


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of temperature per station and month."""
    return approx.approx_temperature_quantiles(tables.observations(spark, root))


def approx_top_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent normalised weather descriptions."""
    return approx.top_descriptions(tables.observations(spark, root))


def ingest_latency_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Per station: exact median, 95th percentile and maximum load delay, late and unstamped rows."""
    obs = tables.observations(spark, root)
    lag = ((F.unix_micros("ingested_at") - F.unix_micros("observation_time"))
           / F.lit(MICROS_PER_HOUR / 60.0))
    lags = obs.select("station_id", "ingested_at", lag.alias("lag_min"))
    counts = (lags.groupBy("station_id")
              .agg(F.count("lag_min").alias("measured_rows"),
                   F.max("lag_min").alias("max_lag_min"),
                   F.count_if(F.col("lag_min") > LATE_MINUTES).alias("late_rows"),
                   F.count_if(F.col("ingested_at").isNull()).alias("unstamped_rows")))
    pct = nearest_rank_percentiles(lags, "station_id", "lag_min",
                                   {"median_lag_min": 50, "p95_lag_min": 95})
    return (counts.join(pct, "station_id", "left")
            .select("station_id", "measured_rows", "median_lag_min", "p95_lag_min", "max_lag_min",
                    "late_rows", "unstamped_rows"))


def rain_nowcast_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each held-out observation's next report within three hours rains."""
    return learning.rain_nowcast(silver_from_landing(spark, root))


def station_precip_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Four clusters of stations by their seasonal precipitation profile."""
    return learning.kmeans_clusters(learning.monthly_profiles(station_days(spark, root)))


def station_rain_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Station pairs that rain on the same days, with the Jaccard overlap of rainy days."""
    days = (silver_from_landing(spark, root).groupBy("station_id", "observation_date")
            .agg(F.bool_or("is_raining").alias("rainy")))
    return cooccurrence.rain_cooccurrence(days)


# SQL stating the expected result, for DuckDB over the landing table `observations`.
LATENCY_SQL = """
WITH l AS (SELECT station_id, ingested_at,
                  (epoch_us(ingested_at) - epoch_us(observation_time)) / 60000000.0 AS lag_min
           FROM observations),
     r AS (SELECT station_id, lag_min,
                  row_number() OVER (PARTITION BY station_id ORDER BY lag_min) AS k,
                  count(*) OVER (PARTITION BY station_id) AS n
           FROM l WHERE lag_min IS NOT NULL),
     p AS (SELECT station_id,
                  max(CASE WHEN k = (n * 50 + 99) // 100 THEN lag_min END) AS median_lag_min,
                  max(CASE WHEN k = (n * 95 + 99) // 100 THEN lag_min END) AS p95_lag_min
           FROM r GROUP BY station_id)
SELECT l.station_id, count(lag_min) AS measured_rows, any_value(p.median_lag_min) AS median_lag_min,
       any_value(p.p95_lag_min) AS p95_lag_min, max(lag_min) AS max_lag_min,
       count_if(lag_min > 1440) AS late_rows, count_if(ingested_at IS NULL) AS unstamped_rows
FROM l LEFT JOIN p USING (station_id) GROUP BY l.station_id
"""

RAIN_COOCCURRENCE_SQL = f"""
WITH d AS (SELECT station_id, observation_date, bool_or(is_raining) AS r
           FROM ({SILVER_SQL}) s GROUP BY 1, 2)
SELECT a.station_id AS station_a, b.station_id AS station_b, count(*) AS shared_days,
       count_if(a.r AND b.r) AS both_rainy, count_if(a.r OR b.r) AS either_rainy,
       count_if(a.r AND b.r) / count_if(a.r OR b.r) AS jaccard
FROM d a JOIN d b ON a.observation_date = b.observation_date AND a.station_id < b.station_id
GROUP BY 1, 2 HAVING count_if(a.r AND b.r) > 0
"""
