"""Two-run incremental jobs and what the high-water rule misses.

Each job splits the landing table by load time into a first batch (rows loaded
before the cut-off, or without a load time) and a second batch, builds the
marts from the first batch, then refreshes them with all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.time import month_start, utc_date
from pluvio.operators import clean, incremental, layers, marts, restatement, writers
from pluvio.operators import marts as marts_sql
from pluvio.operators.layers import PARTITION_COL, Lake
from pluvio.schemas import KEY, OBSERVATION_COLUMNS, STATION_DAY_COLUMNS
from pluvio.session import run_dir
from pluvio.sources import tables
from pluvio.sources.tables import DEFAULT_BATCH_CUTOFF


def _silver_batches(spark: SparkSession, root: str, cutoff: dt.datetime):
    obs = tables.observations(spark, root)
    first, second = tables.split_by_load_time(obs, cutoff)
    return (clean.silver_observations(first), clean.silver_observations(second),
            clean.silver_observations(obs))


def _two_high_water_runs(spark: SparkSession, root: str, lake: Lake, cutoff: dt.datetime,
                         monthly: bool) -> None:
    silver1, _, silver_all = _silver_batches(spark, root, cutoff)
    for silver in (silver1, silver_all):
        incremental.refresh_station_days(spark, silver, lake)
        if monthly:
            incremental.refresh_station_months(spark, lake)
            incremental.refresh_region_months(spark, lake)


def refresh_gold_incremental(spark: SparkSession, root: str, lake_root: str | None = None,
                             cutoff: dt.datetime = DEFAULT_BATCH_CUTOFF) -> DataFrame:
    """The station-day mart after a first build and one high-water refresh."""
    lake = Lake(lake_root or run_dir(spark, "incremental"))
    _two_high_water_runs(spark, root, lake, cutoff, monthly=False)
    return incremental.stored_station_days(spark, lake)


def station_monthly_incremental(spark: SparkSession, root: str, lake_root: str | None = None,
                                cutoff: dt.datetime = DEFAULT_BATCH_CUTOFF) -> DataFrame:
    """The station-month mart after a first build and one high-water refresh."""
    lake = Lake(lake_root or run_dir(spark, "incremental"))
    _two_high_water_runs(spark, root, lake, cutoff, monthly=True)
    return incremental.stored_marts(spark, lake)["station_month"]


def region_monthly_incremental(spark: SparkSession, root: str, lake_root: str | None = None,
                               cutoff: dt.datetime = DEFAULT_BATCH_CUTOFF) -> DataFrame:
    """The region-month mart after a first build and one high-water refresh, in month order."""
    lake = Lake(lake_root or run_dir(spark, "incremental"))
    _two_high_water_runs(spark, root, lake, cutoff, monthly=True)
    return marts.region_months_sorted(incremental.stored_marts(spark, lake)["region_month"])


def refresh_gold_recompute(spark: SparkSession, root: str, lake_root: str | None = None,
                           cutoff: dt.datetime = DEFAULT_BATCH_CUTOFF) -> DataFrame:
    """The station-day mart after a first build and a refresh that rebuilds every touched day."""
    lake = Lake(lake_root or run_dir(spark, "recompute"))
    silver1, silver2, silver_all = _silver_batches(spark, root, cutoff)
    incremental.refresh_gold(spark, silver1, lake)
    incremental.refresh_gold(spark, silver_all, lake, batch_silver=silver2, late="recompute")
    return incremental.stored_station_days(spark, lake)


def delete_insert_merge(spark: SparkSession, root: str, lake_root: str | None = None,
                        cutoff: dt.datetime = DEFAULT_BATCH_CUTOFF) -> DataFrame:
    """Station days of the first batch, replaced by key with those of the second batch alone.

    The batch is applied twice to show that a replay leaves the table unchanged.
    """
    lake = Lake(lake_root or run_dir(spark, "delete-insert"))
    silver1, silver2, _ = _silver_batches(spark, root, cutoff)
    target = layers.with_month_partition(marts.station_daily_rain(silver1), "observation_date")
    batch = layers.with_month_partition(marts.station_daily_rain(silver2), "observation_date")
    writers.write_table(target, lake.station_day, PARTITION_COL)
    stored_batch = writers.cut_lineage(batch)
    for _ in range(2):
        writers.delete_insert(spark, lake.station_day, stored_batch,
                              ["station_id", "observation_date"], PARTITION_COL)
    return incremental.stored_station_days(spark, lake)


def late_rows_missed_by_gold(spark: SparkSession, root: str,
                             cutoff: dt.datetime = DEFAULT_BATCH_CUTOFF) -> DataFrame:
    """Second-batch rows for days before the first batch's last day, per station and day."""
    silver1, silver2, _ = _silver_batches(spark, root, cutoff)
    mark = silver1.agg(F.max("observation_date")).first()[0]
    missed = silver2.where(F.col("observation_date") < F.lit(mark)) if mark else silver2.limit(0)
    return (missed.groupBy("station_id", "observation_date")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.sum(F.coalesce(F.col("precipitation_last_3h_mm"), F.lit(0.0))).alias("late_precip_mm"),
                 F.bool_or("is_raining").alias("rain_missed")))


def gold_drift_report(spark: SparkSession, root: str, lake_root: str | None = None,
                      cutoff: dt.datetime = DEFAULT_BATCH_CUTOFF) -> DataFrame:
    """Rows where the high-water station-day mart differs from a full rebuild."""
    inc = refresh_gold_incremental(spark, root, lake_root, cutoff).alias("i")
    full = marts.station_daily_rain(clean.silver_observations(tables.observations(spark, root))).alias("f")
    cond = ((F.col("i.station_id") == F.col("f.station_id"))
            & F.col("i.station_name").eqNullSafe(F.col("f.station_name"))
            & (F.col("i.observation_date") == F.col("f.observation_date")))
    joined = inc.join(full, cond, "full_outer")
    in_i, in_f = F.col("i.station_id").isNotNull(), F.col("f.station_id").isNotNull()
    ti, tf = F.col("i.total_precip_mm"), F.col("f.total_precip_mm")
    total_differs = (F.abs(ti - tf) > F.lit(1e-9) * F.greatest(F.abs(ti), F.abs(tf)))
    differs = (~F.col("i.was_raining").eqNullSafe(F.col("f.was_raining"))
               | ~F.col("i.first_observation").eqNullSafe(F.col("f.first_observation"))
               | ~F.col("i.last_observation").eqNullSafe(F.col("f.last_observation"))
               | F.coalesce(total_differs, ~ti.eqNullSafe(tf)))
    status = (F.when(~in_i, F.lit("missing")).when(~in_f, F.lit("extra"))
              .when(differs, F.lit("differs")))

    def side(c: str) -> Column:
        return F.when(in_i, F.col(f"i.{c}")).otherwise(F.col(f"f.{c}"))

    return (joined.select(side("station_id").alias("station_id"),
                          side("station_name").alias("station_name"),
                          side("observation_date").alias("observation_date"),
                          status.alias("status"),
                          ti.alias("incremental_total_mm"), tf.alias("full_total_mm"))
            .where(F.col("status").isNotNull()))


def landing_month() -> Column:
    """Partition value of a landing row: the month of its UTC observation day."""
    return month_start(utc_date("observation_time"))


def seed_landing(spark: SparkSession, obs: DataFrame, path: str) -> None:
    """Store landing rows at ``path`` partitioned by month of observation time."""
    writers.write_table(obs.select(*OBSERVATION_COLUMNS).withColumn(PARTITION_COL, landing_month()),
                        path, PARTITION_COL)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*OBSERVATION_COLUMNS)


def insert_if_absent(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Change-feed inserts added to the landing table only for keys it lacks, applied twice."""
    base = (lake_root or run_dir(spark, "insert-if-absent")).rstrip("/")
    landing = f"{base}/LANDING/observations"
    seed_landing(spark, tables.observations(spark, root), landing)
    inserts = (tables.obs_changes(spark, root).where(F.col("_op") == "I")
               .select(*OBSERVATION_COLUMNS, "_seq").withColumn(PARTITION_COL, landing_month()))
    for _ in range(2):
        writers.insert_if_absent(spark, landing, inserts, KEY, [F.col("_seq")], PARTITION_COL,
                                 columns=OBSERVATION_COLUMNS)
    return read_landing(spark, landing)


def restate_gold_from_feed(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Station days that change once landing takes over the values that later feed documents corrected."""
    lake = Lake(lake_root or run_dir(spark, "restate"))
    landing, obs = lake.path("landing", "observations"), tables.observations(spark, root)
    seed_landing(spark, obs, landing)
    days = marts.station_daily_rain(clean.silver_observations(obs))
    writers.write_table(layers.with_month_partition(days, "observation_date"), lake.station_day, PARTITION_COL)
    return restatement.restate_from_feed(spark, tables.feed_polls(spark, root), landing, lake)


# SQL stating the expected result, for DuckDB over `observations` and `obs_changes`.
INSERT_IF_ABSENT_SQL = f"""
SELECT {", ".join(OBSERVATION_COLUMNS)} FROM observations
UNION ALL
SELECT {", ".join(OBSERVATION_COLUMNS)} FROM (
  SELECT * FROM obs_changes c WHERE _op = 'I'
    AND NOT EXISTS (SELECT 1 FROM observations o
                    WHERE o.station_id = c.station_id AND o.observation_time = c.observation_time)
  QUALIFY row_number() OVER (PARTITION BY station_id, observation_time ORDER BY _seq) = 1)
"""

_CUT = "TIMESTAMPTZ '2024-07-15 12:00:00+00'"
_SILVER_FIRST = marts_sql.SILVER_SQL.replace(
    "WHERE observation_time IS NOT NULL",
    f"WHERE observation_time IS NOT NULL AND (ingested_at IS NULL OR ingested_at < {_CUT})")
_SILVER_SECOND = marts_sql.SILVER_SQL.replace(
    "WHERE observation_time IS NOT NULL",
    f"WHERE observation_time IS NOT NULL AND ingested_at >= {_CUT}")
_DAYS = """
SELECT station_id, station_name, observation_date, bool_or(is_raining) AS was_raining,
       sum(coalesce(precipitation_last_3h_mm, 0)) AS total_precip_mm,
       min(observation_time_utc) AS first_observation, max(observation_time_utc) AS last_observation
FROM ({silver}) s {where} GROUP BY 1, 2, 3
"""

REFRESH_GOLD_INCREMENTAL_SQL = f"""
WITH run1 AS ({_DAYS.format(silver=_SILVER_FIRST, where="")}),
     run2 AS ({_DAYS.format(silver=marts_sql.SILVER_SQL,
                            where="WHERE observation_date >= (SELECT max(observation_date) FROM run1)")})
SELECT * FROM run1 WHERE NOT EXISTS (SELECT 1 FROM run2 WHERE run2.station_id = run1.station_id
                                     AND run2.observation_date = run1.observation_date)
UNION ALL SELECT * FROM run2
"""

DELETE_INSERT_MERGE_SQL = f"""
WITH target AS ({_DAYS.format(silver=_SILVER_FIRST, where="")}),
     batch AS ({_DAYS.format(silver=_SILVER_SECOND, where="")})
SELECT * FROM target WHERE NOT EXISTS (SELECT 1 FROM batch WHERE batch.station_id = target.station_id
                                       AND batch.observation_date = target.observation_date)
UNION ALL SELECT * FROM batch
"""

LATE_ROWS_MISSED_SQL = f"""
SELECT station_id, observation_date, count(*) AS late_rows,
       sum(coalesce(precipitation_last_3h_mm, 0)) AS late_precip_mm, bool_or(is_raining) AS rain_missed
FROM ({_SILVER_SECOND}) s
WHERE observation_date < (SELECT max(observation_date) FROM ({_SILVER_FIRST}) f)
GROUP BY 1, 2
"""

_STATION_MONTHS = """
SELECT station_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
       sum(total_precip_mm) AS monthly_precip_mm, count(*) AS days_with_data,
       count_if(was_raining) AS rainy_days
FROM ({days}) d {where} GROUP BY 1, 2
"""
_REGION_MONTHS = """
SELECT CAST(date_trunc('month', observation_date) AS DATE) AS month,
       count_if(r) AS rainy_days_in_month, count(*) AS total_days_observed
FROM (SELECT observation_date, bool_or(was_raining) AS r FROM ({days}) d {where} GROUP BY 1) g
GROUP BY 1
"""
_RUN1_DAYS = _DAYS.format(silver=_SILVER_FIRST, where="")

STATION_MONTHLY_INCREMENTAL_SQL = f"""
WITH run1 AS ({_STATION_MONTHS.format(days=_RUN1_DAYS, where="")}),
     run2 AS ({_STATION_MONTHS.format(days=REFRESH_GOLD_INCREMENTAL_SQL,
                                      where="WHERE observation_date >= (SELECT max(month) FROM run1)")})
SELECT * FROM run1 WHERE NOT EXISTS (SELECT 1 FROM run2 WHERE run2.station_id = run1.station_id
                                     AND run2.month = run1.month)
UNION ALL SELECT * FROM run2
"""

REGION_MONTHLY_INCREMENTAL_SQL = f"""
WITH run1 AS ({_REGION_MONTHS.format(days=_RUN1_DAYS, where="")}),
     run2 AS ({_REGION_MONTHS.format(days=REFRESH_GOLD_INCREMENTAL_SQL,
                                     where="WHERE observation_date >= (SELECT max(month) FROM run1)")})
SELECT * FROM run1 WHERE month NOT IN (SELECT month FROM run2)
UNION ALL SELECT * FROM run2
ORDER BY month
"""
