"""Carrying corrected feed values into the landing table and the station days built on it.

First-version loading ignores what later documents correct. Here the last version of each observation
counts instead: it replaces a stored row that was loaded before the document was polled, and the
document's poll time becomes the row's load time, so that the same documents change nothing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.rain import rain_flag
from pluvio.functions.time import month_start, utc_date
from pluvio.operators import clean, feed, marts, writers
from pluvio.operators.layers import PARTITION_COL, Lake, with_month_partition
from pluvio.schemas import KEY, OBSERVATION_COLUMNS

STATION_DAY = ["station_id", "observation_date"]


def last_versions(polls: DataFrame) -> DataFrame:
    """The last valid version of every observation, as a landing row loaded when it was polled."""
    rows = feed.landing_rows(feed.valid_features(feed.decoded_features(polls)), F.col("polled_at"))
    latest = writers.first_per_key(rows, KEY, [F.desc(c) for c in feed.FIRST_VERSION_ORDER])
    return latest.select(*OBSERVATION_COLUMNS, PARTITION_COL)


def corrected_rows(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """The versions that are newer than their stored row, or have none."""
    current = stored.select(*KEY, F.col("ingested_at").alias("_loaded")).withColumn("_stored", F.lit(True))
    return (versions.join(current, KEY, "left")
            .where(F.col("_stored").isNull() | F.col("_loaded").isNull() | (F.col("ingested_at") > F.col("_loaded")))
            .select(*versions.columns).dropDuplicates(KEY))


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Station days whose total or rain flag differs between two sets of landing rows, or that are new."""
    sides = []
    for side, rows in (("old", before), ("new", after)):
        sides.append(rows.groupBy("station_id", utc_date("observation_time").alias("observation_date"))
                     .agg(F.sum(F.coalesce("precipitation_last_3h_mm", F.lit(0.0))).alias(f"{side}_total_mm"),
                          F.bool_or(rain_flag()).alias(f"{side}_raining")))
    old, new = F.col("old_total_mm"), F.col("new_total_mm")
    return (sides[1].join(sides[0], STATION_DAY, "left")
            .where(F.col("old_raining").isNull() | (F.col("old_raining") != F.col("new_raining"))
                   | (F.abs(new - old) > 1e-9 * F.greatest(F.abs(new), F.abs(old))))
            .select(*STATION_DAY, "old_total_mm", "new_total_mm", "old_raining", "new_raining"))


def restate_from_feed(spark: SparkSession, polls: DataFrame, landing_path: str, lake: Lake) -> DataFrame:
    """Correct the landing table and the lake's station days from ``polls``; return the days that changed.

    Only months that hold corrected rows are read and rewritten. The landing table is written last: after
    an interruption it still shows what is to be done, and doing it again gives the same station days.
    """
    versions = writers.cut_lineage(last_versions(polls))
    months = [r[0] for r in versions.select(PARTITION_COL).distinct().collect()]
    stored = writers.read_partitions(spark, landing_path, PARTITION_COL, months)
    corrected = writers.cut_lineage(corrected_rows(versions, stored))

    days = corrected.select("station_id", utc_date("observation_time").alias("observation_date")).distinct()
    before = (stored.withColumn("observation_date", utc_date("observation_time"))
              .join(days, STATION_DAY, "left_semi").select(*OBSERVATION_COLUMNS))
    after = before.join(corrected, KEY, "left_anti").unionByName(corrected.select(*OBSERVATION_COLUMNS))
    restated = writers.cut_lineage(restated_days(before, after))

    marts_after = with_month_partition(marts.station_daily_rain(clean.silver_observations(after)), "observation_date")
    writers.delete_insert(spark, lake.station_day, marts_after, STATION_DAY, PARTITION_COL,
                          replaced=days.withColumn(PARTITION_COL, month_start("observation_date")))
    writers.delete_insert(spark, landing_path, corrected, KEY, PARTITION_COL)
    return restated


# The same rule for DuckDB over `observations` and `feed_polls`.
RESTATED_DAYS_SQL = r"""
WITH features AS (
  SELECT polled_at, poll_id, unnest(range(CAST(json_array_length(body, '$.features') AS BIGINT))) AS i, body
  FROM feed_polls WHERE json_valid(body) AND json_type(body, '$.features') = 'ARRAY'),
parts AS (
  SELECT polled_at, poll_id, i, json_extract(body, '$.features[' || i || ']') AS f FROM features),
typed AS (
  SELECT polled_at, poll_id, i, f->>'$.properties.stationId' AS station_id,
         try_cast(f->>'$.properties.timestamp' AS TIMESTAMPTZ) AS observation_time,
         try_cast(f->>'$.properties.precipitationLast3Hours.value' AS DOUBLE) AS mm,
         f->>'$.properties.textDescription' AS description
  FROM parts
  WHERE json_type(f, '$.properties') = 'OBJECT' AND json_type(f, '$.geometry') = 'OBJECT'
    AND json_array_length(f, '$.geometry.coordinates') >= 2
    AND len(list_filter(['temperature', 'dewpoint', 'relativeHumidity', 'windDirection', 'windSpeed', 'windGust',
                         'barometricPressure', 'visibility', 'precipitationLast3Hours', 'elevation'],
          lambda m: coalesce(len(json_keys(f, '$.properties.' || m)) > 0
                        AND NOT list_contains(json_keys(f, '$.properties.' || m), 'value'), false))) = 0),
versions AS (
  SELECT * FROM typed WHERE station_id IS NOT NULL AND observation_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, observation_time ORDER BY polled_at DESC, poll_id DESC, i DESC) = 1),
before AS (
  SELECT station_id, observation_time, ingested_at, precipitation_last_3h_mm AS mm, weather_description AS description
  FROM observations),
after AS (
  SELECT coalesce(b.station_id, v.station_id) AS station_id, coalesce(b.observation_time, v.observation_time) AS observation_time,
         CASE WHEN kept THEN b.mm ELSE v.mm END AS mm, CASE WHEN kept THEN b.description ELSE v.description END AS description
  FROM (SELECT *, true AS stored FROM before) b
  FULL JOIN versions v ON v.station_id = b.station_id AND v.observation_time = b.observation_time,
  LATERAL (SELECT coalesce(b.stored AND (v.station_id IS NULL OR v.polled_at <= b.ingested_at), false) AS kept) k),
old_days AS (
  SELECT station_id, CAST(timezone('UTC', observation_time) AS DATE) AS d, sum(coalesce(mm, 0)) AS mm,
         bool_or(coalesce(mm, 0) > 0 OR coalesce(regexp_matches(description, '[Rr][Aa][Ii][Nn]'), false)) AS raining
  FROM before GROUP BY 1, 2),
new_days AS (
  SELECT station_id, CAST(timezone('UTC', observation_time) AS DATE) AS d, sum(coalesce(mm, 0)) AS mm,
         bool_or(coalesce(mm, 0) > 0 OR coalesce(regexp_matches(description, '[Rr][Aa][Ii][Nn]'), false)) AS raining
  FROM after GROUP BY 1, 2)
SELECT n.station_id, n.d AS observation_date, o.mm AS old_total_mm, n.mm AS new_total_mm,
       o.raining AS old_raining, n.raining AS new_raining
FROM new_days n LEFT JOIN old_days o ON o.station_id = n.station_id AND o.d = n.d
WHERE o.d IS NULL OR o.raining <> n.raining OR abs(n.mm - o.mm) > 1e-9 * greatest(abs(n.mm), abs(o.mm))
"""
