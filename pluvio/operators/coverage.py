"""What the saved feed documents cover, and what may have been lost between them.

A document holds only a station's latest observations. It covers the time from its oldest to its
newest one; polling too rarely leaves gaps between documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.feed import parse_timestamp
from pluvio.functions.time import utc_date
from pluvio.operators.feed import documents
from pluvio.operators.sequences import with_running_max_before


def covered_spans(polls: DataFrame) -> DataFrame:
    """Per station and start: the longest time that a document from there on covers.

    Features without a readable timestamp are ignored; other faults don't matter.
    """
    def observed(feature):
        return parse_timestamp(F.from_json(feature, "properties struct<timestamp: string>")["properties"]["timestamp"])

    times = documents(polls).select(F.col("poll_station_id").alias("station_id"), F.transform("features", observed).alias("times"))
    return (times.select("station_id", F.array_min("times").alias("span_start"), F.array_max("times").alias("span_end"))
            .where(F.col("span_start").isNotNull())
            .groupBy("station_id", "span_start").agg(F.max("span_end").alias("span_end")))


def coverage_gaps(polls: DataFrame, obs: DataFrame) -> DataFrame:
    """The stretches of each station's feed that no document covers, with the rows landed from them anyway.

    A gap opens where a span starts after all earlier ones have ended, so neither the order of
    documents nor repeated ones matter. Gaps of a station don't overlap: cut into days, they are no
    more than its days and gaps together, and a busy station's rows meet them day by day.
    """
    spans = with_running_max_before(covered_spans(polls), "station_id", "span_start", F.col("span_end"), "covered_until")
    gaps = spans.where(F.col("span_start") > F.col("covered_until")).select(
        "station_id", F.col("covered_until").alias("gap_start"), F.col("span_start").alias("gap_end"))
    days = gaps.select("*", F.explode(F.sequence(utc_date("gap_start"), utc_date("gap_end"))).alias("day"))
    landed = obs.select(F.col("station_id").alias("landed_id"), "observation_time", utc_date("observation_time").alias("landed_day"))
    within = ((F.col("landed_id") == F.col("station_id")) & (F.col("landed_day") == F.col("day"))
              & (F.col("observation_time") > F.col("gap_start")) & (F.col("observation_time") < F.col("gap_end")))
    return (days.join(landed, within, "left").groupBy("station_id", "gap_start", "gap_end")
            .agg(F.count("observation_time").alias("landed_rows")))


# The same gaps for DuckDB.
FEED_COVERAGE_GAPS_SQL = """
WITH times AS (
  SELECT poll_id, station_id, TRY_CAST(f ->> '$.properties.timestamp' AS TIMESTAMPTZ) AS t
  FROM (SELECT poll_id, station_id, unnest(CAST(TRY_CAST(body AS JSON) -> '$.features' AS JSON[])) AS f FROM feed_polls)),
spans AS (SELECT station_id, min(t) AS lo, max(t) AS hi FROM times WHERE t IS NOT NULL GROUP BY poll_id, station_id),
ordered AS (
  SELECT station_id, lo, max(hi) OVER (PARTITION BY station_id ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
  FROM spans)
SELECT g.station_id, g.until AS gap_start, g.lo AS gap_end, count(o.station_id) AS landed_rows
FROM ordered g LEFT JOIN observations o
  ON o.station_id = g.station_id AND o.observation_time > g.until AND o.observation_time < g.lo
WHERE g.lo > g.until GROUP BY ALL
"""
