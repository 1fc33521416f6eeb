"""Alerts for rain that starts at a station, from streamed feed documents.

Documents repeat observations, correct them and bring some late, so an alert may turn out wrong: an
earlier dry observation moves the one before, or a still earlier document reported something else. The
observations are stored by day as the stream's memory. A micro-batch merges its observations into their
days and forms the alerts of just these days anew, which withdraws those that no longer hold. Whether a
day's first observation starts rain depends on an earlier day, so that is decided on reading, from one
row per station and day. The result is the same however documents are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.rain import rain_flag
from pluvio.functions.time import utc_date
from pluvio.operators import feed, writers
from pluvio.streaming import sinks

DAY = "observation_date"
ALERT_SCHEMA = "station_id string, rain_start timestamp, previous_time timestamp, reported_at timestamp, delay_minutes double"

# Observations that rain and follow a dry one of the same day.
STARTS_OF_DAY = """
transform(filter(sequence(1, size(seen) - 1, 1), i -> seen[i].is_raining and not seen[i - 1].is_raining),
  i -> named_struct('rain_start', seen[i].at, 'previous_time', seen[i - 1].at, 'reported_at', seen[i].reported_at))
"""


def follow_rain_starts(spark: SparkSession, documents: DataFrame, observations_path: str, days_path: str, checkpoint: str) -> None:
    """Bring the stored observations and station days up to date with streamed documents.

    Of several versions of an observation the first counts, by poll time, poll and place in the document,
    even if a batch brings it last. A batch that is repeated after a failure changes nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        version = F.struct("polled_at", "poll_id", "feature_index").alias("version")
        new = writers.cut_lineage(feed.valid_features(feed.decoded_features(batch)).select(
            "station_id", "observation_time", rain_flag().alias("is_raining"), version, utc_date("observation_time").alias(DAY)))
        touched = [r[0] for r in new.select(DAY).distinct().collect()]
        if not touched:
            return
        if writers.table_exists(spark, observations_path):
            new = new.unionByName(writers.read_partitions(spark, observations_path, DAY, touched))
        merged = writers.cut_lineage(new.groupBy("station_id", "observation_time", DAY).agg(
            F.min_by("is_raining", "version").alias("is_raining"), F.min("version").alias("version")))
        writers.replace_partitions(merged, observations_path, DAY)
        writers.replace_partitions(station_days(merged), days_path, DAY)

    sinks.run_to_end(documents, handle, checkpoint)


def station_days(observations: DataFrame) -> DataFrame:
    """Per station and day: the first and last observation, and the rain that starts in between."""
    seen = F.struct(F.col("observation_time").alias("at"), "is_raining", F.col("version.polled_at").alias("reported_at"))
    days = observations.groupBy("station_id", DAY).agg(F.array_sort(F.collect_list(seen)).alias("seen"))
    starts = F.when(F.size("seen") > 1, F.expr(STARTS_OF_DAY))
    return days.select("station_id", DAY, F.get("seen", F.lit(0)).alias("first"), F.element_at("seen", -1).alias("last"), starts.alias("starts"))


def rain_start_alerts(spark: SparkSession, days_path: str) -> DataFrame:
    """Every start of rain: a raining observation right after a dry one of the same station.

    ``reported_at`` is when a document first told of it, ``delay_minutes`` how long after the start.
    """
    if not writers.table_exists(spark, days_path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    before = F.lag("last").over(Window.partitionBy("station_id").orderBy(DAY))
    days = spark.read.parquet(days_path).select("station_id", "first", "starts", before.alias("before"))
    at_first = F.when(F.col("first.is_raining") & ~F.col("before.is_raining"), F.array(F.struct(
        F.col("first.at").alias("rain_start"), F.col("before.at").alias("previous_time"), F.col("first.reported_at").alias("reported_at"))))
    none = F.array().cast("array<struct<rain_start: timestamp, previous_time: timestamp, reported_at: timestamp>>")
    starts = days.select("station_id", F.inline(F.concat(F.coalesce("starts", none), F.coalesce(at_first, none))))
    delay = (F.unix_micros("reported_at") - F.unix_micros("rain_start")) / F.lit(60_000_000)
    return starts.select("*", delay.alias("delay_minutes"))
