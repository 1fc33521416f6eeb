"""Stream jobs backfilled from the stored tables.

Each job feeds its table through the stream in time order (see
``pluvio.streaming.backfill``) and returns the result table that the stream keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import layers, replication
from pluvio.plans.incremental import read_landing, seed_landing
from pluvio.schemas import CHANGE_COLUMNS, FEED_POLL_SCHEMA, OBSERVATION_COLUMNS
from pluvio.session import run_dir
from pluvio.sources import tables
from pluvio.streaming import jobs, rain_starts, sinks
from pluvio.streaming.backfill import replay


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return tables.feed_polls(spark, root).select(*FEED_POLL_SCHEMA.fieldNames())


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return tables.obs_changes(spark, root).select(*CHANGE_COLUMNS)


def _observations(spark: SparkSession, root: str) -> DataFrame:
    return tables.observations(spark, root).select(*OBSERVATION_COLUMNS)


def _seeded_replica(spark: SparkSession, root: str, path: str) -> str:
    """A replica of the landing table before any change."""
    replication.store_replica(spark, path, _changes(spark, root).limit(0), snapshot=tables.observations(spark, root))
    return path


def stream_ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """The landing table after streaming in all saved feed documents, first version kept."""
    base = run_dir(spark, "stream-ingest")
    landing = f"{base}/LANDING/observations"
    seed_landing(spark, tables.observations(spark, root), landing)
    replay(_polls(spark, root), "polled_at", f"{base}/source", lambda s: jobs.ingest_feed(
        spark, s, landing, f"{base}/LANDING/quarantine", f"{base}/checkpoint"))
    return read_landing(spark, landing)


def stream_replicate_changes(spark: SparkSession, root: str) -> DataFrame:
    """The bronze rows after streaming all changes into the replica."""
    base = run_dir(spark, "stream-replicate")
    replica = _seeded_replica(spark, root, f"{base}/BRONZE/observations_replica")
    replay(_changes(spark, root), "_commit_ts", f"{base}/source", lambda s: jobs.replicate_changes(
        spark, s, replica, f"{base}/BRONZE/observations_position", f"{base}/checkpoint"))
    return replication.bronze_view(spark, replica)


def stream_refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Check results of every micro-batch that carried changes through silver to the marts."""
    base = run_dir(spark, "stream-marts")
    lake = layers.Lake(base)
    replica = _seeded_replica(spark, root, lake.path("bronze", "observations_replica"))
    replay(_changes(spark, root), "_commit_ts", f"{base}/source", lambda s: jobs.refresh_marts(
        spark, s, lake, replica, f"{base}/checkpoint"))
    return spark.read.parquet(lake.reports)


def stream_station_hourly_rain(spark: SparkSession, root: str) -> DataFrame:
    """Observations, raining rows and peak amount per station and hour, late rows left out."""
    base = run_dir(spark, "stream-hourly")
    sink = f"{base}/GOLD/station_hourly_rain"
    loaded = _observations(spark, root).where(F.col("ingested_at").isNotNull())
    replay(loaded, "ingested_at", f"{base}/source",
           lambda s: jobs.hourly_rain(spark, s, sink, f"{base}/checkpoint"))
    return jobs.hourly_counts(spark, sink)


def stream_rain_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Rain episodes per station, re-formed as rows arrive."""
    base = run_dir(spark, "stream-episodes")
    rows, episodes = f"{base}/STATE/raining_rows", f"{base}/GOLD/rain_episodes"
    loaded = _observations(spark, root).where(F.col("ingested_at").isNotNull())
    replay(loaded, "ingested_at", f"{base}/source",
           lambda s: jobs.rain_episodes(spark, s, rows, episodes, f"{base}/checkpoint"))
    return sinks.read_table(spark, episodes, ["station_id", "episode_start", "episode_end",
                                              "raining_rows", "total_precip_mm"])


def stream_latest_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Each station's newest observation."""
    base = run_dir(spark, "stream-latest")
    sink = f"{base}/GOLD/latest_conditions"
    replay(_observations(spark, root), "ingested_at", f"{base}/source",
           lambda s: jobs.latest_conditions(spark, s, sink, f"{base}/checkpoint"))
    return jobs.current_conditions(spark, sink)


def stream_feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Documents, failures, features and rejects per station and poll day."""
    base = run_dir(spark, "stream-health")
    sink = f"{base}/GOLD/feed_health"
    replay(_polls(spark, root), "polled_at", f"{base}/source",
           lambda s: jobs.feed_health(spark, s, sink, f"{base}/checkpoint"))
    return sinks.read_table(spark, sink, ["station_id", "poll_date", "documents", "failed_documents",
                                          "features", "rejected_features"])


def stream_rain_start_alerts(spark: SparkSession, root: str) -> DataFrame:
    """When rain started at each station, and how soon a document told of it."""
    base = run_dir(spark, "stream-rain-starts")
    days = f"{base}/GOLD/rain_start_days"
    replay(_polls(spark, root), "polled_at", f"{base}/source", lambda s: rain_starts.follow_rain_starts(
        spark, s, f"{base}/STATE/observations", days, f"{base}/checkpoint"))
    return rain_starts.rain_start_alerts(spark, days)
