"""Feed jobs over the saved feed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import coverage, feed
from pluvio.plans.incremental import read_landing, seed_landing
from pluvio.session import run_dir
from pluvio.sources import tables


def flatten_features(spark: SparkSession, root: str) -> DataFrame:
    """One typed flat row per feature of every saved document."""
    return feed.flatten_features(tables.feed_polls(spark, root))


def quarantine_bad_features(spark: SparkSession, root: str) -> DataFrame:
    """Every unusable document and rejected feature with its first failing reason."""
    return feed.quarantine(tables.feed_polls(spark, root))


def _ingest(spark: SparkSession, root: str, base: str) -> tuple[str, feed.IngestResult]:
    landing = f"{base}/LANDING/observations"
    seed_landing(spark, tables.observations(spark, root), landing)
    result = feed.load_features(spark, tables.feed_polls(spark, root), landing,
                                quarantine_path=f"{base}/LANDING/quarantine")
    return landing, result


def ingest_feed_documents(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The landing table after loading the first version of every new feed observation."""
    base = (lake_root or run_dir(spark, "ingest")).rstrip("/")
    landing, _ = _ingest(spark, root, base)
    return read_landing(spark, landing)


def ingest_run_report(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Per polled station: features read, rejected and added by one ingest run."""
    base = (lake_root or run_dir(spark, "ingest-report")).rstrip("/")
    _, result = _ingest(spark, root, base)
    return feed.run_report(tables.feed_polls(spark, root), result.decoded, result.added)


def feed_latest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per listed station, its latest usable document and how many features it holds."""
    return feed.latest_documents(tables.stations(spark, root), tables.feed_polls(spark, root))


def feed_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Observations whose values change between saved documents."""
    return feed.corrections(tables.feed_polls(spark, root))


def feed_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of each station's feed that no saved document covers, and what landed from them anyway."""
    return coverage.coverage_gaps(tables.feed_polls(spark, root), tables.observations(spark, root))
