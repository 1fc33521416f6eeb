"""Reading the stored tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Reads are
lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.time import timestamp_literal

# The load time that separates the two batches of the incremental jobs.
DEFAULT_BATCH_CUTOFF = dt.datetime(2024, 7, 15, 12, 0, tzinfo=dt.timezone.utc)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def obs_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "obs_changes")


def feed_polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_polls")


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


def replication_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "replication_specs")


def first_batch_condition(cutoff: dt.datetime = DEFAULT_BATCH_CUTOFF) -> Column:
    """Rows loaded before ``cutoff``, or without a load time, form the first batch."""
    return F.col("ingested_at").isNull() | (F.col("ingested_at") < timestamp_literal(cutoff))


def split_by_load_time(obs: DataFrame, cutoff: dt.datetime = DEFAULT_BATCH_CUTOFF
                       ) -> tuple[DataFrame, DataFrame]:
    """Split landing rows into the batch loaded before ``cutoff`` and the rest."""
    first = first_batch_condition(cutoff)
    return obs.where(first), obs.where(~first)
