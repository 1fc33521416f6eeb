"""Replication in runs that can be repeated or interrupted without harm.

A run stores the versions that it brings in a folder of its own and then adds one row to the run log,
which holds the log position and the run's counts. Only folders that the log knows are part of bronze, so
data and position become valid together. What an interrupted run left behind is replaced when it runs
again, and a run that the log already has does nothing.

Beside its versions, a run stores the older ones that they replace. What bronze held for these keys before
the run is then known without searching all versions again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.time import timestamp_literal, utc_date
from pluvio.operators import replication, writers
from pluvio.operators.key_marks import mark_keys
from pluvio.schemas import KEY, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

LOG_SCHEMA = ("run_date date, start_position bigint, end_position bigint, changes_read bigint, keys_added bigint, "
              "keys_removed bigint, bronze_rows bigint")


VERSION_SCHEMA = T.StructType([*OBSERVATION_SCHEMA, T.StructField("_seq", T.LongType()), T.StructField("_op", T.StringType()),
                               T.StructField("run", T.IntegerType())])

# What is kept of a replaced version: all that the marts are built from. ``run`` is the run that brought it.
REPLACED_COLUMNS = [*KEY, "station_name", "precipitation_last_3h_mm", "weather_description", "_seq", "_op", "run"]
REPLACED_SCHEMA = T.StructType([*[VERSION_SCHEMA[c] for c in REPLACED_COLUMNS], T.StructField("replaced_by", T.IntegerType())])


class ReplicationRuns:
    """Bronze versions and the run log under ``folder``.

    The snapshot is run 0; later runs are numbered by their date, such as 20241231.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.versions, self.log_path = spark, f"{folder}/versions", f"{folder}/run_log"
        self.replaced = f"{folder}/replaced"

    def log(self) -> DataFrame:
        """One row per finished run; the snapshot has no date."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def _last(self):
        return self.log().orderBy(F.desc_nulls_last("run_date")).first() if writers.table_exists(self.spark, self.log_path) else None

    def _finish(self, *row) -> None:
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def _store(self, versions: DataFrame, run: int) -> None:
        versions.write.mode("overwrite").parquet(f"{self.versions}/run={run}")

    def _versions(self) -> DataFrame:
        return self.spark.read.schema(VERSION_SCHEMA).parquet(self.versions)

    def finished_versions(self, run: int) -> DataFrame:
        """All versions stored by the runs up to ``run``."""
        return self._versions().where(F.col("run") <= run)

    def replaced_versions(self, after: int, run: int) -> DataFrame:
        """What bronze held after run ``after`` for the keys that the later runs up to ``run`` name, delete markers included."""
        stored = self.spark.read.schema(REPLACED_SCHEMA).parquet(self.replaced)
        since = F.col("replaced_by").between(after + 1, run) & (F.col("run") <= after)
        return replication.latest_versions(stored.where(since).drop("replaced_by"))

    def seed(self, snapshot: DataFrame) -> None:
        """Start bronze from ``snapshot``, unless that was done before."""
        if self._last() is None:
            # Files by time, so that readers of some months skip the others.
            self._store(replication.snapshot_versions(snapshot).repartitionByRange("observation_time"), 0)
            self._finish(None, 0, 0, 0, 0, 0, self.finished_versions(0).select(*KEY).distinct().count())

    def named_snapshot(self, changes: DataFrame) -> DataFrame:
        """The snapshot's versions whose key ``changes`` name, found in one pass for all runs that apply them."""
        snapshot = self.finished_versions(0).select(*REPLACED_COLUMNS)
        named = changes.select(*[F.col(k).alias(f"_{k}") for k in KEY])
        return writers.cut_lineage(snapshot.join(named, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY], "left_semi"))

    def run(self, changes: DataFrame, date: dt.date, snapshot: DataFrame | None = None) -> int:
        """Apply the changes committed on ``date`` (UTC), each once, from the stored position on; gives the run's number.

        ``snapshot`` is what ``named_snapshot`` found for these changes; without it, the whole snapshot is searched.
        """
        last = self._last()
        if last.run_date is not None and last.run_date >= date:
            return _number(date)
        start = timestamp_literal(date), timestamp_literal(date + dt.timedelta(days=1))
        todays = changes.where((F.col("_commit_ts") >= start[0]) & (F.col("_commit_ts") < start[1]))
        known, run = _number(last.run_date), _number(date)
        self._store(replication.latest_versions(replication.change_versions(todays)), run)
        times = F.col("observation_time")
        read, newest, *span = todays.agg(F.count_distinct("_seq"), F.max("_seq"), F.unix_micros(F.min(times)), F.unix_micros(F.max(times))).first()
        added, removed = self._replace(known, run, times.between(*[F.timestamp_micros(F.lit(t)) for t in span]), read, snapshot)
        position = max(last.end_position, newest or 0)
        self._finish(date, last.end_position, position, read, added, removed, last.bronze_rows + added - removed)
        return run

    def _replace(self, known: int, run: int, near: Column, count: int, snapshot: DataFrame | None) -> tuple[int, int]:
        """Store the older versions that the ``count`` versions of ``run``, all ``near``, replace.

        Gives how many keys the run adds to bronze and removes from it. Older versions are shuffled only where
        the run may name their key.
        """
        versions = self._versions().select(*REPLACED_COLUMNS).where(near)
        fresh = versions.where(F.col("run") == run)
        stored = versions.where(F.col("run") <= known)
        if snapshot is not None:
            stored = stored.where(F.col("run") > 0).unionByName(snapshot.where(near))
        both = mark_keys(fresh, KEY, count).matching(stored).unionByName(fresh)
        old, alive = F.col("run") <= known, F.coalesce(F.col("_op") != "D", F.lit(True))
        older = F.struct(*[c for c in REPLACED_COLUMNS if c not in KEY], alive.alias("alive"))
        keys = both.groupBy(*KEY).agg(
            F.bool_or(~old).alias("touched"),
            F.max_by(F.when(old, older), F.when(old, F.col("_seq"))).alias("older"),
            F.max_by(alive, "_seq").alias("after")).where("touched")
        before, net = F.coalesce("older.alive", F.lit(False)), Observation()
        (keys.observe(net, F.count_if(F.col("after") & ~before).alias("added"), F.count_if(before & ~F.col("after")).alias("removed"))
         .where("older is not null").select(*KEY, "older.*").drop("alive")
         .write.mode("overwrite").parquet(f"{self.replaced}/replaced_by={run}"))
        return net.get["added"], net.get["removed"]

    def bronze(self) -> DataFrame:
        """The newest live version of every key after the last finished run."""
        versions = self.finished_versions(_number(self._last().run_date))
        return replication.live(replication.latest_versions(versions)).select(*OBSERVATION_COLUMNS)


def _number(date: dt.date | None) -> int:
    return int(date.strftime("%Y%m%d")) if date else 0


def commit_dates(changes: DataFrame) -> list[dt.date]:
    """The UTC dates on which changes were committed, in order."""
    return sorted(r[0] for r in changes.select(utc_date("_commit_ts")).distinct().collect())
