"""Streaming jobs over feed documents, the change feed and observations.

Each job takes a streaming DataFrame (any source: files landing in a folder,
a message bus) and keeps stored tables current through ``foreachBatch``:

- feed ingest: each micro-batch loads the first version of new observations,
  with the landing table itself as the de-duplication state, so a row is stored
  however late it arrives;
- replication: each micro-batch is applied newest-wins to the stored replica;
- mart refresh: replication, then silver for the touched months, the silver
  checks, and the gold marts rebuilt for the touched days from stored silver;
- hourly rain, current conditions and feed health: Spark's stateful
  aggregation in update mode, upserted by key into a table;
- rain episodes: the stored raining rows are the state; each micro-batch
  re-forms only the episodes its rows can touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.time import MICROS_PER_HOUR, hour_start, month_start, utc_date
from pluvio.operators import clean, feed, incremental, layers, quality, replication, writers
from pluvio.operators.layers import PARTITION_COL
from pluvio.operators.sequences import with_neighbour, with_running_max_before
from pluvio.schemas import SILVER_COLUMNS
from pluvio.streaming import sinks


def ingest_feed(spark: SparkSession, documents: DataFrame, landing_path: str, quarantine_path: str,
                checkpoint: str) -> None:
    """Load streamed feed documents into the landing table, first version kept, until caught up."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        feed.load_features(spark, batch, landing_path, quarantine_path)

    sinks.run_to_end(documents, handle, checkpoint)


def replicate_changes(spark: SparkSession, changes: DataFrame, replica_path: str, position_path: str,
                      checkpoint: str) -> None:
    """Apply streamed changes to the stored replica (seeded beforehand) until caught up."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = writers.cut_lineage(batch)
        replication.store_replica(spark, replica_path, stored)
        replication.record_position(spark, position_path, stored)

    sinks.run_to_end(changes, handle, checkpoint)


def refresh_marts(spark: SparkSession, changes: DataFrame, lake: layers.Lake, replica_path: str,
                  checkpoint: str) -> None:
    """Carry streamed changes through bronze and silver into the marts.

    The first micro-batch builds silver from all of bronze; later ones rewrite the
    months that their changes touch. Silver is then checked. Gold is built in full
    the first time that the checks pass; afterwards the station days touched since
    gold was last refreshed are rebuilt with their months. Touched days are stored per
    micro-batch, so changes that arrive while the checks fail reach gold later.
    Every check result is appended to the lake's report with the batch id.
    """
    touched_path = lake.path("silver", "touched_days")
    refreshed_path = lake.path("gold", "refreshed_batches")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = writers.cut_lineage(batch)
        replication.store_replica(spark, replica_path, stored)
        touched = (clean.drop_untimed(stored)
                   .select("station_id", utc_date("observation_time").alias("observation_date")).distinct())
        writers.replace_partitions(touched.withColumn("batch_id", F.lit(batch_id)), touched_path, "batch_id")
        _refresh_silver(spark, lake, replica_path, touched)

        silver = layers.read_layer(spark, lake.silver, SILVER_COLUMNS)
        results = layers.check_silver(silver)
        _record(spark, lake, batch_id, "silver", results)
        if any(v for _, _, v in results):
            return
        refreshed = (spark.read.parquet(refreshed_path).agg(F.max("batch_id")).first()[0]
                     if writers.table_exists(spark, refreshed_path) else None)
        if refreshed is None:
            layers.write_gold_full(spark, silver, lake)
        else:
            # A replayed micro-batch is rebuilt again.
            pending = spark.read.parquet(touched_path).where(
                F.col("batch_id") > F.lit(min(refreshed, batch_id - 1)))
            incremental.recompute_touched(spark, silver, pending, lake)
        (spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1)
         .write.mode("append").parquet(refreshed_path))
        _record(spark, lake, batch_id, "gold",
                quality.evaluate_checks(incremental.stored_marts(spark, lake), quality.GOLD_CHECKS))

    sinks.run_to_end(changes, handle, checkpoint)


def _refresh_silver(spark: SparkSession, lake: layers.Lake, replica_path: str, touched: DataFrame) -> None:
    """Build silver from the replica, or only the months of the ``touched`` days where it exists.

    The replica's files hold a month each, so silver is written without a shuffle.
    """
    months = []
    if writers.table_exists(spark, lake.silver):
        months = [r[0] for r in touched.select(month_start("observation_date")).distinct().collect()]
        if not months:
            return
        versions = writers.read_partitions(spark, replica_path, replication.PARTITION_COL, months)
    else:
        versions = spark.read.parquet(replica_path)
    silver = clean.silver_observations(replication.live(versions))
    writers.replace_partitions(layers.with_month_partition(silver, "observation_date"), lake.silver, layers.PARTITION_COL,
                               months, gathered=True)


def _record(spark: SparkSession, lake: layers.Lake, batch_id: int, layer: str, results) -> None:
    rows = [(batch_id, layer, t, n, v, v == 0) for t, n, v in results]
    (spark.createDataFrame(rows, "batch_id bigint, layer string, table_name string, check_name string, "
                                 "violations bigint, passed boolean")
     .coalesce(1).write.mode("append").parquet(lake.reports))
    layers.record_outcome(spark, lake, layer, results)


def hourly_rain(spark: SparkSession, observations: DataFrame, sink_path: str, checkpoint: str,
                lateness_hours: int = 6) -> None:
    """Per station and UTC hour: observations, raining rows and peak amount, late rows left out.

    A row is too late when it was loaded more than ``lateness_hours`` after its
    hour ended. Rows arrive in load order. The watermark follows the earlier of a
    row's two times, so a row dated in the future does not move it, and is wider than
    the lateness rule, so it never drops a row that the rule keeps; it only lets
    Spark forget finished hours. Rows dated ahead count apart, by the hour in which
    they were loaded; ``hourly_counts`` adds them up.
    """
    silver = clean.silver_observations(observations.where(F.col("ingested_at").isNotNull()))
    limit = F.expr(f"INTERVAL {lateness_hours} HOURS")
    kept = (silver.withColumn("known_at", F.least("observation_time_utc", "ingested_at"))
            .withWatermark("known_at", f"{lateness_hours + 2} hours")
            .withColumn("window_start", hour_start("observation_time_utc"))
            .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
            .where(F.col("ingested_at") <= F.col("window_end") + limit))
    counts = (kept.groupBy("station_id", "window_start", "window_end", F.window("known_at", "1 hour").alias("known"))
              .agg(F.count(F.lit(1)).alias("observations"),
                   F.count_if("is_raining").alias("raining_rows"),
                   F.max("precipitation_last_3h_mm").alias("max_precip_mm"))
              .withColumn("known_from", F.col("known.start")).drop("known"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(spark, sink_path, batch, ["station_id", "window_start", "known_from"], "window_start")

    sinks.run_to_end(counts, handle, checkpoint, output_mode="update")


def hourly_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """One row per station and hour from the table that ``hourly_rain`` keeps."""
    return (spark.read.parquet(sink_path).groupBy("station_id", "window_start", "window_end")
            .agg(F.sum("observations").alias("observations"), F.sum("raining_rows").alias("raining_rows"),
                 F.max("max_precip_mm").alias("max_precip_mm")))


LATEST_COLUMNS = ["observation_time", "temperature_c", "relative_humidity", "precipitation_last_3h_mm",
                  "weather_description", "is_raining"]


# The current conditions lie in so many slots, which micro-batches fill in turn.
SLOTS = 16


def latest_conditions(spark: SparkSession, observations: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Keep each station's newest observation; a late row never replaces a newer one.

    The state holds one row per station, so it stays small however long the stream
    runs, and so does the table at ``sink_path``: a micro-batch merges the stations that it
    changed into one slot, which never holds a station twice. ``current_conditions``
    reads the newest of all slots.
    """
    silver = clean.silver_observations(observations).withColumnRenamed(
        "observation_time_utc", "observation_time")
    latest = (silver.groupBy("station_id")
              .agg(F.max_by(F.struct(*LATEST_COLUMNS), F.col("observation_time")).alias("r"))
              .select("station_id", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        slot, changed = batch_id % SLOTS, batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if writers.table_exists(spark, sink_path):
            changed = changed.unionByName(writers.read_partitions(spark, sink_path, "slot", [slot]).drop("slot"))
        writers.replace_partitions(writers.cut_lineage(_newest(changed)).withColumn("slot", F.lit(slot)), sink_path, "slot")

    sinks.run_to_end(latest, handle, checkpoint, output_mode="update")


def _newest(rows: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct(*LATEST_COLUMNS, "batch_id"), F.struct("observation_time", "batch_id")).alias("r")
    return rows.groupBy("station_id").agg(newest).select("station_id", "r.*")


def current_conditions(spark: SparkSession, sink_path: str) -> DataFrame:
    """Each station's newest observation in the table that ``latest_conditions`` keeps."""
    return _newest(spark.read.parquet(sink_path)).drop("batch_id")


def feed_health(spark: SparkSession, documents: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Per station and UTC poll day: documents, failed documents, features and rejected features."""
    docs = feed.documents(documents)
    rows = docs.select(
        "poll_id", "poll_station_id", "polled_at", "status_code",
        ((F.col("status_code") != 200) | F.col("status_code").isNull() | F.col("features").isNull())
        .alias("failed"),
        F.posexplode_outer("features").alias("feature_index", "feature"))
    decoded = feed.decode_features(rows, "feature",
                                   keep=["poll_station_id", "polled_at", "failed", "feature_index"])
    first_row = F.col("feature_index").isNull() | (F.col("feature_index") == 0)
    health = (decoded.groupBy(F.col("poll_station_id").alias("station_id"),
                              utc_date("polled_at").alias("poll_date"))
              .agg(F.count_if(first_row).alias("documents"),
                   F.count_if(first_row & F.col("failed")).alias("failed_documents"),
                   F.count("feature_index").alias("features"),
                   F.count_if(F.col("feature_index").isNotNull() & F.col("reject_reason").isNotNull())
                   .alias("rejected_features")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(spark, sink_path, batch, ["station_id", "poll_date"], "poll_date", is_date=True)

    sinks.run_to_end(health, handle, checkpoint, output_mode="update")


def _sessions(rows: DataFrame, gap_micros: int) -> DataFrame:
    """Episodes of time-ordered rows per station: a gap over ``gap_micros`` starts a new one."""
    seq = with_neighbour(rows, "station_id", "observation_time", [])
    starts = (F.col("prev").isNull()
              | (F.unix_micros("observation_time") - F.unix_micros("prev.observation_time") > gap_micros))
    seq = seq.withColumn("_start", F.when(starts, F.unix_micros("observation_time")))
    seq = with_running_max_before(seq, "station_id", "observation_time", F.col("_start"), "_before")
    seq = seq.withColumn("_episode", F.coalesce(F.col("_start"), F.col("_before")))
    return (seq.groupBy("station_id", "_episode")
            .agg(F.min("observation_time").alias("episode_start"),
                 F.max("observation_time").alias("episode_end"),
                 F.count(F.lit(1)).alias("raining_rows"),
                 F.sum(F.coalesce(F.col("precipitation_last_3h_mm"), F.lit(0.0))).alias("total_precip_mm"))
            .drop("_episode"))


def rain_episodes(spark: SparkSession, observations: DataFrame, rows_path: str, episodes_path: str,
                  checkpoint: str, max_delay_hours: int = 48, gap_hours: int = 3) -> None:
    """Episodes of raining rows separated by gaps over ``gap_hours``, from a stream.

    Rows without a load time or loaded more than ``max_delay_hours`` after they
    were observed are left out. New raining rows are stored once; then, per
    station, the time range they span is widened to every stored episode within
    the gap of it, and only that range is re-formed from the stored rows. Both
    tables are partitioned by month, so a micro-batch reads and rewrites only the
    months near its rows.
    """
    gap = gap_hours * MICROS_PER_HOUR
    kept = (clean.silver_observations(observations)
            .where(F.col("ingested_at").isNotNull()
                   & (F.unix_micros("ingested_at") - F.unix_micros("observation_time_utc")
                      <= F.lit(max_delay_hours * MICROS_PER_HOUR))
                   & F.col("is_raining"))
            .select("station_id", F.col("observation_time_utc").alias("observation_time"),
                    "precipitation_last_3h_mm"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = writers.cut_lineage(batch)
        rows = batch.withColumn(PARTITION_COL, month_start(utc_date("observation_time")))
        writers.insert_if_absent(spark, rows_path, rows, ["station_id", "observation_time"],
                                 ["observation_time"], PARTITION_COL)
        span = (batch.groupBy("station_id")
                .agg(F.min("observation_time").alias("lo"), F.max("observation_time").alias("hi")))
        formed = ["station_id", "episode_start", PARTITION_COL]
        replaced = None
        if writers.table_exists(spark, episodes_path):
            near = F.expr(f"INTERVAL {gap_hours} HOURS")
            hit = (_within(spark.read.parquet(episodes_path), span, "episode_start", "episode_end", gap)
                   .join(span, "station_id")
                   .where((F.col("episode_end") >= F.col("lo") - near)
                          & (F.col("episode_start") <= F.col("hi") + near)))
            hit = writers.cut_lineage(hit.select(*formed, "episode_end"))
            span = (span.unionByName(hit.select("station_id", F.col("episode_start").alias("lo"),
                                                F.col("episode_end").alias("hi")))
                    .groupBy("station_id").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
            replaced = hit.select(*formed)
        span = writers.cut_lineage(span)
        in_range = (_within(spark.read.parquet(rows_path), span, "observation_time", "observation_time", 0)
                    .join(span, "station_id")
                    .where(F.col("observation_time").between(F.col("lo"), F.col("hi")))
                    .select("station_id", "observation_time", "precipitation_last_3h_mm"))
        fresh = writers.cut_lineage(_sessions(in_range, gap).withColumn(
            PARTITION_COL, month_start(utc_date("episode_start"))))
        if replaced is not None:
            replaced = replaced.unionByName(fresh.select(*formed))
        writers.delete_insert(spark, episodes_path, fresh, ["station_id", "episode_start"], PARTITION_COL,
                              replaced=replaced)

    sinks.run_to_end(kept, handle, checkpoint)


def _within(rows: DataFrame, span: DataFrame, start: str, end: str, gap_micros: int) -> DataFrame:
    """``rows`` that may touch any station's ``span``: bounds that prune months and Parquet row groups."""
    lo, hi = span.agg(F.unix_micros(F.min("lo")), F.unix_micros(F.max("hi"))).first()
    if lo is None:
        return rows.limit(0)
    last = F.timestamp_micros(F.lit(hi + gap_micros))
    first = F.timestamp_micros(F.lit(lo - gap_micros))
    found = rows.where((F.col(end) >= first) & (F.col(start) <= last)
                       & (F.col(PARTITION_COL) <= month_start(utc_date(last))))
    return found.where(F.col(PARTITION_COL) >= month_start(utc_date(first))) if start == end else found
