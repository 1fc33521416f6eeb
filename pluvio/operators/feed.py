"""Saved feed documents: flattening, validation, quarantine and first-version loading.

A document is one saved poll of a station's feed. Its features explode into
one row each (``posexplode``, a narrow step), are decoded with explicit JSON
schemas and checked against the landing rules. Valid features go to the
landing table; rejected ones and unusable documents go to a quarantine table
with the first reason they fail.

Overlapping polls repeat observations and later polls may carry corrected
values. Loading keeps the first version of each key, by poll time, then poll
id, then position in the document; a key already stored keeps its stored row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.feed import decode_features, features_of
from pluvio.functions.time import month_start, utc_date
from pluvio.operators import writers
from pluvio.schemas import KEY, OBSERVATION_COLUMNS

PARTITION_COL = "month_partition"
POLL_COLUMNS = ["poll_id", "poll_station_id", "polled_at", "status_code"]
FIRST_VERSION_ORDER = ["polled_at", "poll_id", "feature_index"]


def documents(polls: DataFrame) -> DataFrame:
    """Polls with their parsed ``features`` array (null when the body is null or lacks one)."""
    return polls.select(
        "poll_id", F.col("station_id").alias("poll_station_id"), "polled_at", "status_code",
        F.col("body").isNull().alias("no_body"),
        features_of("body").alias("features"))


def decoded_documents(polls: DataFrame) -> DataFrame:
    """Every feature decoded, with poll columns and its reject reason (null when valid).

    A document without features keeps one row without a ``feature_index``, rejected
    as ``no_body`` or ``no_features`` unless its features array is merely empty.
    """
    docs = documents(polls)
    fault = F.when(F.col("no_body"), F.lit("no_body")).when(F.col("features").isNull(), F.lit("no_features"))
    rows = docs.select(*POLL_COLUMNS, fault.alias("fault"),
                       F.posexplode_outer("features").alias("feature_index", "feature"))
    decoded = decode_features(rows, "feature", keep=[*POLL_COLUMNS, "fault", "feature_index"])
    reason = F.when(F.col("feature_index").isNull(), F.col("fault")).otherwise(F.col("reject_reason"))
    return decoded.withColumn("reject_reason", reason).drop("fault")


def decoded_features(polls: DataFrame) -> DataFrame:
    """The rows of ``decoded_documents`` that are features."""
    return decoded_documents(polls).where(F.col("feature_index").isNotNull())


def flatten_features(polls: DataFrame) -> DataFrame:
    """One typed row per feature; missing parts give nulls instead of failing."""
    decoded = decoded_features(polls)
    return decoded.select("poll_id", F.col("feature_index").cast("int").alias("feature_index"),
                          *[c for c in OBSERVATION_COLUMNS if c != "ingested_at"])


def rejects(decoded: DataFrame) -> DataFrame:
    """The rejected rows of ``decoded_documents`` with their first failing reason."""
    return (decoded.where(F.col("reject_reason").isNotNull())
            .select("poll_id", F.col("feature_index").cast("int").alias("feature_index"),
                    F.col("poll_station_id").alias("station_id"), F.col("reject_reason").alias("reason"),
                    month_start(utc_date("polled_at")).alias(PARTITION_COL)))


def quarantine(polls: DataFrame) -> DataFrame:
    """Every unusable document and every rejected feature with its first failing reason."""
    return rejects(decoded_documents(polls)).drop(PARTITION_COL)


def valid_features(decoded: DataFrame, strict: bool = False) -> DataFrame:
    """Features that pass the landing rules.

    In strict mode any rejected feature fails the job instead (lazily, inside
    the tasks that meet it).
    """
    if strict:
        failure = F.raise_error(F.concat(F.lit("rejected feed feature: "), F.col("reject_reason")))
        return decoded.where(F.when(F.col("reject_reason").isNull(), F.lit(True))
                             .otherwise(failure.cast("boolean")))
    return decoded.where(F.col("reject_reason").isNull())


def landing_rows(valid: DataFrame, load_time: Column) -> DataFrame:
    """Valid features as landing rows with the load time, poll order and partition."""
    return valid.select(*[c for c in OBSERVATION_COLUMNS if c != "ingested_at"],
                        load_time.alias("ingested_at"),
                        "polled_at", "poll_id", "feature_index", "poll_station_id",
                        month_start(utc_date("observation_time")).alias(PARTITION_COL))


@dataclass
class IngestResult:
    """Rows an ingest run added (with the poll they came from) and every decoded feature."""

    added: DataFrame
    decoded: DataFrame


def load_features(spark: SparkSession, polls: DataFrame, landing_path: str,
                  quarantine_path: str | None = None, load_time: Column | None = None,
                  strict: bool = False) -> IngestResult:
    """Add the first version of every new observation in ``polls`` to the landing table.

    Rejected features and unusable documents are added to ``quarantine_path`` with
    their reason, once per document and position. Replaying the same documents adds
    nothing to either table.
    """
    load_time = F.current_timestamp() if load_time is None else load_time
    everything = writers.cut_lineage(decoded_documents(polls))
    if quarantine_path:
        writers.insert_if_absent(spark, quarantine_path, rejects(everything), ["poll_id", "feature_index"],
                                 ["reason"], PARTITION_COL)
    decoded = everything.where(F.col("feature_index").isNotNull())
    rows = landing_rows(valid_features(decoded, strict), load_time)
    added = writers.insert_if_absent(
        spark, landing_path, rows, KEY, FIRST_VERSION_ORDER, PARTITION_COL,
        columns=OBSERVATION_COLUMNS, extra=["poll_id", "poll_station_id"]).drop(PARTITION_COL)
    return IngestResult(added, decoded)


def run_report(polls: DataFrame, decoded: DataFrame, added: DataFrame) -> DataFrame:
    """Per polled station: features read and rejected, rows added and bad documents."""
    docs = (documents(polls).groupBy(F.col("poll_station_id").alias("station_id"))
            .agg(F.sum(F.coalesce(F.size("features"), F.lit(0))).cast("bigint").alias("features_read"),
                 F.count_if(F.col("features").isNull()).alias("bad_documents")))
    rejected = (decoded.where(F.col("reject_reason").isNotNull())
                .groupBy(F.col("poll_station_id").alias("station_id"))
                .agg(F.count(F.lit(1)).alias("features_rejected")))
    new = (added.groupBy(F.col("poll_station_id").alias("station_id"))
           .agg(F.count(F.lit(1)).alias("rows_added")))
    return (docs.join(rejected, "station_id", "left").join(new, "station_id", "left")
            .select("station_id", "features_read",
                    F.coalesce("features_rejected", F.lit(0)).cast("bigint").alias("features_rejected"),
                    F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
                    "bad_documents"))


def latest_documents(stations: DataFrame, polls: DataFrame) -> DataFrame:
    """Per listed station, its latest successful document holding a features array.

    A partially aggregated ``max_by`` per station instead of a window, so a busy
    station's many documents are reduced before the shuffle.
    """
    usable = (documents(polls).where((F.col("status_code") == 200) & F.col("features").isNotNull())
              .select(F.col("poll_station_id").alias("station_id"), "poll_id", "polled_at",
                      F.size("features").cast("int").alias("feature_count")))
    latest = (usable.groupBy("station_id")
              .agg(F.max_by(F.struct("poll_id", "polled_at", "feature_count"),
                            F.struct("polled_at", "poll_id")).alias("d"))
              .select("station_id", "d.poll_id", "d.polled_at", "d.feature_count"))
    listed = stations.where(F.col("listed")).select("station_id")
    return latest.join(listed, "station_id", "left_semi")


def corrections(polls: DataFrame) -> DataFrame:
    """Observations whose temperature or precipitation changes between documents.

    Groups valid features by key; the first and last versions follow poll time,
    poll id and position. Two nulls count as equal values.
    """
    valid = valid_features(decoded_features(polls))
    order = F.struct("polled_at", "poll_id", "feature_index")
    pair = F.struct("temperature_c", "precipitation_last_3h_mm")
    return (valid.groupBy("station_id", "observation_time")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_distinct(pair).alias("versions"),
                 F.min_by(pair, order).alias("first"),
                 F.max_by(pair, order).alias("last"))
            .where(F.col("versions") > 1)
            .select("station_id", "observation_time", "documents", "versions",
                    F.col("first.temperature_c").alias("first_temperature_c"),
                    F.col("last.temperature_c").alias("last_temperature_c"),
                    F.col("first.precipitation_last_3h_mm").alias("first_precip_mm"),
                    F.col("last.precipitation_last_3h_mm").alias("last_precip_mm")))
