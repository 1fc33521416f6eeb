"""A data source that reads the live feeds of stations, one input partition each.

Each station is fetched by a task of its own, so a slow feed delays no other. A feed that answers with
an error, or says nothing for the time limit, fails its task and, after Spark's retries, the run.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from pluvio.functions.feed import decode_features, features_of
from pluvio.schemas import OBSERVATION_COLUMNS

SILENCE_LIMIT_SECONDS = 30


def fetch(url: str, silence_limit: float = SILENCE_LIMIT_SECONDS) -> str:
    """The document at ``url`` (http, https or file); the limit holds for connecting and for each pause."""
    with urllib.request.urlopen(url, timeout=silence_limit) as response:
        return response.read().decode("utf-8")


class StationPartition(InputPartition):
    def __init__(self, station_id: str, url: str):
        self.station_id, self.url = station_id, url


class StationFeedReader(DataSourceReader):
    def __init__(self, feeds: dict[str, str], silence_limit: float):
        self.feeds, self.silence_limit = feeds, silence_limit

    def partitions(self) -> list[StationPartition]:
        return [StationPartition(*feed) for feed in sorted(self.feeds.items())]

    def read(self, partition: StationPartition) -> Iterator[tuple[str, str]]:
        yield partition.station_id, fetch(partition.url, self.silence_limit)


class StationFeed(DataSource):
    """Format ``station_feed``. Option ``feeds`` is a JSON object of station ids and urls."""

    @classmethod
    def name(cls) -> str:
        return "station_feed"

    def schema(self) -> str:
        return "polled_station_id string, body string"

    def reader(self, schema: StructType) -> StationFeedReader:
        return StationFeedReader(json.loads(self.options["feeds"]), float(self.options.get("silenceLimit", SILENCE_LIMIT_SECONDS)))


def read_feeds(spark: SparkSession, feeds: dict[str, str], silence_limit: float = SILENCE_LIMIT_SECONDS) -> DataFrame:
    """The latest observations of every station in ``feeds`` (station id to url), ready for landing.

    One row per feature, by ``polled_station_id`` and its place ``feature_index``. Missing or unreadable
    parts are null. Each feed is fetched once per action on the result.
    """
    columns = [c for c in OBSERVATION_COLUMNS if c != "ingested_at"]
    if not feeds:
        return spark.createDataFrame([], "polled_station_id string, feature_index int, feature string").transform(_decoded, columns)
    spark.dataSource.register(StationFeed)
    documents = spark.read.format("station_feed").option("feeds", json.dumps(feeds)).option("silenceLimit", silence_limit).load()
    return (documents.select("polled_station_id", features_of("body").alias("features"))
            .select("polled_station_id", F.posexplode_outer("features").alias("feature_index", "feature"))
            .where(F.col("feature_index").isNotNull()).transform(_decoded, columns))


def _decoded(features: DataFrame, columns: list[str]) -> DataFrame:
    return decode_features(features, "feature", keep=["polled_station_id", "feature_index"]).select(
        "polled_station_id", "feature_index", *columns)
