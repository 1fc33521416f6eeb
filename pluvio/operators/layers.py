"""Storing and checking the silver and gold layers.

A lake is a root folder with one sub-folder per layer, named by the layer in
upper case, and one Parquet table per model inside it. Silver and the
marts are partitioned by month, which derives from their key, so
incremental jobs rewrite only the months they touch.

The outcome of a layer's checks is stored with the lake, and a gold build reads it
first: silver that failed its checks blocks gold until it passes again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.time import month_start
from pluvio.operators import marts, quality, writers
from pluvio.schemas import (
    REGION_MONTH_COLUMNS,
    SILVER_COLUMNS,
    STATION_DAY_COLUMNS,
    STATION_MONTH_COLUMNS,
)

PARTITION_COL = "month_partition"


@dataclass(frozen=True)
class Lake:
    """Table locations of one pipeline under ``root``."""

    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer.upper()}/{name}"

    @property
    def silver(self) -> str:
        return self.path("silver", "observations")

    @property
    def station_day(self) -> str:
        return self.path("gold", "station_day")

    @property
    def station_month(self) -> str:
        return self.path("gold", "station_month")

    @property
    def region_month(self) -> str:
        return self.path("gold", "region_month")

    @property
    def reports(self) -> str:
        return self.path("audit", "check_report")

    @property
    def outcomes(self) -> str:
        return self.path("audit", "layer_outcomes")


def with_month_partition(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn(PARTITION_COL, month_start(date_col))


def read_layer(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A stored layer table with its own columns, in order, without the partition column."""
    return spark.read.parquet(path).select(*columns)


def _write_month_table(df: DataFrame, date_col: str, path: str, table: str, checks: list[quality.Check], seen: dict[quality.Check, int] | None) -> None:
    """Replace a table partitioned by month; ``seen``, where given, takes the violations counted on the way."""
    watch = None if seen is None else quality.WriteWatch(table, checks)
    writers.write_table(with_month_partition(df, date_col), path, PARTITION_COL, watch and watch.watched)
    if watch:
        seen.update(watch.counts())


def write_silver(spark: SparkSession, silver: DataFrame, lake: Lake, seen: dict[quality.Check, int] | None = None) -> DataFrame:
    """Replace silver whole, partitioned by month, and return the stored table.

    ``seen`` takes the violations of its checks, counted while it is written.
    """
    _write_month_table(silver, "observation_date", lake.silver, "silver", quality.SILVER_CHECKS, seen)
    return read_layer(spark, lake.silver, SILVER_COLUMNS)


def check_silver(silver: DataFrame, seen: dict[quality.Check, int] | None = None) -> list[tuple[str, str, int]]:
    """Violations of the silver checks; those in ``seen`` need no scan."""
    return quality.evaluate_checks({"silver": silver}, quality.SILVER_CHECKS, seen)


def write_gold_full(spark: SparkSession, silver: DataFrame, lake: Lake, seen: dict[quality.Check, int] | None = None) -> dict[str, DataFrame]:
    """Build the three marts in full, replacing each; the monthly marts read the stored days.

    ``seen`` takes the violations of their row-level checks. Raises ``QualityGateError``
    when the lake's silver failed its latest checks.
    """
    require_passed(spark, lake, "silver")
    _write_month_table(marts.station_daily_rain(silver), "observation_date", lake.station_day, "station_day", quality.GOLD_CHECKS, seen)
    stored_days = read_layer(spark, lake.station_day, STATION_DAY_COLUMNS)
    _write_month_table(marts.station_monthly_precip(stored_days), "month", lake.station_month, "station_month", quality.GOLD_CHECKS, seen)
    region_month = marts.region_monthly_rainy_days(marts.region_daily_rain(stored_days))
    _write_month_table(region_month, "month", lake.region_month, "region_month", quality.GOLD_CHECKS, seen)
    return stored_gold(spark, lake)


def stored_gold(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {
        "station_day": read_layer(spark, lake.station_day, STATION_DAY_COLUMNS),
        "station_month": read_layer(spark, lake.station_month, STATION_MONTH_COLUMNS),
        "region_month": read_layer(spark, lake.region_month, REGION_MONTH_COLUMNS),
    }


def check_gold(gold: dict[str, DataFrame], seen: dict[quality.Check, int] | None = None) -> list[tuple[str, str, int]]:
    """Violations of the gold checks; those in ``seen`` need no scan."""
    return quality.evaluate_checks(gold, quality.GOLD_CHECKS, seen)


def record_report(spark: SparkSession, lake: Lake, layer: str,
                  results: list[tuple[str, str, int]]) -> DataFrame:
    """Append check results of ``layer`` to the lake's audit table, store its outcome and return them."""
    rows = [(layer, t, n, v, v == 0) for t, n, v in results]
    df = spark.createDataFrame(
        rows, "layer string, table_name string, check_name string, violations bigint, passed boolean")
    df.coalesce(1).write.mode("append").parquet(lake.reports)
    record_outcome(spark, lake, layer, results)
    return df


def record_outcome(spark: SparkSession, lake: Lake, layer: str, results: list[tuple[str, str, int]]) -> None:
    """Store how many violations the checks of ``layer`` found in all; none means that it passed."""
    outcome = spark.createDataFrame([(layer, sum(v for _, _, v in results))], "layer string, violations bigint")
    (outcome.withColumn("checked_at", F.current_timestamp()).coalesce(1)
     .write.mode("append").parquet(lake.outcomes))


def require_passed(spark: SparkSession, lake: Lake, layer: str) -> None:
    """Raise ``QualityGateError`` when the latest stored outcome of ``layer`` is a failure."""
    if not writers.table_exists(spark, lake.outcomes):
        return
    latest = (spark.read.parquet(lake.outcomes).where(F.col("layer") == layer)
              .agg(F.max_by("violations", "checked_at")).first()[0])
    quality.gate([(layer, "violations", latest or 0)], layer)
