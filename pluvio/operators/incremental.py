"""Incremental maintenance of the stored marts.

Two refresh modes:

``late="drop"`` (high-water): a mart's mark is the greatest stored value of its
date column. Only source rows at or after the mark are recomputed, and stored
rows whose key occurs in the result are replaced. The mark is global across
stations and inclusive, so the boundary day is rebuilt, but a row that arrives
late for a day before the mark never reaches the mart.

``late="recompute"``: every station day a new batch touches is rebuilt from all
silver rows, and the station months and region months containing those days
are rebuilt from the stored station days. Nothing is lost, and a group whose
rows were all deleted disappears.

An empty existing mart has no mark and is treated as a first run. Only the mark
and the short list of touched months reach the driver; source reads carry a
time predicate that Parquet can use, beside the date predicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.time import timestamp_literal
from pluvio.operators import layers, marts, writers
from pluvio.operators.layers import PARTITION_COL, Lake
from pluvio.schemas import REGION_MONTH_COLUMNS, STATION_DAY_COLUMNS, STATION_MONTH_COLUMNS


def high_water_mark(spark: SparkSession, path: str, column: str) -> dt.date | None:
    """Greatest stored value of ``column``, or None when the table is absent or empty."""
    if not writers.table_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max(column)).first()[0]


def silver_from(silver: DataFrame, mark: dt.date) -> DataFrame:
    """Silver rows on or after day ``mark``; the time predicate reaches the Parquet scan."""
    return silver.where((F.col("observation_time_utc") >= timestamp_literal(mark))
                        & (F.col("observation_date") >= F.lit(mark)))


def _station_month_rows(station_day: DataFrame) -> DataFrame:
    return layers.with_month_partition(marts.station_monthly_precip(station_day), "month")


def _region_month_rows(station_day: DataFrame) -> DataFrame:
    region = marts.region_monthly_rainy_days(marts.region_daily_rain(station_day))
    return layers.with_month_partition(region, "month")


def refresh_station_days(spark: SparkSession, silver: DataFrame, lake: Lake) -> None:
    """High-water refresh of the station-day mart, replacing by (station_id, observation_date)."""
    mark = high_water_mark(spark, lake.station_day, "observation_date")
    source = silver if mark is None else silver_from(silver, mark)
    batch = layers.with_month_partition(marts.station_daily_rain(source), "observation_date")
    if mark is None:
        writers.write_table(batch, lake.station_day, PARTITION_COL)
    else:
        writers.delete_insert(spark, lake.station_day, batch, ["station_id", "observation_date"],
                              PARTITION_COL)


def stored_station_days(spark: SparkSession, lake: Lake) -> DataFrame:
    return layers.read_layer(spark, lake.station_day, STATION_DAY_COLUMNS)


def refresh_station_months(spark: SparkSession, lake: Lake) -> None:
    """High-water refresh of the station-month mart from the stored station days."""
    mark = high_water_mark(spark, lake.station_month, "month")
    days = stored_station_days(spark, lake)
    if mark is not None:
        days = days.where(F.col("observation_date") >= F.lit(mark))
    batch = _station_month_rows(days)
    if mark is None:
        writers.write_table(batch, lake.station_month, PARTITION_COL)
    else:
        writers.delete_insert(spark, lake.station_month, batch, ["station_id", "month"], PARTITION_COL)


def refresh_region_months(spark: SparkSession, lake: Lake) -> None:
    """High-water refresh of the region-month mart, replacing whole months.

    Station days are compared with the stored month before the region days are
    formed, so the latest stored month is rebuilt from all its days.
    """
    mark = high_water_mark(spark, lake.region_month, "month")
    days = stored_station_days(spark, lake)
    if mark is not None:
        days = days.where(F.col("observation_date") >= F.lit(mark))
    batch = _region_month_rows(days)
    if mark is None:
        writers.write_table(batch, lake.region_month, PARTITION_COL)
    else:
        writers.delete_insert(spark, lake.region_month, batch, ["month"], PARTITION_COL)


def refresh_gold(spark: SparkSession, silver: DataFrame, lake: Lake, batch_silver: DataFrame | None = None,
                 late: str = "drop") -> None:
    """Refresh all three marts from ``silver``.

    With ``late="recompute"``, ``batch_silver`` holds the new silver rows whose
    station days, station months and months are rebuilt from all of ``silver``.
    """
    if late == "drop" or not writers.table_exists(spark, lake.station_day):
        refresh_station_days(spark, silver, lake)
        refresh_station_months(spark, lake)
        refresh_region_months(spark, lake)
        return
    if late != "recompute":
        raise ValueError(f"late must be 'drop' or 'recompute', not {late!r}")
    if batch_silver is None:
        raise ValueError("recompute mode needs the new batch of silver rows")
    recompute_touched(spark, silver, batch_silver.select("station_id", "observation_date"), lake)


def recompute_touched(spark: SparkSession, silver: DataFrame, touched: DataFrame, lake: Lake) -> None:
    """Rebuild every station day in ``touched`` (station_id, observation_date) and its months.

    A day, station month or month left without rows disappears from its mart.
    """
    days = layers.with_month_partition(touched.select("station_id", "observation_date").distinct(),
                                       "observation_date")
    days = writers.cut_lineage(days.where(F.col("observation_date").isNotNull()))
    months = [r[0] for r in days.select(PARTITION_COL).distinct().collect()]
    if not months:
        return
    source = (silver_from(silver, min(months))
              .join(days, ["station_id", "observation_date"], "left_semi"))
    rebuilt = layers.with_month_partition(marts.station_daily_rain(source), "observation_date")
    writers.delete_insert(spark, lake.station_day, rebuilt, ["station_id", "observation_date"],
                          PARTITION_COL, replaced=days)

    stored_days = writers.read_partitions(spark, lake.station_day, PARTITION_COL, months)
    station_months = days.select("station_id", F.col(PARTITION_COL).alias("month"), PARTITION_COL).distinct()
    rebuilt = _station_month_rows(stored_days).join(
        station_months.select("station_id", "month"), ["station_id", "month"], "left_semi")
    writers.delete_insert(spark, lake.station_month, rebuilt, ["station_id", "month"], PARTITION_COL,
                          replaced=station_months)
    writers.delete_insert(spark, lake.region_month, _region_month_rows(stored_days), ["month"], PARTITION_COL,
                          replaced=station_months)


def stored_marts(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {
        "station_day": stored_station_days(spark, lake),
        "station_month": layers.read_layer(spark, lake.station_month, STATION_MONTH_COLUMNS),
        "region_month": layers.read_layer(spark, lake.region_month, REGION_MONTH_COLUMNS),
    }
