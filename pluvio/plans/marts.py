"""Jobs that build the rain marts from the landing table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import clean, marts
from pluvio.sources import tables


def silver_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the landing table, used as bronze as it is stored."""
    return clean.silver_observations(tables.observations(spark, root))


def station_days(spark: SparkSession, root: str) -> DataFrame:
    return marts.station_daily_rain(silver_from_landing(spark, root))


def station_daily_rain(spark: SparkSession, root: str) -> DataFrame:
    """Per station, name and UTC day: rain, precipitation, first and last observation."""
    return station_days(spark, root)


def station_monthly_precip(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month: precipitation, days with data and rainy days."""
    return marts.station_monthly_precip(station_days(spark, root))


def region_daily_rain(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: whether any station rained."""
    return marts.region_daily_rain(station_days(spark, root))


def region_monthly_rainy_days(spark: SparkSession, root: str) -> DataFrame:
    """Rainy days and observed days per month across all stations, in month order."""
    region_day = marts.region_daily_rain(station_days(spark, root))
    return marts.region_months_sorted(marts.region_monthly_rainy_days(region_day))
