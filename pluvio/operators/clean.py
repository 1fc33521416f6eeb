"""Bronze and silver: projecting the replica and cleaning observations.

Silver is one row per bronze row that has an observation time, with the UTC
date, the rain flag and the payload dropped. There is no deduplication,
imputation or range check, and text is copied untouched. Every step is a
narrow projection or filter, so silver costs one scan and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.rain import rain_flag
from pluvio.functions.time import utc_date
from pluvio.schemas import MEASUREMENTS, OBSERVATION_COLUMNS, SILVER_COLUMNS


def bronze_observations(replica: DataFrame) -> DataFrame:
    """The 18 landing columns of a replica; bookkeeping columns are dropped."""
    return replica.select(*OBSERVATION_COLUMNS)


def drop_untimed(df: DataFrame, time_col: str = "observation_time") -> DataFrame:
    """Rows that have an event time."""
    return df.where(F.col(time_col).isNotNull())


def with_listed_coordinates(bronze: DataFrame, stations: DataFrame) -> DataFrame:
    """``bronze`` with each missing longitude or latitude taken from its station's listing."""
    listed = stations.groupBy("station_id").agg(F.min("longitude").alias("_longitude"),
                                                F.min("latitude").alias("_latitude"))
    filled = bronze.join(listed, "station_id", "left").withColumns({
        c: F.coalesce(F.col(c), F.col(f"_{c}")) for c in ("longitude", "latitude")})
    return filled.select(*bronze.columns)


def silver_observations(bronze: DataFrame, is_raining: Column | None = None) -> DataFrame:
    """Clean the bronze rows that have an observation time into the 19 silver columns."""
    return silver_rows(drop_untimed(bronze), is_raining)


def silver_rows(bronze: DataFrame, is_raining: Column | None = None) -> DataFrame:
    """One silver row per bronze row.

    ``is_raining`` may replace the default rain flag.
    """
    flag = rain_flag() if is_raining is None else is_raining
    return (bronze
            .select(
                "station_id", "station_name",
                F.col("observation_time").alias("observation_time_utc"),
                utc_date("observation_time").alias("observation_date"),
                *MEASUREMENTS,
                flag.alias("is_raining"),
                "weather_description", "longitude", "latitude", "elevation_m", "ingested_at")
            .select(*SILVER_COLUMNS))
