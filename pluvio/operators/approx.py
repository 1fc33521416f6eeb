"""Approximate summaries with bounded memory per group.

HyperLogLog++ (``approx_count_distinct``) and the quantile sketches of
``percentile_approx`` merge partial sketches of fixed size, so a hot group costs
no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.functions.time import month_start, utc_date

# Relative standard deviation of the distinct-count sketch (1%, well inside 5%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_station_days(obs: DataFrame) -> DataFrame:
    """Per UTC month: estimated distinct (station, UTC day) pairs."""
    day = utc_date("observation_time")
    return (obs.groupBy(month_start(day).alias("month"))
            .agg(F.approx_count_distinct(F.struct(F.col("station_id"), day), DISTINCT_RSD)
                 .cast("double").alias("approx_station_days")))


def approx_temperature_quantiles(obs: DataFrame) -> DataFrame:
    """Per station and UTC month: exact count and estimated median and 90th percentile."""
    temps = obs.where(F.col("temperature_c").isNotNull())
    q = F.percentile_approx("temperature_c", [0.5, 0.9], QUANTILE_ACCURACY)
    return (temps.groupBy("station_id", month_start(utc_date("observation_time")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("station_id", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def normalise_description(text: str = "weather_description"):
    """Trim white space of any kind, collapse inner runs to one space and lower-case."""
    collapsed = F.regexp_replace(F.col(text), r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)


def top_descriptions(obs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalised descriptions with their counts and rank.

    Counts are exact (a partially aggregated group-by), which is within any
    error bound an estimate would need; the top-k cut is the feature.
    """
    norm = normalise_description()
    counts = (obs.select(norm.alias("description"))
              .where(F.col("description").isNotNull() & (F.col("description") != ""))
              .groupBy("description").agg(F.count(F.lit(1)).cast("double").alias("approx_rows")))
    w = Window.orderBy(F.col("approx_rows").desc(), F.col("description"))
    top = counts.orderBy(F.col("approx_rows").desc(), F.col("description")).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
