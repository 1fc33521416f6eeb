"""Station pairs that rain on the same days, counted block by block.

Stations are dealt into blocks of a fixed size, each with the days that it observed and those on which it
rained. Two blocks meet in one task as 0/1 matrices of stations and days, whose products count the days
that any two stations share. So no list of station pairs per day is ever made, a busy day costs no more
than a quiet one, and a task's memory depends on the block size alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512

PAIRS = "station_a string, station_b string, shared_days bigint, both_rainy bigint, either_rainy bigint, jaccard double"


def _matrix(lists: pd.Series, days: np.ndarray) -> np.ndarray:
    """One row per station and one column per day, with a 1 where the station's list has the day."""
    out = np.zeros((len(lists), len(days)), dtype=np.float32)
    out[np.repeat(np.arange(len(lists)), lists.map(len)), np.searchsorted(days, np.concatenate(lists.to_list()))] = 1
    return out


def _compare(stations: pd.DataFrame) -> pd.DataFrame:
    """Pairs of stations from two blocks, or from one block if it meets itself."""
    days = np.unique(np.concatenate(stations["observed"].to_list()))
    observed, rainy = _matrix(stations["observed"], days), _matrix(stations["rainy"], days)
    names, first = stations["station_id"].to_numpy(), (stations["block"] == stations["low"]).to_numpy()
    alone = stations["low"].iat[0] == stations["high"].iat[0]
    left = np.flatnonzero(first)
    right = left if alone else np.flatnonzero(~first)
    both = rainy[left] @ rainy[right].T
    shared = observed[left] @ observed[right].T
    either = rainy[left] @ observed[right].T + observed[left] @ rainy[right].T - both
    a, b = np.nonzero(both)
    if alone:
        a, b = a[a < b], b[a < b]
    both, shared, either = both[a, b], shared[a, b], either[a, b]
    one, other = names[left[a]], names[right[b]]
    ordered = one < other
    return pd.DataFrame({"station_a": np.where(ordered, one, other), "station_b": np.where(ordered, other, one),
                         "shared_days": shared.astype(np.int64), "both_rainy": both.astype(np.int64),
                         "either_rainy": either.astype(np.int64), "jaccard": both.astype(np.float64) / either})


def rain_cooccurrence(station_days: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs a < b with at least one shared rainy day, with shared, both, either and Jaccard.

    ``station_days`` holds (station_id, observation_date, rainy) with one row
    per station and day.
    """
    day = F.unix_date("observation_date")
    stations = station_days.groupBy("station_id").agg(
        F.collect_list(day).alias("observed"), F.collect_list(F.when(F.col("rainy"), day)).alias("rainy"))
    blocks = max(1, -(-station_days.agg(F.count_distinct("station_id")).first()[0] // block))
    own = stations.withColumn("block", F.pmod(F.xxhash64("station_id"), F.lit(blocks)))
    meeting = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "station_id", "observed", "rainy", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return meeting.groupBy("low", "high").applyInPandas(_compare, PAIRS)
