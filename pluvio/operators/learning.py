"""Learned models: a rain nowcast and seasonal station clusters.

Both train with distributed Spark jobs. The nowcast uses Spark ML's gradient
boosted trees over features of the row itself; the clustering runs Lloyd
iterations as DataFrame aggregations, so only the k centroids (k x 12 numbers)
ever reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.time import MICROS_PER_HOUR, timestamp_literal
from pluvio.operators.sequences import with_neighbour

# The first observation time of the held-out period.
DEFAULT_SPLIT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
HORIZON_HOURS = 3

NUMERIC_FEATURES = ["temperature_c", "dewpoint_c", "relative_humidity", "wind_direction_deg",
                    "wind_speed_kmh", "wind_gust_kmh", "barometric_pressure_pa", "visibility_m",
                    "precipitation_last_3h_mm", "elevation_m", "latitude", "longitude"]

# Words of the description used as indicator features.
DESCRIPTION_WORDS = ["rain", "drizzle", "snow", "shower", "thunder", "fog", "mist", "cloud",
                     "overcast", "clear", "haze", "breezy"]


def nowcast_examples(silver: DataFrame, horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """Silver rows whose station reports again within the horizon, labelled by that next row."""
    seq = with_neighbour(silver, "station_id", "observation_time_utc", ["is_raining"],
                         name="next", direction="next")
    within = (F.unix_micros("next.observation_time_utc") - F.unix_micros("observation_time_utc")
              <= F.lit(horizon_hours * MICROS_PER_HOUR))
    return (seq.where(F.col("next").isNotNull() & within)
            .withColumn("label", F.col("next.is_raining")).drop("next"))


def _features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    cols: list[Column] = []
    names = []
    for c in NUMERIC_FEATURES:
        cols += [F.coalesce(F.col(c), F.lit(0.0)).alias(f"f_{c}"),
                 F.col(c).isNull().cast("double").alias(f"f_{c}_missing")]
        names += [f"f_{c}", f"f_{c}_missing"]
    text = F.lower(F.coalesce(F.col("weather_description"), F.lit("")))
    for w in DESCRIPTION_WORDS:
        cols.append(text.contains(w).cast("double").alias(f"f_word_{w}"))
        names.append(f"f_word_{w}")
    hour = F.pmod(F.unix_seconds("observation_time_utc"), F.lit(86400)) / 3600.0
    month = F.month("observation_date")
    cols += [F.col("is_raining").cast("double").alias("f_is_raining"),
             F.sin(hour * (2 * 3.141592653589793 / 24)).alias("f_hour_sin"),
             F.cos(hour * (2 * 3.141592653589793 / 24)).alias("f_hour_cos"),
             F.sin(month * (2 * 3.141592653589793 / 12)).alias("f_month_sin"),
             F.cos(month * (2 * 3.141592653589793 / 12)).alias("f_month_cos"),
             (F.coalesce(F.col("temperature_c"), F.lit(0.0))
              - F.coalesce(F.col("dewpoint_c"), F.lit(0.0))).alias("f_spread")]
    names += ["f_is_raining", "f_hour_sin", "f_hour_cos", "f_month_sin", "f_month_cos", "f_spread"]
    return df.select("*", *cols), names


def rain_nowcast(silver: DataFrame, split: dt.datetime = DEFAULT_SPLIT, seed: int = 7) -> DataFrame:
    """Train on examples before ``split`` and score every example from ``split`` on."""
    examples = nowcast_examples(silver)
    featured, names = _features(examples)
    featured = featured.withColumn("_label", F.col("label").cast("double"))
    boundary = timestamp_literal(split)
    train = featured.where(F.col("observation_time_utc") < boundary)
    test = featured.where(F.col("observation_time_utc") >= boundary)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="_features", handleInvalid="keep"),
        GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=40, maxDepth=4,
                      stepSize=0.1, subsamplingRate=0.8, seed=seed),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select("station_id", F.col("observation_time_utc").alias("observation_time"), "label",
                         vector_to_array("probability")[1].alias("rain_probability"))


def monthly_profiles(station_day: DataFrame) -> DataFrame:
    """Per station: mean station-day precipitation for calendar months 1..12 (0 without days)."""
    by_month = (station_day.groupBy("station_id", F.month("observation_date").alias("m"))
                .agg(F.avg("total_precip_mm").alias("v")))
    wide = by_month.groupBy("station_id").pivot("m", list(range(1, 13))).agg(F.first("v"))
    return wide.select("station_id",
                       F.array(*[F.coalesce(F.col(str(m)), F.lit(0.0)) for m in range(1, 13)])
                       .alias("profile"))


def _sq_distance(profile: Column, centre: list[float]) -> Column:
    diffs = [F.pow(profile[i] - F.lit(float(c)), 2) for i, c in enumerate(centre)]
    out = diffs[0]
    for d in diffs[1:]:
        out = out + d
    return out


def _nearest(centres: list[list[float]]) -> Column:
    """Squared distance and index of the nearest centre; the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(_sq_distance(F.col("profile"), c).alias("d"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centres)]))


def _assign(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    return profiles.withColumn("_best", _nearest(centres)).select(
        "station_id", "profile", F.col("_best.cluster").alias("cluster"), F.col("_best.d").alias("_sq"))


def _means(assigned: DataFrame, dims: int) -> dict[int, list[float]]:
    rows = (assigned.groupBy("cluster")
            .agg(*[F.avg(F.col("profile")[i]).alias(f"c{i}") for i in range(dims)]).collect())
    return {r["cluster"]: [float(r[f"c{i}"]) for i in range(dims)] for r in rows}


def kmeans_clusters(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Lloyd's k-means until no station changes cluster; ``(station_id, cluster, distance)``.

    Seeds are chosen farthest-first from the largest profile, so runs are
    deterministic. An emptied cluster is reseeded with the point farthest from
    its centroid. On return every centroid is the mean of its members and no
    station is strictly nearer another centroid.
    """
    profiles = profiles.cache()
    dims = 12
    first = profiles.orderBy(F.aggregate("profile", F.lit(0.0), lambda a, x: a + x * x).desc(),
                             "station_id").first()
    centres = [list(first["profile"])]
    while len(centres) < k:
        far = (_assign(profiles, centres).where(F.col("_sq") > 0)
               .orderBy(F.col("_sq").desc(), "station_id").first())
        if far is None:
            break
        centres.append(list(far["profile"]))
    changed = True
    while changed:
        assigned = _assign(profiles, centres)
        means = _means(assigned, dims)
        empty = [i for i in range(len(centres)) if i not in means]
        if empty:
            far = assigned.orderBy(F.col("_sq").desc(), "station_id").first()
            means.update({i: list(far["profile"]) for i in empty[:1]})
            for i in empty[1:]:
                means[i] = centres[i]
        new = [means[i] for i in range(len(centres))]
        changed = not profiles.where(_nearest(new)["cluster"] != _nearest(centres)["cluster"]).isEmpty()
        centres = new
    assigned = _assign(profiles, centres)
    return assigned.select("station_id", F.col("cluster").cast("int").alias("cluster"),
                           F.sqrt("_sq").alias("distance"))
