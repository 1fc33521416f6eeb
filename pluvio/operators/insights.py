"""Analyses of the marts and of the observation sequences.

Monthly and daily analyses start from the marts, which are already reduced to
one row per station and day or month, so their windows are small per station.
Sequence analyses (onsets, episodes, gaps, transitions) use the bucketed
operators of ``pluvio.operators.sequences`` so that a busy station is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.functions.time import MICROS_PER_HOUR, utc_date
from pluvio.operators.sequences import with_neighbour, with_running_max_before


def wettest_station_per_month(station_month: DataFrame) -> DataFrame:
    """Stations with the month's greatest precipitation, rounded to 2 decimals, ties kept."""
    rounded = station_month.select("month", "station_id",
                                   F.round("monthly_precip_mm", 2).alias("monthly_precip_mm"))
    w = Window.partitionBy("month").orderBy(F.col("monthly_precip_mm").desc())
    return (rounded.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1)
            .drop("_rank"))


def monthly_precip_trend(station_month: DataFrame) -> DataFrame:
    """Change since the previous observed month and the least-squares slope per station."""
    month_number = F.year("month") * 12 + F.month("month")
    by_month = Window.partitionBy("station_id").orderBy("month")
    whole = Window.partitionBy("station_id")
    return station_month.select(
        "station_id", "month", "monthly_precip_mm",
        (F.col("monthly_precip_mm") - F.lag("monthly_precip_mm").over(by_month)).alias("change_mm"),
        F.regr_slope(F.col("monthly_precip_mm"), month_number.cast("double")).over(whole)
        .alias("slope_mm_per_month"))


def rainy_day_coverage(station_month: DataFrame) -> DataFrame:
    """Observed and rainy days per station month with the rainy share."""
    return station_month.select(
        "station_id", "month", "days_with_data", "rainy_days",
        F.try_divide(F.col("rainy_days").cast("double"), F.col("days_with_data").cast("double"))
        .alias("rainy_share"))


def precip_anomaly_scores(station_month: DataFrame) -> DataFrame:
    """Standard score of each station month against the station's months (n - 1 deviation)."""
    whole = Window.partitionBy("station_id")
    sd = F.stddev_samp("monthly_precip_mm").over(whole)
    n = F.count(F.lit(1)).over(whole)
    z = F.when((n >= 3) & (sd != 0),
               (F.col("monthly_precip_mm") - F.avg("monthly_precip_mm").over(whole)) / sd)
    return station_month.select("station_id", "month", "monthly_precip_mm", z.alias("z_score"))


def region_rainy_days_yoy(region_month: DataFrame) -> DataFrame:
    """Each month's regional rainy days against the same month a year earlier."""
    prior = region_month.select(F.add_months("month", 12).alias("month"),
                                F.col("rainy_days_in_month").alias("prior_year_rainy_days"))
    return (region_month.join(prior, "month", "left")
            .select("month", "rainy_days_in_month", "prior_year_rainy_days",
                    (F.col("rainy_days_in_month") - F.col("prior_year_rainy_days")).alias("change_days"),
                    "total_days_observed"))


def rain_onsets(silver: DataFrame) -> DataFrame:
    """Rows where a station turns from dry to raining, with the dry row's time."""
    seq = with_neighbour(silver, "station_id", "observation_time_utc", ["is_raining"])
    return (seq.where(F.col("is_raining") & (F.col("prev.is_raining") == F.lit(False)))
            .select("station_id", F.col("observation_time_utc").alias("onset_time"),
                    F.col("prev.observation_time_utc").alias("previous_time")))


def rain_episodes(silver: DataFrame) -> DataFrame:
    """Maximal runs of consecutive raining rows per station, with span and peak amount.

    A raining row belongs to the episode that began after the station's latest
    dry row before it, so episodes are grouped by (station, last dry time).
    """
    dry_time = F.when(~F.col("is_raining"), F.unix_micros("observation_time_utc"))
    seq = with_running_max_before(silver, "station_id", "observation_time_utc", dry_time, "_last_dry")
    return (seq.where(F.col("is_raining"))
            .groupBy("station_id", "_last_dry")
            .agg(F.min("observation_time_utc").alias("episode_start"),
                 F.max("observation_time_utc").alias("episode_end"),
                 F.count(F.lit(1)).alias("raining_rows"),
                 F.max("precipitation_last_3h_mm").alias("peak_precip_mm"))
            .drop("_last_dry"))


def rain_transition_rates(silver: DataFrame) -> DataFrame:
    """Per station: how often rain follows a dry and a raining observation."""
    seq = with_neighbour(silver, "station_id", "observation_time_utc", ["is_raining"])
    pairs = seq.where(F.col("prev").isNotNull())
    was = F.col("prev.is_raining")
    return (pairs.groupBy("station_id")
            .agg(F.count_if(~was).alias("dry_pairs"),
                 F.count_if(was).alias("rain_pairs"),
                 F.count_if(~was & F.col("is_raining")).alias("_dry_rain"),
                 F.count_if(was & F.col("is_raining")).alias("_rain_rain"))
            .select("station_id", "dry_pairs", "rain_pairs",
                    F.try_divide(F.col("_dry_rain").cast("double"), F.col("dry_pairs").cast("double"))
                    .alias("p_rain_after_dry"),
                    F.try_divide(F.col("_rain_rain").cast("double"), F.col("rain_pairs").cast("double"))
                    .alias("p_rain_after_rain")))


def observation_gaps(obs: DataFrame, min_hours: float = 3.0) -> DataFrame:
    """Consecutive observations of a station more than ``min_hours`` apart."""
    seq = with_neighbour(obs, "station_id", "observation_time", [])
    gap_micros = F.unix_micros("observation_time") - F.unix_micros("prev.observation_time")
    return (seq.where(gap_micros > F.lit(int(min_hours * MICROS_PER_HOUR)))
            .select("station_id", F.col("prev.observation_time").alias("gap_start"),
                    F.col("observation_time").alias("gap_end"),
                    (gap_micros / F.lit(float(MICROS_PER_HOUR))).alias("gap_hours")))


def missing_days(obs: DataFrame) -> DataFrame:
    """UTC days strictly between a station's first and last observed day without a row.

    The calendar of each station is generated from its first and last day, so
    its size follows the time span, not the number of rows.
    """
    days = obs.select("station_id", utc_date("observation_time").alias("d")).distinct()
    spans = days.groupBy("station_id").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = (spans.where(F.datediff("hi", "lo") > 1)
                .select("station_id", F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1)))
                        .alias("d")))
    return (calendar.join(days, ["station_id", "d"], "left_anti")
            .select("station_id", F.col("d").alias("missing_date")))


def activity_summary(obs: DataFrame) -> DataFrame:
    """Per station: rows, first and last observation, days, name spellings and late rows."""
    late = (F.unix_micros("ingested_at") - F.unix_micros("observation_time")) > F.lit(24 * MICROS_PER_HOUR)
    return (obs.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.min("observation_time").alias("first_observation"),
                 F.max("observation_time").alias("last_observation"),
                 F.count_distinct(utc_date("observation_time")).alias("days_with_data"),
                 F.count_distinct("station_name").alias("names"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows")))


def rolling_week_precip(silver: DataFrame) -> DataFrame:
    """Per station and day with data: precipitation, rainy days and days over the last 7 days."""
    daily = (silver.groupBy("station_id", "observation_date")
             .agg(F.sum(F.coalesce(F.col("precipitation_last_3h_mm"), F.lit(0.0))).alias("day_precip"),
                  F.bool_or("is_raining").alias("day_rainy")))
    w = (Window.partitionBy("station_id").orderBy(F.unix_date("observation_date"))
         .rangeBetween(-6, 0))
    return daily.select(
        "station_id", "observation_date",
        F.sum("day_precip").over(w).alias("week_precip_mm"),
        F.count_if(F.col("day_rainy")).over(w).alias("rainy_days_in_week"),
        F.count(F.lit(1)).over(w).alias("days_in_week"))


def daily_rain_share(silver: DataFrame) -> DataFrame:
    """Per UTC day: stations reporting, stations reporting rain and their ratio."""
    per_station = (silver.groupBy("observation_date", "station_id")
                   .agg(F.bool_or("is_raining").alias("rainy")))
    return (per_station.groupBy("observation_date")
            .agg(F.count(F.lit(1)).alias("stations_observed"),
                 F.count_if("rainy").alias("stations_raining"))
            .withColumn("rain_share", F.col("stations_raining") / F.col("stations_observed")))


def name_variants(obs: DataFrame) -> DataFrame:
    """Every (station, name) spelling with counts, first and last time, and renamed days."""
    day = utc_date("observation_time")
    triples = obs.select("station_id", "station_name", day.alias("d")).distinct()
    multi_named = (triples.groupBy("station_id", "d").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1).drop("n"))
    renamed = (triples.join(multi_named, ["station_id", "d"], "left_semi")
               .groupBy("station_id", "station_name").agg(F.count(F.lit(1)).alias("renamed_days")))
    spellings = (obs.groupBy("station_id", "station_name")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.min("observation_time").alias("first_seen"),
                      F.max("observation_time").alias("last_seen")))
    cond = ((spellings["station_id"] == renamed["station_id"])
            & spellings["station_name"].eqNullSafe(renamed["station_name"]))
    return (spellings.join(renamed, cond, "left")
            .select(spellings["station_id"], spellings["station_name"], "rows", "first_seen",
                    "last_seen", F.coalesce(renamed["renamed_days"], F.lit(0)).alias("renamed_days")))


def observation_profile(obs: DataFrame, columns: list[str]) -> DataFrame:
    """Non-null count, minimum, maximum and mean of each column, in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max"), F.avg(c).alias(f"{c}__mean")]
    row = obs.agg(*aggs)
    stats = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"{c}__n").alias("non_null"),
                               F.col(f"{c}__min").cast("double").alias("min_value"),
                               F.col(f"{c}__max").cast("double").alias("max_value"),
                               F.col(f"{c}__mean").cast("double").alias("mean_value"))
                      for c in columns])
    return row.select(F.inline(stats))
