"""Finding rain gauges that keep disagreeing with the nearest stations.

Which stations are nearest depends on who reports that day. The search looks within a small distance first
and doubles it for the days on which fewer than the wanted neighbours were found there, so no station is
compared with all others unless it stands that far apart. Places are points on the unit sphere, sorted
into cubes as wide as the distance: whoever is within it lies in the same cube or in one next to it, also
across the poles and the date line. Reports travel as one array a month.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.functions.rain import rain_flag
from pluvio.functions.time import month_start, utc_date
from pluvio.operators.writers import cut_lineage

EARTH_KM = 6371.0
NEIGHBOURS = 3
AXES = ["x", "y", "z"]
# Cube widths halve from the whole sphere's diameter down to about 800 m.
WIDEST, LEVELS = 2.0, 14
# Stations that a cube of the first search should hold on average.
FIRST_CUBE = 2


def places(stations: DataFrame) -> DataFrame:
    """Stations with both coordinates, as points on the unit sphere."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return (stations.where("longitude is not null and latitude is not null")
            .select("station_id", lon.alias("lon"), lat.alias("lat"), (F.cos(lat) * F.cos(lon)).alias("x"),
                    (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")))


def monthly_reports(obs: DataFrame) -> DataFrame:
    """Per station and month an array over the days: rain or none, null where nothing was reported."""
    day = utc_date("observation_time")
    days = obs.groupBy("station_id", day.alias("date")).agg(F.bool_or(rain_flag()).alias("rainy"))
    by_day = F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("date"), "rainy")))
    return (days.groupBy("station_id", month_start("date").alias("month")).agg(by_day.alias("by_day"))
            .select("station_id", "month", F.transform(F.sequence(F.lit(1), F.lit(31)), lambda d: F.col("by_day")[d]).alias("days")))


def _cubes(width: float) -> list[Column]:
    return [F.floor(F.col(axis) / width) for axis in AXES]


def _first_width(located: DataFrame) -> float:
    """The smallest width at which occupied cubes hold enough stations on average."""
    widths = [WIDEST / 2 ** level for level in range(LEVELS)]
    counts = located.agg(F.count(F.lit(1)), *[F.approx_count_distinct(F.struct(*_cubes(w))) for w in widths]).first()
    return min((w for w, cubes in zip(widths, counts[1:]) if counts[0] >= FIRST_CUBE * cubes), default=WIDEST)


def stations_within(asked: DataFrame, located: DataFrame, width: float) -> DataFrame:
    """Pairs of an asked station and another one within ``width`` (a chord of the unit sphere), with their distance."""
    steps = F.array(*[F.struct(*[F.lit(s).alias(a) for s, a in zip(step, AXES)]) for step in itertools.product((-1, 0, 1), repeat=3)])
    cube = [f"cube_{a}" for a in AXES]
    near = (asked.select(F.col("station_id").alias("asked_id"), F.col("lon").alias("asked_lon"), F.col("lat").alias("asked_lat"),
                         *AXES, F.explode(steps).alias("step"))
            .select("asked_id", "asked_lon", "asked_lat",
                    *[(c + F.col(f"step.{a}")).alias(n) for c, a, n in zip(_cubes(width), AXES, cube)]))
    others = located.select("station_id", "lon", "lat", *[c.alias(n) for c, n in zip(_cubes(width), cube)])
    half = (F.pow(F.sin((F.col("lat") - F.col("asked_lat")) / 2), 2)
            + F.cos("lat") * F.cos("asked_lat") * F.pow(F.sin((F.col("lon") - F.col("asked_lon")) / 2), 2))
    km = 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    # Rounding must not hide a station just beyond the neighbouring cubes.
    limit = math.inf if width >= WIDEST else 2 * EARTH_KM * math.asin(width / 2) * (1 - 1e-9)
    return (near.join(others, cube).where(F.col("station_id") != F.col("asked_id"))
            .select("asked_id", F.col("station_id").alias("other_id"), km.alias("km")).where(F.col("km") <= limit))


def _found(open_days: DataFrame, pairs: DataFrame, reports: DataFrame) -> DataFrame:
    """The open days for which ``pairs`` hold enough reporting neighbours, compared with the nearest."""
    others = reports.select(F.col("station_id").alias("other_id"), "month", F.col("days").alias("other_days"))
    both = F.filter(F.transform("days", lambda rainy, i: F.struct(
        i.alias("day"), rainy.alias("rainy"), F.get("other_days", i).alias("other_rainy"))),
        lambda d: d["rainy"].isNotNull() & d["other_rainy"].isNotNull())
    met = (open_days.join(pairs, open_days["station_id"] == pairs["asked_id"]).join(others, ["other_id", "month"])
           .select("station_id", "month", "other_id", "km", F.inline(both)))
    nearest = Window.partitionBy("station_id", "month", "day").orderBy("km", "other_id")
    return (met.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= NEIGHBOURS)
            .groupBy("station_id", "month", "day")
            .agg(F.count(F.lit(1)).alias("neighbours"), F.first("rainy").alias("rainy"),
                 F.count_if("other_rainy").alias("rainy_neighbours"), F.sum("km").alias("km"))
            .where(F.col("neighbours") == NEIGHBOURS))


def gauge_check(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, how often it alone was dry or rainy among the nearest stations reporting that day.

    A day counts in ``compared_days`` if at least three other stations reported. Equal distances go by
    station id. Stations without coordinates, or without observations, are left out.
    """
    located = places(stations)
    reports = cut_lineage(monthly_reports(obs).join(located.select("station_id"), "station_id", "left_semi"))
    located = cut_lineage(located.join(reports, "station_id", "left_semi"))

    # Days on which too few stations report have no answer at any distance.
    busy = (reports.select("month", F.posexplode("days").alias("day", "rainy")).where("rainy is not null")
            .groupBy("month", "day").count().where(F.col("count") > NEIGHBOURS)
            .groupBy("month").agg(F.collect_set("day").alias("kept")))
    open_days = _keep_days(reports.join(busy, "month"), lambda i: F.array_contains("kept", i))

    width, compared = _first_width(located), []
    while True:
        open_days = cut_lineage(open_days)
        if open_days.isEmpty():
            break
        asked = located.join(open_days, "station_id", "left_semi")
        found = cut_lineage(_found(open_days, stations_within(asked, located, width), reports))
        compared.append(_totals(found))
        if width >= WIDEST:
            break
        settled = found.groupBy("station_id", "month").agg(F.collect_set("day").alias("settled"))
        open_days = _keep_days(open_days.join(settled, ["station_id", "month"], "left"),
                               lambda i: ~F.coalesce(F.array_contains("settled", i), F.lit(False)))
        width *= 2

    sums = ["compared_days", "lone_dry_days", "lone_rainy_days", "km"]
    totals = located.select("station_id", *[F.lit(0).cast("double" if c == "km" else "bigint").alias(c) for c in sums])
    for part in compared:
        totals = totals.unionByName(part)
    return (totals.groupBy("station_id").agg(*[F.sum(c).alias(c) for c in sums])
            .select("station_id", *sums[:3], F.when(F.col("compared_days") > 0, F.col("km") / (NEIGHBOURS * F.col("compared_days")))
                    .alias("mean_neighbour_km")))


def _keep_days(months: DataFrame, wanted) -> DataFrame:
    """Station months with only the wanted days of their reports; those left without any go."""
    days = F.transform("days", lambda rainy, i: F.when(wanted(i), rainy))
    return (months.select("station_id", "month", days.alias("days"))
            .where(F.exists("days", lambda rainy: rainy.isNotNull())))


def _totals(found: DataFrame) -> DataFrame:
    return found.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("compared_days"),
        F.count_if(~F.col("rainy") & (F.col("rainy_neighbours") == NEIGHBOURS)).alias("lone_dry_days"),
        F.count_if(F.col("rainy") & (F.col("rainy_neighbours") == 0)).alias("lone_rainy_days"),
        F.sum("km").alias("km"))


# The same comparison for DuckDB, over all pairs of stations that report on a day.
GAUGE_CHECK_SQL = """
WITH days AS (
  SELECT o.station_id, CAST(timezone('UTC', observation_time) AS DATE) AS d, any_value(radians(s.longitude)) AS lon, any_value(radians(s.latitude)) AS lat,
         bool_or(coalesce(precipitation_last_3h_mm, 0) > 0 OR coalesce(regexp_matches(weather_description, '[Rr][Aa][Ii][Nn]'), false)) AS rainy
  FROM observations o JOIN stations s ON s.station_id = o.station_id
  WHERE s.longitude IS NOT NULL AND s.latitude IS NOT NULL GROUP BY 1, 2),
near AS (
  SELECT a.station_id, a.d, a.rainy, b.rainy AS other_rainy,
         2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS km
  FROM days a JOIN days b ON a.d = b.d AND a.station_id <> b.station_id
  QUALIFY row_number() OVER (PARTITION BY a.station_id, a.d ORDER BY km, b.station_id) <= 3),
compared AS (
  SELECT station_id, d, any_value(rainy) AS rainy, count_if(other_rainy) AS others, sum(km) AS km
  FROM near GROUP BY 1, 2 HAVING count(*) = 3)
SELECT s.station_id, count(c.d) AS compared_days, count_if(NOT c.rainy AND others = 3) AS lone_dry_days,
       count_if(c.rainy AND others = 0) AS lone_rainy_days, sum(km) / (3 * count(c.d)) AS mean_neighbour_km
FROM (SELECT DISTINCT station_id FROM days) s LEFT JOIN compared c ON c.station_id = s.station_id
GROUP BY 1
"""
