"""Precipitation totals that count no hour twice.

An amount covers the three hours before its observation, so closer observations report some rain
again. Of a station's wet observations the first counts, and then each one at least three hours after
the last that counted: every choice depends on all before it.

The chain is cut at midnight, where only one thing matters: from when on an observation may count. For
each day, the few chains that can follow from that are added up beforehand, all days in parallel. What
is left per station is to walk over its days and pick one chain each, so that even a station with most
of the rows never has them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, month_start

COVERED = 3 * MICROS_PER_HOUR

# Every chain of a day: it may begin at a wet row of the first hours or at the first one after them.
DAY_CHAINS = f"""
transform(filter(wet, (r, i) -> i = 0 or get(wet, i - 1).at < day * {MICROS_PER_DAY} + {COVERED}), s -> aggregate(wet,
  named_struct('begin', s.at, 'free', s.at, 'counted', 0L, 'mm', 0D),
  (chain, r) -> if(r.at < chain.free, chain, named_struct(
    'begin', chain.begin, 'free', r.at + {COVERED}, 'counted', chain.counted + 1, 'mm', chain.mm + r.mm))))
"""

# The chain of each day that follows from the day before; none if its wet rows all lie too close.
CHAIN_OF_DAYS = """
aggregate(days,
  named_struct('free', bigint(-4e18), 'days', cast(array() as array<struct<day: bigint, reported: double, counted: bigint, mm: double>>)),
  (s, d) -> transform(array(get(filter(d.chains, c -> c.begin >= s.free), 0)), c -> named_struct(
    'free', coalesce(c.free, s.free),
    'days', array_append(s.days, named_struct(
      'day', d.day, 'reported', d.reported, 'counted', coalesce(c.counted, 0L), 'mm', coalesce(c.mm, 0D)))))[0],
  s -> s.days)
"""


def precip_without_overlap(obs: DataFrame) -> DataFrame:
    """Per station and UTC month: all reported precipitation, and what is left without overlaps.

    ``reported_mm`` adds up every amount, as the monthly mart does; ``distinct_mm`` only the
    ``counted_rows`` that overlap none before. Missing and zero amounts neither count nor keep others
    from counting.
    """
    at, mm = F.unix_micros("observation_time"), F.col("precipitation_last_3h_mm")
    wet = F.array_sort(F.collect_list(F.when(mm > 0, F.struct(at.alias("at"), mm.alias("mm")))))
    days = (obs.groupBy("station_id", F.floor(at / MICROS_PER_DAY).alias("day"))
            .agg(F.sum(F.coalesce(mm, F.lit(0.0))).alias("reported"), wet.alias("wet"))
            .withColumn("chains", F.expr(DAY_CHAINS)))
    stations = (days.groupBy("station_id")
                .agg(F.array_sort(F.collect_list(F.struct("day", "reported", "chains"))).alias("days")))
    return (stations.select("station_id", F.inline(F.expr(CHAIN_OF_DAYS)))
            .groupBy("station_id", month_start(F.date_from_unix_date(F.col("day").cast("int"))).alias("month"))
            .agg(F.sum("reported").alias("reported_mm"), F.sum("mm").alias("distinct_mm"), F.sum("counted").alias("counted_rows")))


# The same rule for DuckDB, one step after the other.
PRECIP_WITHOUT_OVERLAP_SQL = """
WITH RECURSIVE wet AS (
  SELECT station_id, observation_time AS t, precipitation_last_3h_mm AS mm FROM observations WHERE precipitation_last_3h_mm > 0),
following AS (
  SELECT station_id, t, first_value(t) OVER later AS next_t, first_value(mm) OVER later AS next_mm FROM wet
  WINDOW later AS (PARTITION BY station_id ORDER BY t RANGE BETWEEN INTERVAL 3 HOUR FOLLOWING AND UNBOUNDED FOLLOWING)),
counted AS (
  SELECT station_id, min(t) AS t, arg_min(mm, t) AS mm FROM wet GROUP BY station_id
  UNION ALL
  SELECT f.station_id, f.next_t, f.next_mm
  FROM counted c JOIN following f ON f.station_id = c.station_id AND f.t = c.t
  WHERE f.next_t IS NOT NULL),
months AS (
  SELECT station_id, CAST(date_trunc('month', timezone('UTC', observation_time)) AS DATE) AS month,
         sum(coalesce(precipitation_last_3h_mm, 0)) AS reported_mm
  FROM observations GROUP BY 1, 2),
distinct_months AS (
  SELECT station_id, CAST(date_trunc('month', timezone('UTC', t)) AS DATE) AS month, sum(mm) AS mm, count(*) AS n
  FROM counted GROUP BY 1, 2)
SELECT m.station_id, m.month, m.reported_mm, coalesce(d.mm, 0) AS distinct_mm, coalesce(d.n, 0) AS counted_rows
FROM months m LEFT JOIN distinct_months d USING (station_id, month)
"""
