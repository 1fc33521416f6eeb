"""The station-month mart as a feed of changes.

After each replication run, only the station months that it touched are compared with the figures
published last. What differs is stored as the run's rows: the first mart and these rows, applied in order,
give the mart after any run.

The first run stores the totals of every station day, and each later run by how much it changes them: less
what its keys counted before, plus what they count now. Added up, they give the totals after any run, so no
other observation is read again. Amounts are added as decimals, which leave nothing behind when they are
taken away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.rain import rain_flag
from pluvio.functions.time import month_start, utc_date
from pluvio.operators import replication, writers
from pluvio.operators.replication_runs import REPLACED_COLUMNS, ReplicationRuns

FIGURES = ["monthly_precip_mm", "days_with_data", "rainy_days"]
FEED_SCHEMA = ("run_date date, station_id string, month date, change string, monthly_precip_mm double, days_with_data bigint, "
               "rainy_days bigint, run int")
# A sum that differs by no more, relatively, has only been added up in another order.
TOLERANCE = 1e-9


DAY = ["station_id", "station_name", "observation_date"]
DAY_SCHEMA = "station_id string, station_name string, observation_date date, observations bigint, raining bigint, mm decimal(38,18)"


def _counted(versions: DataFrame) -> DataFrame:
    """What each version adds to its station day; delete markers and rows without a time add nothing."""
    live = replication.live(versions).where(F.col("observation_time").isNotNull())
    return live.select("station_id", "station_name", utc_date("observation_time").alias("observation_date"),
                       F.lit(1).cast("bigint").alias("observations"), rain_flag().cast("bigint").alias("raining"),
                       F.coalesce(F.col("precipitation_last_3h_mm").try_cast("decimal(38,18)"), F.lit(0)).cast("decimal(38,18)").alias("mm"))


def _by_day(counted: DataFrame) -> DataFrame:
    return counted.groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in ("observations", "raining", "mm")])


def _station_months(days: DataFrame) -> DataFrame:
    """The mart's rows from the totals of station days."""
    return (days.groupBy("station_id", month_start("observation_date").alias("month"))
            .agg(F.sum("mm").cast("double").alias("monthly_precip_mm"), F.count(F.lit(1)).alias("days_with_data"),
                 F.count_if(F.col("raining") > 0).alias("rainy_days")))


class MartFeed:
    """Changes of the mart under ``folder``, one part for each replication run."""

    def __init__(self, runs: ReplicationRuns, folder: str):
        self.runs, self.spark, self.folder, self.days_path = runs, runs.spark, folder, f"{folder}_day_changes"

    def rows(self) -> DataFrame:
        """All published rows; those of run 0 are the first mart."""
        return self.spark.read.schema(FEED_SCHEMA).parquet(self.folder)

    def mart(self, before: int) -> DataFrame:
        """The mart as published by the runs before ``before``."""
        newest = F.max_by(F.struct("change", *FIGURES), "run").alias("newest")
        return (self.rows().where(F.col("run") < before).groupBy("station_id", "month").agg(newest)
                .select("station_id", "month", "newest.*").where("change <> 'removed'").drop("change"))

    def publish(self, run: int) -> None:
        """Publish what the finished replication ``run`` changed, unless that was done before."""
        target = f"{self.folder}/run={run}"
        if writers.table_exists(self.spark, f"{target}/_SUCCESS"):
            return
        versions = self.runs.finished_versions(run)
        if run == 0:
            self._store_days(_by_day(_counted(replication.resolve_repeated(versions))), run)
            changed = _station_months(self._days(run)).withColumn("change", F.lit("added"))
        else:
            changed = self._changed(versions, run)
        date = F.to_date(F.lit(str(run)), "yyyyMMdd") if run else F.lit(None).cast("date")
        changed.select(date.alias("run_date"), "station_id", "month", "change", *FIGURES).write.mode("overwrite").parquet(target)

    def _published(self, run: int) -> list[int]:
        """The runs before ``run`` that were published, in order."""
        return [r for r in writers.finished_partitions(self.spark, self.folder, "run") if r < run]

    def _store_days(self, changes: DataFrame, run: int) -> None:
        changes.where("observations != 0 or raining != 0 or mm != 0").write.mode("overwrite").parquet(f"{self.days_path}/run={run}")

    def _day_changes(self, runs: list[int]) -> DataFrame:
        return self.spark.read.schema(f"{DAY_SCHEMA}, run int").parquet(self.days_path).where(F.col("run").isin(runs)).drop("run")

    def _days(self, run: int) -> DataFrame:
        """The totals of every station day after ``run``."""
        return _by_day(self._day_changes([*self._published(run), run])).where("observations > 0")

    def _changed(self, versions: DataFrame, run: int) -> DataFrame:
        published = self._published(run)
        last = published[-1]
        fresh = versions.where(F.col("run") > last).select(*REPLACED_COLUMNS)
        replaced = self.runs.replaced_versions(last, run)
        gone = _counted(replaced).withColumns({c: -F.col(c) for c in ("observations", "raining", "mm")})
        now = _counted(replication.latest_versions(replaced.unionByName(fresh)))
        self._store_days(_by_day(gone.unionByName(now)), run)
        # Where no day has changed, neither has the month.
        month = month_start("observation_date").alias("month")
        touched = self._day_changes([run]).select("station_id", month).distinct()
        days = self._day_changes([*published, run]).select("*", month).join(touched, ["station_id", "month"], "left_semi")
        after = _station_months(_by_day(days).where("observations > 0"))
        before = self.mart(run).join(touched, ["station_id", "month"], "left_semi")
        both = after.select("station_id", "month", F.struct(*FIGURES).alias("new")).join(
            before.select("station_id", "month", F.struct(*FIGURES).alias("old")), ["station_id", "month"], "full")
        new, old = F.col("new.monthly_precip_mm"), F.col("old.monthly_precip_mm")
        differs = ((F.col("new.days_with_data") != F.col("old.days_with_data")) | (F.col("new.rainy_days") != F.col("old.rainy_days"))
                   | (F.abs(new - old) > TOLERANCE * F.greatest(F.abs(new), F.abs(old))))
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
        return both.withColumn("change", change).where("change is not null").select("station_id", "month", "change", "new.*")


# The same feed for DuckDB, with the whole mart built after every run.
GOLD_CHANGE_FEED_SQL = """
WITH runs AS (
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS last_date
  FROM (SELECT DISTINCT CAST(timezone('UTC', _commit_ts) AS DATE) AS run_date FROM obs_changes UNION ALL SELECT DATE '1900-01-01')),
versions AS (
  SELECT station_id, station_name, observation_time, precipitation_last_3h_mm AS mm, weather_description AS text, 0 AS _seq, '' AS _op, DATE '1900-01-01' AS day
  FROM observations
  UNION ALL SELECT station_id, station_name, observation_time, precipitation_last_3h_mm, weather_description, _seq, _op,
                   CAST(timezone('UTC', _commit_ts) AS DATE) FROM obs_changes),
bronze AS (
  SELECT run_date, v.* FROM runs JOIN versions v ON day <= run_date
  QUALIFY row_number() OVER (PARTITION BY run_date, station_id, observation_time ORDER BY _seq DESC) = 1),
days AS (
  SELECT run_date, station_id, station_name, CAST(timezone('UTC', observation_time) AS DATE) AS date, sum(coalesce(mm, 0)) AS mm,
         bool_or(coalesce(mm, 0) > 0 OR coalesce(text, '') ILIKE '%rain%') AS rainy
  FROM bronze WHERE _op <> 'D' GROUP BY ALL),
mart AS (
  SELECT run_date, station_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(mm) AS mm, count(*) AS days, count_if(rainy) AS rainy
  FROM days GROUP BY ALL),
old AS (SELECT r.run_date, m.station_id, m.month, m.mm, m.days, m.rainy FROM runs r JOIN mart m ON m.run_date = r.last_date),
new AS (SELECT m.* FROM mart m JOIN runs r USING (run_date) WHERE r.last_date IS NOT NULL)
SELECT run_date, station_id, month,
       CASE WHEN o.days IS NULL THEN 'added' WHEN n.days IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.mm AS monthly_precip_mm, n.days AS days_with_data, n.rainy AS rainy_days
FROM new n FULL JOIN old o USING (run_date, station_id, month)
WHERE o.days IS NULL OR n.days IS NULL OR o.days <> n.days OR o.rainy <> n.rainy OR abs(o.mm - n.mm) > 1e-9 * greatest(abs(o.mm), abs(n.mm))
"""
