"""Exact nearest-rank percentiles per group without gathering a group in one task.

``percentile_disc`` keeps a group's values in one task, which fails for a hot group. Here values are
counted in bins first, which are reduced before they are shuffled. Running totals over a group's bins tell
which bin holds the wanted rank and how far into it; only the values of those bins are then looked at,
each distinct one once with its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def nearest_rank_percentiles(df: DataFrame, key: str, value: str, percents: dict[str, int], bin_width: float = 1.0) -> DataFrame:
    """Per ``key``: the nearest-rank percentile for each name in ``percents``.

    ``percents`` maps output names to whole percentages, e.g. {"p95": 95}; the result is the smallest
    value with at least that share of values at or below it. Null values are ignored; groups without
    values are absent. ``bin_width`` changes how the work is split, never the result.
    """
    values = df.select(key, F.col(value).alias("_value"), F.floor(F.col(value) / bin_width).alias("_bin")).where("_value is not null")
    group = Window.partitionBy(key)
    bins = (values.groupBy(key, "_bin").agg(F.count(F.lit(1)).alias("_rows"))
            .withColumns({"_total": F.sum("_rows").over(group), "_upto": F.sum("_rows").over(group.orderBy("_bin"))}))
    ranks = F.array(*[F.struct(F.lit(name).alias("_name"), F.floor((F.col("_total") * pct + 99) / 100).alias("_rank"))
                      for name, pct in percents.items()])
    wanted = (bins.select(key, "_bin", "_rows", "_upto", F.inline(ranks))
              .where((F.col("_rank") <= F.col("_upto")) & (F.col("_rank") > F.col("_upto") - F.col("_rows")))
              .select(key, "_bin", "_name", (F.col("_rank") - F.col("_upto") + F.col("_rows")).alias("_rank")))
    within = Window.partitionBy(key, "_name").orderBy("_value")
    reached = (values.join(wanted, [key, "_bin"]).groupBy(key, "_name", "_rank", "_value").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_upto", F.sum("_rows").over(within)).where(F.col("_upto") >= F.col("_rank")))
    return reached.groupBy(key).agg(*[F.min(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in percents])
