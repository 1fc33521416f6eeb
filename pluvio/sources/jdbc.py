"""Relational sources and sinks over JDBC.

Writing: rows are first reduced to keys the table lacks (so a rerun adds
nothing), then hash partitioned by station so that every station's rows sit in
one task; Spark's JDBC writer inserts a task's rows in pages of ``batch_size``
and commits them in one transaction, so each station is committed whole.

Reading a snapshot: the table is read in parallel slices of a numeric or time
column. The slices are half-open ranges covering the column's whole span plus
one slice for rows where the column is null, so no row is lost or read twice at
slice boundaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_ROWS = 500


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def write_rows(df: DataFrame, url: str, table: str, keys: list[str], group_col: str,
               properties: dict | None = None, batch_size: int = PAGE_ROWS,
               partitions: int | None = None) -> DataFrame:
    """Insert rows whose key is not in ``table``, one transaction per ``group_col`` value.

    Returns the rows that were inserted. The table must exist with its declared
    key; strings keep every byte, so declare them wide enough (``VARCHAR``).
    """
    spark = df.sparkSession
    props = dict(properties or {})
    stored_keys = read_table(spark, url, table, props).select(*keys)
    new = df.join(stored_keys, keys, "left_anti")
    n = partitions or spark.sparkContext.defaultParallelism
    (new.repartition(n, group_col).write.mode("append")
     .option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, properties=props))
    return new


def _literal(value) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def slice_predicates(lo, hi, column: str, slices: int) -> list[str]:
    """WHERE clauses covering [lo, hi] in ``slices`` half-open ranges, plus the nulls."""
    if lo is None:
        return [f"{column} IS NULL"]
    width = (hi - lo) / slices
    bounds = [lo, *[lo + width * i for i in range(1, slices)]]
    preds = []
    for i, start in enumerate(bounds):
        # The first slice is open below and the last open above, so no value escapes.
        lower = f"{column} >= {_literal(start)}" if i > 0 else f"{column} IS NOT NULL"
        upper = f" AND {column} < {_literal(bounds[i + 1])}" if i + 1 < len(bounds) else ""
        preds.append(lower + upper)
    preds.append(f"{column} IS NULL")
    return preds


def read_snapshot(spark: SparkSession, url: str, table: str, column: str, slices: int = 8,
                  properties: dict | None = None) -> DataFrame:
    """Read all of ``table`` in ``slices`` parallel ranges of ``column`` plus a null slice."""
    props = dict(properties or {})
    bounds = read_table(spark, url, table, props).agg(F.min(column), F.max(column)).first()
    preds = slice_predicates(bounds[0], bounds[1], column, slices)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)
