"""Running a stream job over a table that is already stored.

The table's rows are landed as files, one stretch of time after the other, and the
stream runs to its end after each. A job then sees old rows before new ones, as it
would have live, while every stretch is written and read by all tasks. Each run
resumes from the checkpoint of the one before, so a backfill can be stopped and
continued like any stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replay(rows: DataFrame, time_col: str, folder: str, run: Callable[[DataFrame], None],
           stretches: int = 4) -> None:
    """Land ``rows`` in ``folder`` by equal stretches of ``time_col`` and call ``run(stream)`` after each.

    Rows without a time come first. ``folder`` must be new.
    """
    spark = rows.sparkSession
    first, last = rows.agg(F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))).first()
    first, last = first or 0, last or 0
    starts = [first + (last - first) * i // stretches for i in range(1, stretches)]
    bounds = [None, *(F.timestamp_micros(F.lit(s)) for s in starts), None]
    for start, end in zip(bounds[:-1], bounds[1:]):
        after = F.lit(True) if start is None else F.col(time_col) >= start
        before = F.lit(True) if end is None else F.col(time_col) < end
        if start is None:
            before = before | F.col(time_col).isNull()
        rows.where(after & before).write.mode("append").option("compression", "zstd").parquet(folder)
        run(spark.readStream.schema(rows.schema).parquet(folder))
