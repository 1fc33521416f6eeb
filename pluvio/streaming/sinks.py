"""Running streams and keeping keyed result tables current.

Every stream here writes through ``foreachBatch`` into stored tables and keeps
its progress in a checkpoint folder, so a restarted stream resumes after the
last committed micro-batch. Sink writes are keyed replacements, which makes a
micro-batch that is replayed after a failure harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.functions.time import month_start, utc_date
from pluvio.operators import writers

PARTITION_COL = "month_partition"


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handler`` called on each micro-batch.

    ``available_now`` processes what is there and stops (tests, catch-up runs);
    otherwise the stream runs with a ``processing_time`` trigger.
    """
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "15 minutes"))
    return writer.start()


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available now and wait for the stream to stop."""
    query = start(stream, handler, checkpoint, output_mode, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], time_col: str,
           is_date: bool = False) -> None:
    """Replace the rows of ``keys`` present in ``updates`` (one row per key) in the table at ``path``.

    The table is partitioned by the UTC month of ``time_col`` (a timestamp, or
    a date when ``is_date``), which must be part of the key.
    """
    day = F.col(time_col) if is_date else utc_date(time_col)
    staged = updates.withColumn(PARTITION_COL, month_start(day))
    writers.delete_insert(spark, path, staged, keys, PARTITION_COL)


def read_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A sink table with its own columns, without the partition column."""
    return spark.read.parquet(path).select(*columns)
