"""Keyed writes on partitioned Parquet tables.

Parquet has no MERGE or DELETE, so keyed writes rewrite whole partitions with
dynamic partition overwrite, which replaces only the partitions present in the
written data and leaves the others' files untouched. The partition column must
derive from the key (month of the key's date), so a replaced key can never
leave a copy behind in another partition. Reads of the target are pruned to
the partitions a batch touches; only that short list of partition values ever
reaches the driver. Data that is read from a table and written back to it is
checkpointed to the shared folder first, so a lost executor never recomputes
from files that are being replaced. Commits are per write job, not across
partitions, so every write here is safe to replay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.session import shared_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists at ``path``."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget how it was computed."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# The folder of rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partitions(spark: SparkSession, path: str, partition_col: str) -> set[str]:
    """The partition values that have a folder in the table at ``path``, as text."""
    fs, p = _fs_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return {name.partition("=")[2] for name in names if name.startswith(f"{partition_col}=")}


def finished_partitions(spark: SparkSession, path: str, partition_col: str) -> list[int]:
    """The whole-number partitions at ``path`` whose own write was completed, in order."""
    fs, done = _fs_path(spark, f"{path}/{partition_col}=*/_SUCCESS")
    return sorted(int(status.getPath().getParent().getName().partition("=")[2]) for status in fs.globStatus(done))


# A task that writes rows as they come keeps so many files open before it sorts the rest by partition.
OPEN_FILES = 32


@contextmanager
def _open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Let tasks write up to ``count`` partitions side by side instead of sorting all their rows first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(count))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write_partitions(df: DataFrame, path: str, partition_col: str, mode: str,
                      watch: Callable[[DataFrame], DataFrame] | None = None, gathered: bool = False) -> set[str]:
    """Write ``df`` by partition, large partitions over several tasks and small ones as one file.

    Rows that are ``gathered``, so that a task holds few partitions, are written where they are.

    Returns the partition values written, as text. Old files go only when all new ones are
    complete, so ``df`` may read the partitions that it replaces. A write without rows leaves no file
    and so no schema; an empty file in the null partition then keeps it, so that an empty
    table can be read like any other.
    """
    spark, written = df.sparkSession, Observation()
    new = not table_exists(spark, path)
    # Observed behind the shuffle, rows are counted once even if a task is repeated.
    dealt = df if gathered else df.hint("rebalance", partition_col)
    values = F.collect_set(F.coalesce(F.col(partition_col).cast("string"), F.lit(NULL_PARTITION)))
    with _open_files(spark, OPEN_FILES if gathered else 0):
        ((watch(dealt) if watch else dealt).observe(written, F.array_join(values, "\n").alias("values"))
         .write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(partition_col).parquet(path))
    found = set(filter(None, written.get["values"].split("\n")))
    if new and not found:
        _empty_folder(df.drop(partition_col), f"{path}/{partition_col}={NULL_PARTITION}")
    return found


def _empty_folder(like: DataFrame, folder: str) -> None:
    """Overwrite one partition with an empty file that has the columns of ``like``."""
    like.limit(0).write.mode("overwrite").parquet(folder)


def _empty_partitions(like: DataFrame, path: str, partition_col: str, values: set[str]) -> None:
    for value in values:
        _empty_folder(like.drop(partition_col), f"{path}/{partition_col}={value}")


def write_table(df: DataFrame, path: str, partition_col: str, watch: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace the table at ``path`` whole, under any session setting.

    The table keeps its old rows until the new ones are complete; partitions that the new
    rows lack are emptied last. ``watch`` may observe the rows on their way.
    """
    old = _partitions(df.sparkSession, path, partition_col)
    _empty_partitions(df, path, partition_col, old - _write_partitions(df, path, partition_col, "overwrite", watch))


def read_partitions(spark: SparkSession, path: str, partition_col: str, values: list) -> DataFrame:
    """Rows of the table at ``path`` in the listed partitions; the filter prunes directories."""
    wanted = F.col(partition_col).isin([v for v in values if v is not None])
    if None in values:
        wanted = wanted | F.col(partition_col).isNull()
    return spark.read.parquet(path).where(wanted)


def has_small_files(spark: SparkSession, path: str, partition_col: str, values: list) -> bool:
    """True when the listed partitions hold many files for their size, as after many small rewrites."""
    fs, _ = _fs_path(spark, path)
    folders = [_fs_path(spark, f"{path}/{partition_col}={NULL_PARTITION if v is None else v}")[1] for v in values]
    sizes = [fs.getContentSummary(folder) for folder in folders if fs.exists(folder)]
    files, length = sum(s.getFileCount() for s in sizes), sum(s.getLength() for s in sizes)
    return files > FILES_PER_PARTITION * len(values) and length < SMALL_FILE * files


FILES_PER_PARTITION = 8
SMALL_FILE = 16 << 20


def replace_partitions(df: DataFrame, path: str, partition_col: str, values: list | tuple = (), gathered: bool = False) -> None:
    """Overwrite the partitions present in ``df`` and empty those of ``values`` that it lacks.

    Rows that are ``gathered`` by partition already are not shuffled.
    """
    written = _write_partitions(df, path, partition_col, "overwrite", gathered=gathered)
    _empty_partitions(df, path, partition_col, {NULL_PARTITION if v is None else str(v) for v in values} - written)


def _distinct_values(df: DataFrame, col: str) -> list:
    return [r[0] for r in df.select(col).distinct().collect()]


def first_per_key(batch: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each key in ``order``; ties between identical rows are harmless."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return batch.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def insert_if_absent(spark: SparkSession, target_path: str, batch: DataFrame, keys: list[str],
                     order: list, partition_col: str, columns: list[str] | None = None,
                     extra: list[str] | tuple = ()) -> DataFrame:
    """Append rows of ``batch`` whose key is not yet in the target; the first write wins.

    Within the batch the first row of a key in ``order`` wins; a key already
    stored keeps its stored row. Nulls in a key count as equal. The anti join
    reads only the keys of the target partitions the batch touches. ``columns``
    are the stored columns (default: all of the batch); ``extra`` columns are
    returned but not stored. Returns the rows actually added (checkpointed). A
    replay adds nothing.
    """
    winners = first_per_key(batch, keys, order)
    if columns is not None:
        winners = winners.select(*columns, *extra, partition_col)
    if table_exists(spark, target_path):
        touched = _distinct_values(batch, partition_col)
        stored = read_partitions(spark, target_path, partition_col, touched).select(
            *[F.col(k).alias(f"_stored_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]
        winners = winners.join(stored, same, "left_anti")
    added = cut_lineage(winners)
    _write_partitions(added.drop(*extra), target_path, partition_col, "append")
    return added


def delete_insert(spark: SparkSession, target_path: str, batch: DataFrame, keys: list[str],
                  partition_col: str, replaced: DataFrame | None = None) -> None:
    """Delete stored rows whose key occurs in ``batch``, then insert the whole batch.

    The batch is not deduplicated, so a key may end with several rows. ``replaced``
    (keys and partition column) names the keys to delete where they are more than
    those of the batch: keys that no longer have rows disappear. The first run
    creates the table. Only partitions that are touched are rewritten, and
    replaying the same batch gives the same table.
    """
    if not table_exists(spark, target_path):
        write_table(batch, target_path, partition_col)
        return
    replaced = batch if replaced is None else replaced
    touched = _distinct_values(replaced, partition_col)
    if not touched:
        return
    stored = read_partitions(spark, target_path, partition_col, touched)
    kept = stored.join(replaced.select(*keys).distinct(), keys, "left_anti")
    merged = cut_lineage(kept.unionByName(batch.select(*stored.columns)))
    replace_partitions(merged, target_path, partition_col, touched)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` without storing rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
