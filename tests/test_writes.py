"""Keyed write modes on small invented rows: first write wins, newest wins, deletes, delete-insert."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pluvio.operators import writers

KEYED = "k string, v long, p string"


def table(spark, data, schema=KEYED):
    return spark.createDataFrame(data, schema)


def values(df):
    return sorted((r.k, r.v) for r in df.select("k", "v").collect())


def test_insert_if_absent_first_write_wins(spark, scratch):
    path = f"{scratch}/t"
    writers.write_table(table(spark, [("a", 1, "x")]), path, "p")
    batch = table(spark, [("a", 9, "x"), ("b", 2, "x"), ("b", 3, "x")]).withColumn("pos", F.col("v"))
    for _ in range(2):
        writers.insert_if_absent(spark, path, batch, ["k"], ["pos"], "p", columns=["k", "v"])
    assert values(spark.read.parquet(path)) == [("a", 1), ("b", 2)]


CHANGES = "k string, v long, _seq long, _op string"


def test_delete_insert_keeps_other_keys_and_duplicates(spark, scratch):
    path = f"{scratch}/gold"
    writers.write_table(table(spark, [("a", 1, "x"), ("b", 2, "x")]), path, "p")
    batch = table(spark, [("b", 5, "x"), ("c", 6, "x")])
    for _ in range(2):
        writers.delete_insert(spark, path, batch, ["k"], "p")
    assert values(spark.read.parquet(path)) == [("a", 1), ("b", 5), ("c", 6)]

    path2 = f"{scratch}/gold2"
    writers.write_table(table(spark, [("a", 1, "x")]), path2, "p")
    writers.delete_insert(spark, path2, table(spark, [("a", 2, "x"), ("a", 3, "x")]), ["k"], "p")
    assert values(spark.read.parquet(path2)) == [("a", 2), ("a", 3)]


def test_untouched_partitions_keep_their_files(spark, scratch):
    path = f"{scratch}/parts"
    writers.write_table(table(spark, [("a", 1, "x"), ("b", 2, "y")]), path, "p")
    import glob
    import os
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/p=y/*.parquet")}
    writers.delete_insert(spark, path, table(spark, [("a", 7, "x")]), ["k"], "p")
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/p=y/*.parquet")}
    assert before == after


def test_write_table_drops_partitions_the_new_rows_lack(spark, scratch):
    from pluvio.operators import writers

    path = scratch + "/whole"
    writers.write_table(spark.createDataFrame([(1, "a"), (2, "b")], "x int, part string"), path, "part")
    writers.write_table(spark.createDataFrame([(3, "a")], "x int, part string"), path, "part")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, "a")]


def test_empty_partitioned_table_can_be_read_and_filled(spark, scratch):
    path = f"{scratch}/empty"
    writers.write_table(table(spark, []), path, "p")
    assert values(spark.read.parquet(path)) == []
    writers.delete_insert(spark, path, table(spark, [("a", 1, "x")]), ["k"], "p")
    assert values(spark.read.parquet(path)) == [("a", 1)]


def test_delete_insert_empties_a_partition_left_without_rows(spark, scratch):
    path = f"{scratch}/emptied"
    writers.write_table(table(spark, [("a", 1, "x"), ("b", 2, "y")]), path, "p")
    writers.delete_insert(spark, path, table(spark, []), ["k"], "p", replaced=table(spark, [("a", None, "x")]))
    assert values(spark.read.parquet(path)) == [("b", 2)]


def test_partitioned_write_makes_few_files(spark, scratch):
    rows = spark.range(4000).selectExpr("cast(id as string) k", "id v", "cast(id % 3 as string) p").repartition(16)
    writers.write_table(rows, f"{scratch}/few", "p")
    assert len(spark.read.parquet(f"{scratch}/few").inputFiles()) == 3


def test_failed_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/kept"
    writers.write_table(table(spark, [("a", 1, "x")]), path, "p")
    broken = table(spark, [("b", 2, "x")]).withColumn("v", F.raise_error(F.lit("no")).cast("long"))
    with pytest.raises(Exception, match="no"):
        writers.write_table(broken, path, "p")
    assert values(spark.read.parquet(path)) == [("a", 1)]
