"""Snapshot slices cover every value exactly once, nulls included (no database needed)."""

from __future__ import annotations

import datetime as dt

import duckdb

from pluvio.sources.jdbc import slice_predicates


def test_slices_partition_numbers_and_nulls():
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT CASE WHEN i % 7 = 0 THEN NULL ELSE i / 3.0 END AS c "
                "FROM range(1000) r(i)")
    lo, hi = con.execute("SELECT min(c), max(c) FROM t").fetchone()
    counts = [con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0]
              for p in slice_predicates(lo, hi, "c", 7)]
    assert sum(counts) == 1000


def test_slices_partition_timestamps():
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT TIMESTAMP '2024-01-01' + INTERVAL (i * 37) MINUTE AS c "
                "FROM range(500) r(i) UNION ALL SELECT NULL")
    lo, hi = con.execute("SELECT min(c), max(c) FROM t").fetchone()
    assert isinstance(lo, dt.datetime)
    counts = [con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0]
              for p in slice_predicates(lo, hi, "c", 5)]
    assert sum(counts) == 501 and all(c > 0 for c in counts)
