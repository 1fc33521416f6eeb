"""Small helpers for comparing DataFrames with expected rows."""

from __future__ import annotations

import math

import duckdb


def rows(df, order=None) -> list[tuple]:
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t)) if order is None else out


def close(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def same_rows(actual: list[tuple], expected: list[tuple], tol=1e-6) -> bool:
    if len(actual) != len(expected):
        return False
    return all(len(x) == len(y) and all(close(a, b, tol) for a, b in zip(x, y))
               for x, y in zip(actual, expected))


def duck(root: str, sql: str, names=("observations", "obs_changes", "feed_polls", "stations")) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{root}/{n}.parquet')")
    result = con.execute(sql).fetchall()
    out = []
    for r in result:
        out.append(tuple(_plain(x) for x in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _plain(x):
    import datetime as dt
    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return x
