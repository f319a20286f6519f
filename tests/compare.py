"""Compare a Spark result with rows from an independent SQL statement, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from civic_metrics.schemas import SOURCE_TABLES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, folder: str, float_tol: float = 1e-6) -> None:
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], \
        f"columns differ: {spark_df.columns} vs {cols}"
    actual = normalise([tuple(r) for r in spark_df.collect()])
    expected = normalise(expected)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), f"{a} != {e}"
            else:
                assert x == y, f"{a} != {e}"
