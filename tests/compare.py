"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v)))
                 for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-9) -> int:
    """Assert the Spark result equals the SQL result as multisets of rows."""
    cols, expected = duck_rows(sql, folder)
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp_rows = [tuple(_norm(v) for v in r) for r in expected]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    got_rows.sort(key=_key)
    exp_rows.sort(key=_key)
    for g, e in zip(got_rows, exp_rows):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            assert _close(a, b, rel), (g, e)
    return len(got_rows)
