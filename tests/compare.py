"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    return v


def rows_of(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same(spark_rows, duck_rows, columns, digits=9):
    a = sorted((tuple(norm(r[c], digits) for c in columns) for r in spark_rows), key=repr)
    b = sorted((tuple(norm(r[c], digits) for c in columns) for r in duck_rows), key=repr)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark  {x}\n duckdb {y}"


def check(df, base, sql, digits=9):
    cols, want = duck(base, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    assert_same(rows_of(df), want, cols, digits)
