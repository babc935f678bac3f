"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v), places)
    return v


def rows_of(spark_df, columns=None, places: int = 6):
    columns = columns or spark_df.columns
    return sorted((tuple(_norm(r[c], places) for c in columns) for r in spark_df.select(*columns).collect()),
                  key=repr)


def duck_rows(con, sql: str, columns=None, places: int = 6):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        cols = columns or names
        out.append(tuple(_norm(d[c], places) for c in cols))
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str, places: int = 6):
    cols = spark_df.columns
    got = rows_of(spark_df, cols, places)
    want = duck_rows(con, sql, cols, places)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
