"""Compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["customers", "subscriptions", "marketing_touchpoints", "revenue_events", "plan_prices"]


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, key_len=None, ordered=False):
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    if not ordered:
        if key_len:
            spark_rows = sorted(spark_rows, key=lambda r: _key(r[:key_len]))
            duck_rows = sorted(duck_rows, key=lambda r: _key(r[:key_len]))
        else:
            spark_rows = sorted(spark_rows, key=_key)
            duck_rows = sorted(duck_rows, key=_key)
    for a, b in zip(spark_rows, duck_rows):
        assert len(a) == len(b), (a, b)
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)


DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DATE": "date",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def duck_types(con, sql):
    out = []
    for name, kind, *_ in con.execute(f"DESCRIBE {sql}").fetchall():
        if kind.startswith("DECIMAL"):
            out.append((name, kind.lower().replace(" ", "")))
        else:
            out.append((name, DUCK_TO_SPARK.get(kind, kind)))
    return out


def assert_matches_sql(df, sql, base, key_len=None, ordered=False):
    con = duck_for(base)
    assert duck_types(con, sql) == df.dtypes, (duck_types(con, sql), df.dtypes)
    duck_rows = rows_of_duck(con, sql)
    names = [d[0] for d in con.description]
    assert names == df.columns, (names, df.columns)
    assert_same_rows(rows_of_spark(df), duck_rows, key_len=key_len, ordered=ordered)
