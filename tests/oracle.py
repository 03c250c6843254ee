"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["access_lines", "request_events", "incidents", "route_catalog"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Collect a Spark DataFrame with timestamps as naive UTC datetimes."""
    spark = df.sparkSession
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = [tuple(r) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    return df.columns, rows


def assert_same_rows(df, tables_dir: str, sql: str, digits: int = 6, ordered: bool = False) -> None:
    """The Spark result and the SQL result hold the same rows (as a multiset, or in order)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(v, digits) for v in r) for r in s_rows]
    d = [tuple(_norm(v, digits) for v in r) for r in d_rows]
    if ordered:
        assert s == d, [(a, b) for a, b in zip(s, d) if a != b][:5]
    else:
        cs, cd = Counter(s), Counter(d)
        only_s = list((cs - cd).items())[:5]
        only_d = list((cd - cs).items())[:5]
        assert cs == cd, f"only in Spark: {only_s}; only in SQL: {only_d}"
