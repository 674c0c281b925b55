"""Multiset comparison of a Spark result with a DuckDB result, exact up to representation."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "device_events", "landing_lines", "quiz_files", "quality_rules", "name_records",
    "amounts_expected", "amounts_actual",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, canon(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(canon(x) for x in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, expected = duck_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    actual = spark_rows(spark_df)
    if actual == expected:
        return None
    missing = list((expected - actual).elements())[:3]
    extra = list((actual - expected).elements())[:3]
    return (
        f"{sum(actual.values())} rows vs {sum(expected.values())} expected; "
        f"missing e.g. {missing}; unexpected e.g. {extra}"
    )
