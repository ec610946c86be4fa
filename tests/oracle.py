"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "gauge_lines",
    "gauge_readings",
    "pump_lines",
    "tick_lines",
    "shift_notes",
    "station_tags",
    "station_visits",
)

_EPOCH = dt.datetime(1970, 1, 1)


def canon(value):
    """A hashable, engine-neutral form of a result value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        delta = value - _EPOCH
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(value, dict):
        # struct fields keep their declared order
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        if hasattr(value, "asDict"):
            return tuple(canon(v) for v in value)
        return tuple(canon(v) for v in value)
    if hasattr(value, "tolist"):
        return canon(value.tolist())
    return value


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    return cols, rows


def compare(df, sql: str, data_dir: str, limit_report: int = 5) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (column order by name)."""
    spark_cols = df.columns
    got = Counter(tuple(canon(v) for v in row) for row in df.collect())
    cols, rows = duckdb_rows(sql, data_dir)
    index = {c: i for i, c in enumerate(cols)}
    missing = [c for c in spark_cols if c not in index]
    if missing:
        return False, f"columns missing from SQL: {missing}"
    want = Counter(tuple(canon(r[index[c]]) for c in spark_cols) for r in rows)
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).elements())[:limit_report]
    lost = list((want - got).elements())[:limit_report]
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"only in spark: {extra}; only in sql: {lost}"
    )
