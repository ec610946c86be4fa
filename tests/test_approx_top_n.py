"""The bounded-error top-N per window keeps its stated error bound."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from tidemark.operators.ranking import approx_window_top_n

EXACT_COUNTS_SQL = """
    WITH r AS (SELECT ts, vc FROM read_parquet('{path}') WHERE ts IS NOT NULL AND vc IS NOT NULL),
    w AS (SELECT ts - (ts % 5 + 5) % 5 AS ws, vc FROM r
          UNION ALL SELECT ts - (ts % 5 + 5) % 5 - 5, vc FROM r)
    SELECT ws, vc, count(*) AS c FROM w GROUP BY ws, vc
"""


def test_counts_stay_within_the_bound(spark, sf001):
    k = 3
    path = os.path.join(sf001, "gauge_readings.parquet")
    df = spark.read.parquet(path).where("ts IS NOT NULL AND vc IS NOT NULL").withColumn("et", F.timestamp_seconds("ts"))
    # several tasks, so summaries are built per task and then merged
    df = df.repartition(6, "seq")
    got = approx_window_top_n(df, "et", "vc", "10 seconds", "5 seconds", 2, k=k).select(
        F.unix_seconds("window_start").alias("ws"), "rank", "vc", "n"
    ).collect()
    exact: dict[int, dict[int, int]] = {}
    for ws, vc, c in duckdb.sql(EXACT_COUNTS_SQL.format(path=path)).fetchall():
        exact.setdefault(ws, {})[vc] = c
    by_window: dict[int, list] = {}
    for r in got:
        by_window.setdefault(r["ws"], []).append(r)
    assert set(by_window) == set(exact)
    for ws, rows in by_window.items():
        counts = exact[ws]
        total = sum(counts.values())
        err = total / (k + 1)
        top = sorted(counts.values(), reverse=True)
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(2, len(counts))
        for i, r in enumerate(rows):
            c = counts[r["vc"]]
            assert c - err <= r["n"] <= c
            assert c >= top[i] - 2 * err
        assert all((a["n"], -a["vc"]) >= (b["n"], -b["vc"]) for a, b in zip(rows, rows[1:]))


def test_exact_when_the_summary_is_large(spark):
    rows = [(t, v) for t, v in [(0, 1), (1, 1), (2, 2), (3, 2), (4, 2), (6, 3), (12, 3), (13, 3)]]
    df = spark.createDataFrame(rows, "ts bigint, vc int").withColumn("et", F.timestamp_seconds("ts"))
    got = approx_window_top_n(df, "et", "vc", "10 seconds", "5 seconds", 2).select(
        F.unix_seconds("window_start").alias("ws"), "rank", "vc", "n"
    ).collect()
    assert sorted(tuple(r) for r in got) == [
        (-5, 1, 2, 3), (-5, 2, 1, 2),
        (0, 1, 2, 3), (0, 2, 1, 2),
        (5, 1, 3, 3),
        (10, 1, 3, 2),
    ]
