"""Processing-time (landing or arrival time) window and session jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import (
    sessions,
    window_aggregate,
    window_aggregate_by_offset,
    window_contents,
    window_reduce,
)
from tidemark.plans.common import VALID_GAUGE_LINES_SQL, parsed_gauge_lines, readings

WINDOW_S = 10


def processing_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gauge's 10 s landing-time window folded into one reading: summed
    level, and the event time of the window's last line."""
    return window_reduce(
        parsed_gauge_lines(spark, data_dir), ["sensor_id"], "landed_at", WINDOW_S, "vc", "line_id", "ts"
    )


def processing_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge and 10 s landing-time window: bounds, true line count, level sum."""
    return window_aggregate(
        parsed_gauge_lines(spark, data_dir),
        ["sensor_id"],
        "landed_at",
        WINDOW_S,
        [F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")],
    )


def processing_window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge and 10 s landing-time window: bounds, count and every reading."""
    return window_contents(
        parsed_gauge_lines(spark, data_dir), ["sensor_id"], "landed_at", WINDOW_S, "line_id", ["ts", "vc"]
    )


def sliding_processing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per gauge in 10 s arrival-time windows sliding every 2 s."""
    return window_aggregate_by_offset(
        readings(spark, data_dir), ["sensor_id"], "arrived_at", WINDOW_S,
        [F.count(F.lit(1)).alias("n")], slide_s=2,
    )


def processing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge, arrival-time sessions closed by a gap of more than 5 s."""
    return sessions(
        readings(spark, data_dir).select("seq", "sensor_id", "vc", "arrived_at"),
        ["sensor_id"],
        "arrived_at",
        5,
        ["seq"],
        [F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")],
    )


_PT_WINDOW_SQL = f"""
    SELECT *, epoch_us(landed_at) - (epoch_us(landed_at) % 10000000) AS ws
    FROM ({VALID_GAUGE_LINES_SQL})
"""

PROCESSING_WINDOW_REDUCE_SQL = f"""
    SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
           arg_max(ts, line_id) AS ts, CAST(sum(vc) AS BIGINT) AS vc_sum
    FROM ({_PT_WINDOW_SQL}) GROUP BY sensor_id, ws
"""

PROCESSING_WINDOW_SUM_SQL = f"""
    SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
           count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
    FROM ({_PT_WINDOW_SQL}) GROUP BY sensor_id, ws
"""

PROCESSING_WINDOW_CONTENTS_SQL = f"""
    SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
           count(*) AS n,
           list(struct_pack(line_id := line_id, ts := ts, vc := vc) ORDER BY line_id) AS readings
    FROM ({_PT_WINDOW_SQL}) GROUP BY sensor_id, ws
"""

SLIDING_PROCESSING_COUNTS_SQL = """
    WITH r AS (SELECT sensor_id, epoch_us(arrived_at) AS t FROM gauge_readings),
    w AS (SELECT sensor_id, t - (t % 2000000) - k * 2000000 AS ws
          FROM r, range(5) AS k(k))
    SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
           count(*) AS n
    FROM w GROUP BY sensor_id, ws
"""

PROCESSING_SESSIONS_SQL = """
    WITH r AS (SELECT sensor_id, seq, vc, epoch_us(arrived_at) AS t FROM gauge_readings),
    f AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY sensor_id ORDER BY t, seq) IS NULL
                          OR t - lag(t) OVER (PARTITION BY sensor_id ORDER BY t, seq) > 5000000
                     THEN 1 ELSE 0 END AS brk FROM r),
    s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY t, seq) AS sid FROM f)
    SELECT sensor_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 5000000) AS session_end,
           count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
    FROM s GROUP BY sensor_id, sid
"""
