"""Per-gauge state and timer jobs over the typed readings in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.stateful import (
    event_deadlines,
    inactivity_alerts,
    jump_alerts,
    processing_deadlines,
    ttl_values,
)
from tidemark.plans.common import counted_readings, readings

KEY = ["sensor_id"]


def jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose level differs by more than 10 from the gauge's previous
    reading (the first compared with 0)."""
    df = counted_readings(spark, data_dir).select("seq", "sensor_id", "vc")
    return jump_alerts(df, KEY, "seq", "vc", 10, 0).select("seq", "sensor_id", "vc", "previous")


def _ttl(spark: SparkSession, data_dir: str, renew_on_read: bool) -> DataFrame:
    df = counted_readings(spark, data_dir).select("seq", "sensor_id", "vc", "arrived_at")
    out = ttl_values(df, KEY, "seq", "arrived_at", "vc", 10, 5, renew_on_read=renew_on_read)
    return out.select("seq", "sensor_id", "vc", "stored")


def ttl_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gauge's last stored high level (> 10) before each reading; it expires
    5 s of arrival time after its last read or write."""
    return _ttl(spark, data_dir, True)


def ttl_write_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`ttl_last_value`, but only writes renew the value."""
    return _ttl(spark, data_dir, False)


def event_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time timers 5 s after each reading, fired by the 3 s watermark."""
    df = readings(spark, data_dir).where(F.col("ts").isNotNull()).select("seq", "sensor_id", "ts")
    out = event_deadlines(df, KEY, "seq", "ts", 5, 3)
    return out.select("sensor_id", F.timestamp_seconds("deadline").alias("deadline"), "fired_after")


def processing_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing-time timers 5 s after each arrival, one per distinct instant."""
    return processing_deadlines(readings(spark, data_dir), KEY, "arrived_at", 5)


def inactivity_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for gauges silent for 5 s after a reading; the next reading cancels."""
    df = readings(spark, data_dir).select("seq", "sensor_id", "arrived_at")
    return inactivity_alerts(df, KEY, "seq", "arrived_at", 5)


JUMP_ALERT_SQL = """
    SELECT seq, sensor_id, vc, previous FROM (
      SELECT seq, sensor_id, vc,
             coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY seq), 0) AS previous
      FROM gauge_readings WHERE vc IS NOT NULL)
    WHERE abs(vc - previous) > 10
"""

TTL_WRITE_ONLY_SQL = """
    WITH r AS (SELECT seq, sensor_id, vc, epoch_us(arrived_at) AS t FROM gauge_readings WHERE vc IS NOT NULL),
    w AS (SELECT *, max(CASE WHEN vc > 10 THEN struct_pack(o := seq, t := t, v := vc) END)
                  OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lw
          FROM r)
    SELECT seq, sensor_id, vc, CASE WHEN t - lw.t < 5000000 THEN lw.v END AS stored FROM w
"""

TTL_LAST_VALUE_SQL = """
    WITH r AS (SELECT seq, sensor_id, vc, epoch_us(arrived_at) AS t FROM gauge_readings WHERE vc IS NOT NULL),
    g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY sensor_id ORDER BY seq) IS NULL
                          OR t - lag(t) OVER (PARTITION BY sensor_id ORDER BY seq) >= 5000000
                    THEN seq END AS brk FROM r),
    w AS (SELECT *,
                 max(CASE WHEN vc > 10 THEN struct_pack(o := seq, v := vc) END)
                   OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lw,
                 max(brk) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS since
          FROM g)
    SELECT seq, sensor_id, vc, CASE WHEN lw.o >= since THEN lw.v END AS stored FROM w
"""

PROCESSING_DEADLINE_SQL = """
    SELECT sensor_id, arrived_at + INTERVAL 5 SECOND AS fire_at, count(*) AS n
    FROM gauge_readings GROUP BY 1, 2
"""

INACTIVITY_ALERT_SQL = """
    SELECT sensor_id, seq, arrived_at + INTERVAL 5 SECOND AS deadline FROM (
      SELECT *, lead(arrived_at) OVER (PARTITION BY sensor_id ORDER BY seq) AS nxt FROM gauge_readings)
    WHERE nxt IS NULL OR nxt >= arrived_at + INTERVAL 5 SECOND
"""

EVENT_DEADLINE_SQL = """
    WITH r AS (SELECT seq, sensor_id, ts FROM gauge_readings WHERE ts IS NOT NULL),
    w AS (SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 3 AS wm FROM r),
    t AS (SELECT DISTINCT ts + 5 AS d FROM r),
    f AS (SELECT t.d, (SELECT min(seq) FROM w WHERE w.wm > t.d) AS fire FROM t),
    x AS (SELECT r.sensor_id, r.ts + 5 AS d, r.seq, f.fire FROM r JOIN f ON r.ts + 5 = f.d)
    SELECT DISTINCT sensor_id, to_timestamp(d) AS deadline,
           CASE WHEN fire IS NULL THEN NULL WHEN seq <= fire THEN fire ELSE seq END AS fired_after
    FROM x
"""
