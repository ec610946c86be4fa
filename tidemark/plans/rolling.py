"""Per-gauge rolling jobs in arrival (``seq``) order over the typed readings.

Readings with a null level are skipped as if absent. Every job emits one row per
counted reading, and all of them run on hot-key-safe prefix scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.rolling import (
    rolling,
    rolling_max_by as max_by_scan,
    running_histogram as histogram_scan,
    running_top_k,
)
from tidemark.operators.windows import count_sliding as count_sliding_op
from tidemark.operators.windows import count_tumbling as count_tumbling_op
from tidemark.plans.common import counted_readings, readings

KEY = ["sensor_id"]
ORDER = ["seq"]


def _rolled(spark: SparkSession, data_dir: str) -> DataFrame:
    df = counted_readings(spark, data_dir).select("seq", "sensor_id", "ts", "vc")
    return rolling(df, KEY, ORDER, "vc", first_cols=["ts"])


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level sum per gauge; ``ts`` is kept from the gauge's first reading."""
    return _rolled(spark, data_dir).select("seq", "sensor_id", F.col("first_ts").alias("ts"), "vc_sum")


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level sum per gauge, carrying the latest reading's own ``ts``."""
    df = counted_readings(spark, data_dir).select("seq", "sensor_id", "ts", "vc")
    return rolling(df, KEY, ORDER, "vc").select("seq", "sensor_id", "ts", "vc_sum")


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum level per gauge; ``ts`` from the gauge's first reading."""
    return _rolled(spark, data_dir).select("seq", "sensor_id", F.col("first_ts").alias("ts"), "vc_max")


def running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean level per gauge."""
    df = counted_readings(spark, data_dir).select("seq", "sensor_id", "vc")
    out = rolling(df, KEY, ORDER, "vc")
    return out.select("seq", "sensor_id", (F.col("vc_sum") / F.col("vc_count")).alias("vc_avg"))


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the gauge's reading with the highest level so far
    (earliest wins ties)."""
    df = counted_readings(spark, data_dir).select("seq", "sensor_id", "ts", "vc")
    out = max_by_scan(df, KEY, "seq", "vc", ["ts"])
    return out.select("seq", "sensor_id", "max_seq", F.col("max_ts").alias("ts"), F.col("max_vc").alias("vc"))


def running_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the gauge's three highest levels so far, duplicates kept."""
    df = counted_readings(spark, data_dir).select("seq", "sensor_id", "vc")
    return running_top_k(df, KEY, "seq", "vc", 3).select("seq", "sensor_id", "top")


def running_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the gauge's full histogram of levels so far."""
    df = counted_readings(spark, data_dir).select("seq", "sensor_id", "vc")
    return histogram_scan(
        df, KEY, "seq", "vc",
        "seq bigint, sensor_id string, histogram map<int,bigint>",
        ["seq", "sensor_id"],
    )


def level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of readings per gauge and level."""
    return counted_readings(spark, data_dir).groupBy("sensor_id", "vc").agg(F.count(F.lit(1)).alias("n"))


def count_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge, level sums over blocks of 5 consecutive readings."""
    df = counted_readings(spark, data_dir).select("seq", "sensor_id", "vc")
    return count_tumbling_op(df, KEY, "seq", "vc", 5)


def count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge, on every 2nd reading, the level sum of the last 5 readings."""
    df = counted_readings(spark, data_dir).select("seq", "sensor_id", "vc")
    return count_sliding_op(df, KEY, "seq", "vc", 5, 2)


_COUNTED = "(SELECT * FROM gauge_readings WHERE vc IS NOT NULL)"
_RUN = "(PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

ROLLING_SUM_SQL = f"""
    SELECT seq, sensor_id, first_value(ts) OVER {_RUN} AS ts, CAST(sum(vc) OVER {_RUN} AS BIGINT) AS vc_sum
    FROM {_COUNTED}
"""
ROLLING_REDUCE_SQL = f"""
    SELECT seq, sensor_id, ts, CAST(sum(vc) OVER {_RUN} AS BIGINT) AS vc_sum FROM {_COUNTED}
"""
ROLLING_MAX_SQL = f"""
    SELECT seq, sensor_id, first_value(ts) OVER {_RUN} AS ts, max(vc) OVER {_RUN} AS vc_max FROM {_COUNTED}
"""
RUNNING_AVG_SQL = f"""
    SELECT seq, sensor_id, CAST(sum(vc) OVER {_RUN} AS DOUBLE) / count(vc) OVER {_RUN} AS vc_avg FROM {_COUNTED}
"""
ROLLING_MAX_BY_SQL = f"""
    SELECT seq, sensor_id, b.s AS max_seq, b.t AS ts, b.v AS vc FROM (
      SELECT seq, sensor_id,
             max(struct_pack(v := vc, ns := -seq, s := seq, t := ts)) OVER {_RUN} AS b
      FROM {_COUNTED})
"""
LEVEL_HISTOGRAM_SQL = """
    SELECT sensor_id, vc, count(*) AS n FROM gauge_readings WHERE vc IS NOT NULL GROUP BY 1, 2
"""
COUNT_TUMBLING_SQL = f"""
    SELECT sensor_id, CAST(b AS BIGINT) AS block, min(seq) AS first_seq, max(seq) AS last_seq,
           CAST(sum(vc) AS BIGINT) AS vc_sum
    FROM (SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 5 + 1 AS b
          FROM {_COUNTED})
    GROUP BY sensor_id, b HAVING count(*) = 5
"""
COUNT_SLIDING_SQL = f"""
    SELECT sensor_id, seq, CAST(least(p, 5) AS INTEGER) AS n, CAST(s AS BIGINT) AS vc_sum
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS p,
                 sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
          FROM {_COUNTED})
    WHERE p % 2 = 0
"""
RUNNING_TOP3_SQL = f"""
    SELECT seq, sensor_id,
           list_slice(list_reverse(list_sort(list(vc) OVER {_RUN})), 1, 3) AS top
    FROM {_COUNTED}
"""

__all__ = ["readings"]
