"""Event-time window jobs over the gauge feeds, with and without late data.

Watermark-driven jobs take the raw gauge lines in arrival (``line_id``) order;
each line meets the watermark of the lines before it (see
:mod:`tidemark.operators.lateness`). Plain window aggregates take every typed
reading regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import java_mod
from tidemark.operators.lateness import (
    TOO_LATE,
    class_counts,
    classify,
    kept_window_contents,
    watermark_seconds,
    window_firings,
)
from tidemark.operators.ranking import approx_window_top_n as approx_top_n
from tidemark.operators.ranking import window_top_n as exact_top_n
from tidemark.operators.windows import window_aggregate
from tidemark.operators.scan import add_chunks, chunk_splits
from tidemark.plans.common import (
    VALID_GAUGE_LINES_SQL,
    VALID_TICKS_SQL,
    gauge_lines,
    parsed_gauge_lines,
    readings,
    ticks,
)
from tidemark.sources.outputs import land_outputs

WINDOW_S = 10
DELAY_S = 3
LATENESS_S = 2


def _classified_lines(spark: SparkSession, data_dir: str, delay_s: int, lateness_s: int) -> DataFrame:
    # chunk the arrival order at cut points of the raw line ids: a scan of one
    # column, where cutting the parsed lines would parse every line once more
    splits = chunk_splits(gauge_lines(spark, data_dir).select("line_id"), "line_id")
    lines = add_chunks(parsed_gauge_lines(spark, data_dir), "line_id", splits=splits)
    with_wm = watermark_seconds(lines, "ts", ["line_id"], delay_s)
    return classify(with_wm, "ts", WINDOW_S, lateness_s)


def monotonic_window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge, 10 s event-time windows with no tolerance for disorder: the
    lines each window kept, in arrival order."""
    classified = _classified_lines(spark, data_dir, 0, 0)
    return kept_window_contents(classified, ["sensor_id"], "line_id", ["ts", "vc"], WINDOW_S)


def bounded_delay_window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`monotonic_window_contents` with windows waiting 3 s for disorder."""
    classified = _classified_lines(spark, data_dir, DELAY_S, 0)
    return kept_window_contents(classified, ["sensor_id"], "line_id", ["ts", "vc"], WINDOW_S)


def late_window_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firing of the 10 s per-gauge windows with a 3 s delay and 2 s of
    allowed lateness, re-firings included."""
    classified = _classified_lines(spark, data_dir, DELAY_S, LATENESS_S)
    fired = window_firings(classified, ["sensor_id"], "line_id", "vc")
    return fired.withColumnRenamed("ids", "line_ids")


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output: lines too late for their window even with lateness. Each
    class of lines is written to an output of its own."""
    classified = _classified_lines(spark, data_dir, DELAY_S, LATENESS_S)
    landed = land_outputs(classified, "lateness_class", "late-rows")
    return landed.where(F.col("lateness_class") == TOO_LATE).select(
        "line_id",
        "sensor_id",
        "ts",
        "vc",
        F.timestamp_seconds("window_start_s").alias("window_start"),
        F.timestamp_seconds("wm_s").alias("wm"),
    )


def late_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge and window: on-time, re-firing and too-late line counts."""
    classified = _classified_lines(spark, data_dir, DELAY_S, LATENESS_S)
    return class_counts(classified, ["sensor_id"])


def watermark_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reading with an event time, the watermark (3 s delay) it met."""
    timed = readings(spark, data_dir).where(F.col("ts").isNotNull()).select("seq", "sensor_id", "ts")
    with_wm = watermark_seconds(timed, "ts", ["seq"], DELAY_S)
    return with_wm.select(
        "seq",
        "sensor_id",
        F.timestamp_seconds("ts").alias("et"),
        F.timestamp_seconds("wm_s").alias("wm"),
    )


def _timed_readings(spark: SparkSession, data_dir: str, need_vc: bool = True) -> DataFrame:
    df = readings(spark, data_dir).where(F.col("ts").isNotNull())
    if need_vc:
        df = df.where(F.col("vc").isNotNull())
    return df.withColumn("et", F.timestamp_seconds("ts"))


def tumbling_event_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and level sum per gauge in 10 s event-time tumbling windows."""
    return window_aggregate(
        _timed_readings(spark, data_dir),
        ["sensor_id"],
        "et",
        WINDOW_S,
        [F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")],
    )


def sliding_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per level value in 10 s windows sliding every 5 s."""
    return window_aggregate(
        _timed_readings(spark, data_dir), ["vc"], "et", WINDOW_S, [F.count(F.lit(1)).alias("n")], slide_s=5
    )


def sliding_all_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings in 10 s windows sliding every 5 s, with no key."""
    return window_aggregate(
        _timed_readings(spark, data_dir, need_vc=False), [], "et", WINDOW_S,
        [F.count(F.lit(1)).alias("n")], slide_s=5,
    )


def hourly_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge and event-time hour: count and level min, max, sum and mean."""
    vc = F.col("vc")
    out = window_aggregate(
        _timed_readings(spark, data_dir, need_vc=False),
        ["sensor_id"],
        "et",
        3600,
        [
            F.count(F.lit(1)).alias("n"),
            F.count(vc).alias("n_vc"),
            F.min(vc).alias("vc_min"),
            F.max(vc).alias("vc_max"),
            F.sum(vc.cast("bigint")).alias("vc_sum"),
        ],
        with_end=False,
    )
    return out.withColumn("vc_avg", F.col("vc_sum") / F.col("n_vc"))


def parity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter ticks keyed by parity (sign kept) in 10 s windows of their own
    value as event time, dropping ticks behind the watermark."""
    t = ticks(spark, data_dir)
    with_wm = watermark_seconds(t, "tick", ["line_id"], 0)
    classified = classify(with_wm, "tick", WINDOW_S, 0).where(F.col("lateness_class") != TOO_LATE)
    keyed = classified.withColumn("parity", java_mod(F.col("tick"), 2).cast("int"))
    out = keyed.groupBy("parity", "window_start_s").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("line_id", "tick"))).alias("_t"),
    )
    return out.select(
        "parity",
        F.timestamp_seconds("window_start_s").alias("window_start"),
        F.timestamp_seconds(F.col("window_start_s") + F.lit(WINDOW_S)).alias("window_end"),
        "n",
        F.transform("_t", lambda x: x["tick"]).alias("ticks"),
    )


def window_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most frequent levels per 10 s event-time window sliding every 5 s."""
    return exact_top_n(_timed_readings(spark, data_dir), "et", "vc", "10 seconds", "5 seconds", 2)


def approx_window_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ranking from bounded-error frequency summaries (error <= 0.1 %
    of each window's rows)."""
    return approx_top_n(_timed_readings(spark, data_dir), "et", "vc", "10 seconds", "5 seconds", 2, k=1000)


# --- reference SQL (DuckDB) ---

_WM_LINES_SQL = f"""
    SELECT *, max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wmax,
           ts - (ts % 10 + 10) % 10 AS ws
    FROM ({VALID_GAUGE_LINES_SQL})
"""


def _kept_contents_sql(delay: int) -> str:
    return f"""
    SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
           count(*) AS n,
           list(struct_pack(line_id := line_id, ts := ts, vc := vc) ORDER BY line_id) AS readings
    FROM ({_WM_LINES_SQL})
    WHERE wmax IS NULL OR wmax - {delay} < ws + 10
    GROUP BY sensor_id, ws
"""


MONOTONIC_WINDOW_CONTENTS_SQL = _kept_contents_sql(0)
BOUNDED_DELAY_WINDOW_CONTENTS_SQL = _kept_contents_sql(3)

_CLASSIFIED_SQL = f"""
    SELECT *, wmax - 3 AS wm,
           CASE WHEN wmax IS NULL OR wmax - 3 < ws + 10 THEN 'on_time'
                WHEN wmax - 3 < ws + 12 THEN 'refiring' ELSE 'too_late' END AS cls
    FROM ({_WM_LINES_SQL})
"""

LATE_ROWS_SQL = f"""
    SELECT line_id, sensor_id, ts, vc, to_timestamp(ws) AS window_start, to_timestamp(wm) AS wm
    FROM ({_CLASSIFIED_SQL}) WHERE cls = 'too_late'
"""

LATE_DATA_SUMMARY_SQL = f"""
    SELECT sensor_id, to_timestamp(ws) AS window_start,
           count(*) FILTER (WHERE cls = 'on_time') AS on_time,
           count(*) FILTER (WHERE cls = 'refiring') AS refiring,
           count(*) FILTER (WHERE cls = 'too_late') AS too_late
    FROM ({_CLASSIFIED_SQL}) GROUP BY sensor_id, ws
"""

LATE_WINDOW_FIRINGS_SQL = f"""
    WITH c AS ({_CLASSIFIED_SQL}),
    o AS (SELECT sensor_id, ws, count(*) AS n0, sum(vc) AS s0, list(line_id ORDER BY line_id) AS ids0
          FROM c WHERE cls = 'on_time' GROUP BY sensor_id, ws),
    r AS (SELECT sensor_id, ws, line_id,
                 row_number() OVER w AS firing,
                 sum(vc) OVER w AS s,
                 list(line_id) OVER w AS ids
          FROM c WHERE cls = 'refiring'
          WINDOW w AS (PARTITION BY sensor_id, ws ORDER BY line_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
    SELECT sensor_id, to_timestamp(ws) AS window_start, 0 AS firing, n0 AS n,
           CAST(s0 AS BIGINT) AS vc_sum, ids0 AS line_ids FROM o
    UNION ALL
    SELECT r.sensor_id, to_timestamp(r.ws), CAST(r.firing AS INTEGER), coalesce(o.n0, 0) + r.firing,
           CAST(coalesce(o.s0, 0) + r.s AS BIGINT),
           list_sort(list_concat(coalesce(o.ids0, []), r.ids))
    FROM r LEFT JOIN o ON r.sensor_id = o.sensor_id AND r.ws = o.ws
"""

WATERMARK_COLUMN_SQL = """
    SELECT seq, sensor_id, to_timestamp(ts) AS et,
           to_timestamp(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3) AS wm
    FROM gauge_readings WHERE ts IS NOT NULL
"""

TUMBLING_EVENT_SUM_SQL = """
    SELECT sensor_id, to_timestamp(ts - (ts % 10 + 10) % 10) AS window_start,
           to_timestamp(ts - (ts % 10 + 10) % 10 + 10) AS window_end,
           count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
    FROM gauge_readings WHERE ts IS NOT NULL AND vc IS NOT NULL
    GROUP BY 1, 2, 3
"""

_SLIDING_SQL = """
    SELECT r.*, s.ws FROM gauge_readings r,
    LATERAL (SELECT unnest([r.ts - (r.ts % 5 + 5) % 5, r.ts - (r.ts % 5 + 5) % 5 - 5]) AS ws) s
    WHERE r.ts IS NOT NULL
"""

SLIDING_EVENT_COUNTS_SQL = f"""
    SELECT vc, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS n
    FROM ({_SLIDING_SQL}) WHERE vc IS NOT NULL GROUP BY vc, ws
"""

SLIDING_ALL_COUNTS_SQL = f"""
    SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS n
    FROM ({_SLIDING_SQL}) GROUP BY ws
"""

WINDOW_TOP_N_SQL = f"""
    SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
           CAST(rank AS INTEGER) AS rank, vc, n
    FROM (SELECT ws, vc, n, row_number() OVER (PARTITION BY ws ORDER BY n DESC, vc ASC) AS rank
          FROM (SELECT ws, vc, count(*) AS n FROM ({_SLIDING_SQL}) WHERE vc IS NOT NULL GROUP BY ws, vc))
    WHERE rank <= 2
"""

HOURLY_SENSOR_SUMMARY_SQL = """
    SELECT sensor_id, to_timestamp(ts - (ts % 3600 + 3600) % 3600) AS window_start,
           count(*) AS n, count(vc) AS n_vc, min(vc) AS vc_min, max(vc) AS vc_max,
           CAST(sum(vc) AS BIGINT) AS vc_sum, sum(vc) / count(vc) AS vc_avg
    FROM gauge_readings WHERE ts IS NOT NULL GROUP BY 1, 2
"""

PARITY_WINDOWS_SQL = f"""
    SELECT parity, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
           count(*) AS n, list(tick ORDER BY line_id) AS ticks
    FROM (SELECT *, CAST(tick % 2 AS INTEGER) AS parity,
                 tick - (tick % 10 + 10) % 10 AS ws,
                 max(tick) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wmax
          FROM ({VALID_TICKS_SQL}))
    WHERE wmax IS NULL OR wmax < ws + 10
    GROUP BY parity, ws
"""
