"""Streaming jobs run over the landed tables until everything is processed.

Each function streams one or more tables of ``data_dir`` through the job in
:mod:`tidemark.streaming.jobs`, writing under a fresh folder of the shared
checkpoint root (``spark.checkpoint.dir``), and returns the job's final table as
a batch DataFrame.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.common import VALID_GAUGE_LINES_SQL, VALID_PUMP_LINES_SQL
from tidemark.plans.custom import StrokesSinceReading, jump_process
from tidemark.plans.words import WORD_COUNT_SQL
from tidemark.session import run_folder
from tidemark.sources.lines import PUMP_LINE, parse_lines
from tidemark.sources.tables import SCHEMAS, rate_micro_batch_source, read_table, read_table_stream, table_stream_path
from tidemark.streaming import (
    alarms,
    deadlines,
    folds,
    jobs,
    keyed,
    landing_windows,
    last_levels,
    late_joins,
    late_windows,
    per_gauge,
    timers,
    unusual_levels,
    uptime,
    watermarked,
)


def land_gauge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings landed by the streaming ingest of gauge lines."""
    paths = jobs.StreamPaths(run_folder(spark, "land-gauge-lines"))
    jobs.land_gauge_lines(spark, table_stream_path(data_dir, "gauge_lines"), paths)
    return jobs.landed_readings(spark, paths)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts maintained by the streaming job over the notes."""
    paths = jobs.StreamPaths(run_folder(spark, "word-counts"))
    jobs.count_words_stream(spark, table_stream_path(data_dir, "shift_notes"), paths)
    return jobs.word_counts_table(spark, paths)


def rolling_sum_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gauge totals maintained by the streaming job over the readings."""
    paths = jobs.StreamPaths(run_folder(spark, "gauge-totals"))
    jobs.gauge_totals_stream(spark, table_stream_path(data_dir, "gauge_readings"), paths)
    return jobs.gauge_totals_table(spark, paths)


def latest_gauge_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gauge's newest reading by event time, kept by the streaming job over gauge lines."""
    paths = jobs.StreamPaths(run_folder(spark, "latest-levels"))
    jobs.latest_levels_stream(spark, table_stream_path(data_dir, "gauge_lines"), paths)
    return jobs.latest_levels_table(spark, paths)


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts and warnings produced by the streaming alert job."""
    paths = jobs.StreamPaths(run_folder(spark, "alerts"))
    jobs.alert_stream(spark, table_stream_path(data_dir, "gauge_lines"), paths)
    return jobs.alert_tables(spark, paths)


def sustained_level_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms for gauges that stayed above level 10 for 5 s, with the time each cleared."""
    paths = jobs.StreamPaths(run_folder(spark, "sustained-alarms"))
    alarms.sustained_level_stream(spark, table_stream_path(data_dir, "gauge_readings"), paths)
    return alarms.sustained_level_alarms(spark, paths, ended=True)


def late_window_firings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firing of 10 s windows per gauge from streamed lines, with a 3 s delay and
    2 s of allowed lateness. Lines too late for that go to a table of their own."""
    paths = jobs.StreamPaths(run_folder(spark, "late-windows"))
    late_windows.late_windows_stream(spark, table_stream_path(data_dir, "gauge_lines"), paths)
    return late_windows.late_window_firings(spark, paths, ended=True)


def interval_join_late_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed gauge and pump lines of one gauge within 2 s, and each side's late rows."""
    paths = jobs.StreamPaths(run_folder(spark, "late-join"))
    late_joins.late_interval_join_stream(
        spark, table_stream_path(data_dir, "gauge_lines"), table_stream_path(data_dir, "pump_lines"), paths
    )
    return late_joins.late_interval_pairs(spark, paths, ended=True)


def event_deadline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timers 5 s after each streamed reading's event time, fired after the hour of
    arrivals whose watermark passes them."""
    paths = jobs.StreamPaths(run_folder(spark, "deadlines"))
    deadlines.event_deadlines_stream(spark, table_stream_path(data_dir, "gauge_readings"), paths)
    return deadlines.event_deadlines(spark, paths, ended=True)


def processing_window_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and level sums per gauge and 10 s of landing time, each written once."""
    paths = jobs.StreamPaths(run_folder(spark, "landing-windows"))
    landing_windows.landing_window_sums_stream(spark, table_stream_path(data_dir, "gauge_lines"), paths)
    return landing_windows.written_when_over(spark, paths, landing_windows.WINDOW_SCHEMA, ended=True)


def processing_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of arrival time per gauge, closed by a gap of more than 5 s, from streamed readings."""
    paths = jobs.StreamPaths(run_folder(spark, "landing-sessions"))
    landing_windows.landing_sessions_stream(spark, table_stream_path(data_dir, "gauge_readings"), paths)
    return landing_windows.written_when_over(spark, paths, landing_windows.SESSION_SCHEMA, ended=True)


def window_top_n_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two most frequent levels per sliding window from the streamed gauge lines,
    with lines dropped per window by the watermark (3 s delay) they met."""
    paths = jobs.StreamPaths(run_folder(spark, "top-levels"))
    watermarked.top_levels_stream(spark, table_stream_path(data_dir, "gauge_lines"), paths)
    return watermarked.top_levels_final(spark, paths)


def window_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed gauge and pump lines joined per gauge and 10 s window, rows behind
    the joint watermark dropped."""
    paths = jobs.StreamPaths(run_folder(spark, "window-join"))
    watermarked.window_join_stream(
        spark, table_stream_path(data_dir, "gauge_lines"), table_stream_path(data_dir, "pump_lines"), paths
    )
    return watermarked.window_join_pairs(spark, paths)


def custom_keyed_process_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-gauge user logic of the batch keyed process (level jumps of more
    than 10, state = the previous level) run on streamed readings, with the
    user's state checkpointed between micro-batches."""
    paths = jobs.StreamPaths(run_folder(spark, "keyed-process"))
    schema = "seq bigint, sensor_id string, vc int, previous int"
    stream = read_table_stream(spark, table_stream_path(data_dir, "gauge_readings"), SCHEMAS["gauge_readings"])
    counted = stream.where(F.col("vc").isNotNull()).select("seq", "sensor_id", "vc")
    keyed.run_keyed_process(counted, ["sensor_id"], "seq", jump_process, schema, paths)
    return keyed.keyed_process_output(spark, paths, schema)


#: Orders rows of one instant: readings before strokes, then the first to arrive.
TWO_INPUT_ORDER = ["input", "id"]


def strokes_since_readings(spark: SparkSession, readings_source: str, pumps_source: str, paths: jobs.StreamPaths) -> None:
    """Run :class:`StrokesSinceReading` over both feeds in event-time order. Rows may be two hours late."""
    readings = read_table_stream(spark, readings_source, SCHEMAS["gauge_readings"])
    lines = read_table_stream(spark, pumps_source, SCHEMAS["pump_lines"])
    pumps = parse_lines(lines, PUMP_LINE, keep=("line_id",)).where("_valid")

    def side(stream: DataFrame, name: str, number: str, amount: Column) -> DataFrame:
        micros = F.col("ts").cast("bigint") * 1_000_000
        return stream.select(
            "sensor_id", F.lit(name).alias("input"), F.col(number).alias("id"), amount.cast("int").alias("amount"),
            micros.alias("at"),
        )

    left = side(readings.where(F.col("ts").isNotNull()), "left", "seq", F.lit(None))
    right = side(pumps, "right", "line_id", F.col("n"))
    timers.run_co_process(
        left, right, ["sensor_id"], TWO_INPUT_ORDER, "at", StrokesSinceReading(), StrokesSinceReading.schema, 7200, paths
    )


def strokes_since_readings_output(spark: SparkSession, paths: jobs.StreamPaths) -> DataFrame:
    """All rows once both feeds are over."""
    logic = StrokesSinceReading()
    return timers.co_output(spark, paths, ["sensor_id"], TWO_INPUT_ORDER, "at", logic, logic.schema)


def custom_two_input_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """User logic over two streams with one state per gauge: the pump strokes since the
    gauge's previous reading by event time."""
    paths = jobs.StreamPaths(run_folder(spark, "two-inputs"))
    feeds = [table_stream_path(data_dir, table) for table in ("gauge_readings", "pump_lines")]
    strokes_since_readings(spark, *feeds, paths)
    return strokes_since_readings_output(spark, paths)


def running_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each streamed reading, how often its gauge has reported each level so far."""
    paths = jobs.StreamPaths(run_folder(spark, "histograms"))
    per_gauge.histograms_stream(spark, table_stream_path(data_dir, "gauge_readings"), paths)
    return per_gauge.histograms(spark, paths)


def count_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every second streamed reading of a gauge, the sum of its last five levels."""
    paths = jobs.StreamPaths(run_folder(spark, "count-windows"))
    per_gauge.count_windows_stream(spark, table_stream_path(data_dir, "gauge_readings"), paths)
    return per_gauge.count_windows(spark, paths)


def gauge_uptime_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each gauge sent lines no more than 5 s apart, from streamed lines."""
    paths = jobs.StreamPaths(run_folder(spark, "uptime"))
    uptime.uptime_stream(spark, table_stream_path(data_dir, "gauge_lines"), paths)
    return uptime.uptime_periods(spark, paths)


def level_percentile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed reading with the share of its gauge's earlier levels that were lower."""
    paths = jobs.StreamPaths(run_folder(spark, "percentiles"))
    unusual_levels.level_percentiles_stream(spark, table_stream_path(data_dir, "gauge_readings"), paths)
    return unusual_levels.level_percentiles(spark, paths)


def level_spikes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed reading with the median of its gauge's last five levels, and whether it is
    a spike: more than 10 away from that."""
    paths = jobs.StreamPaths(run_folder(spark, "spikes"))
    unusual_levels.level_spikes_stream(spark, table_stream_path(data_dir, "gauge_readings"), paths)
    return unusual_levels.level_spikes(spark, paths)


def pump_levels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed pump line with the water level last known for its gauge, or else the first to come."""
    paths = jobs.StreamPaths(run_folder(spark, "pump-levels"))
    feeds = [table_stream_path(data_dir, table) for table in ("gauge_lines", "pump_lines")]
    last_levels.pump_levels_stream(spark, *feeds, paths)
    return last_levels.pump_levels(spark, paths, ended=True)


def _folded_readings(spark: SparkSession, data_dir: str, name: str, cols: list[str], fold, schema: str) -> DataFrame:
    """Stream the readings with a level through a per-gauge fold in seq order."""
    paths = jobs.StreamPaths(run_folder(spark, name))
    stream = read_table_stream(spark, table_stream_path(data_dir, "gauge_readings"), SCHEMAS["gauge_readings"])
    counted = stream.where(F.col("vc").isNotNull()).select(*cols)
    keyed.run_keyed_process(counted, ["sensor_id"], "seq", fold, schema, paths)
    return keyed.keyed_process_output(spark, paths, schema)


def rolling_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running level sum per gauge, computed on streamed readings with the
    running total (and first ``ts``) as checkpointed per-gauge state."""
    return _folded_readings(
        spark, data_dir, "rolling-sum", ["seq", "sensor_id", "ts", "vc"], folds.rolling_sum_fold,
        "seq bigint, sensor_id string, ts bigint, vc_sum bigint",
    )


def running_top3_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest levels so far per gauge on streamed readings; the state
    is the current top three only."""
    return _folded_readings(
        spark, data_dir, "running-top3", ["seq", "sensor_id", "vc"], folds.top_k_fold(3),
        "seq bigint, sensor_id string, top array<int>",
    )


def ttl_last_value_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored high level with a 5 s read-and-write expiry on streamed
    readings; the state is the value and its last touch time."""
    return _folded_readings(
        spark, data_dir, "ttl-value", ["seq", "sensor_id", "vc", "arrived_at"], folds.ttl_value_fold,
        "seq bigint, sensor_id string, vc int, stored int",
    )


def ttl_write_only_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored high level with a 5 s expiry renewed by writes only, on
    streamed readings; the state is the value and its write time."""
    return _folded_readings(
        spark, data_dir, "ttl-write-only", ["seq", "sensor_id", "vc", "arrived_at"], folds.ttl_write_only_fold,
        "seq bigint, sensor_id string, vc int, stored int",
    )


def history_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station tags and crew visits streamed in and paired over all history;
    a busy station's tag rows are spread over four salts."""
    paths = jobs.StreamPaths(run_folder(spark, "history-join"))
    jobs.history_join_stream(
        spark,
        table_stream_path(data_dir, "station_tags"),
        table_stream_path(data_dir, "station_visits"),
        paths,
        salts=4,
    )
    return jobs.history_pairs(spark, paths)


#: Longest wait for the rate source's three micro-batches.
RATE_SOURCE_TIMEOUT_S = 300


def rate_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """A numbered, labelled stream with one row per gauge reading per batch,
    collected after a fixed number of micro-batches (a repeatable rate source)."""
    rows_per_batch = max(1, read_table(spark, data_dir, "gauge_readings").count() // 100)
    folder = run_folder(spark, "rate-source")
    stream = rate_micro_batch_source(spark, rows_per_batch)
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{folder}/rows")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .start()
    )
    deadline = time.monotonic() + RATE_SOURCE_TIMEOUT_S
    try:
        while True:
            progress = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
            if len(progress) >= 3:
                break
            if time.monotonic() > deadline:
                raise TimeoutError(f"rate source made {len(progress)} of 3 batches in {RATE_SOURCE_TIMEOUT_S} s")
            query.awaitTermination(0.5)
    finally:
        query.stop()
    return spark.read.parquet(f"{folder}/rows").select("index", "timestamp", "label")


LAND_GAUGE_STREAM_SQL = VALID_GAUGE_LINES_SQL

WORD_COUNT_STREAM_SQL = WORD_COUNT_SQL

LATEST_GAUGE_LEVELS_SQL = f"""
    SELECT sensor_id, ts, vc, line_id, landed_at FROM ({VALID_GAUGE_LINES_SQL})
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, line_id) = 1
"""

ROLLING_SUM_TABLE_SQL = """
    SELECT sensor_id, arg_min_null(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS n
    FROM gauge_readings WHERE vc IS NOT NULL GROUP BY sensor_id
"""

ALERT_STREAM_SQL = f"""
    WITH v AS ({VALID_GAUGE_LINES_SQL}),
    p AS (SELECT line_id, sensor_id, vc,
                 coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY line_id), 0) AS previous FROM v)
    SELECT 'jump' AS kind, line_id, sensor_id, vc, previous FROM p WHERE abs(vc - previous) > 10
    UNION ALL
    SELECT 'warning', line_id, sensor_id, vc, NULL FROM v WHERE vc > 10
"""

SUSTAINED_LEVEL_ALARM_SQL = """
    WITH r AS (SELECT sensor_id, seq, arrived_at, vc > 10 AS high,
                      lag(vc > 10) OVER (PARTITION BY sensor_id ORDER BY seq) AS before
               FROM gauge_readings WHERE vc IS NOT NULL),
    c AS (SELECT *, lead(arrived_at) OVER (PARTITION BY sensor_id ORDER BY seq) AS next_change
          FROM r WHERE high IS DISTINCT FROM before)
    SELECT sensor_id, seq, arrived_at + INTERVAL 5 SECOND AS raised_at, next_change AS cleared_at
    FROM c WHERE high AND (next_change IS NULL OR next_change >= arrived_at + INTERVAL 5 SECOND)
"""

EVENT_DEADLINE_STREAM_SQL = """
    WITH r AS (SELECT sensor_id, ts, ts + 5 AS deadline, date_trunc('hour', arrived_at) AS hour
               FROM gauge_readings WHERE ts IS NOT NULL),
    w AS (SELECT hour, max(max(ts)) OVER (ORDER BY hour) - 3 AS wm FROM r GROUP BY hour)
    SELECT DISTINCT sensor_id, to_timestamp(deadline) AS deadline,
           (SELECT min(w.hour) FROM w WHERE w.hour >= t.hour AND w.wm > t.deadline) AS fired_after
    FROM (SELECT DISTINCT sensor_id, deadline, hour FROM r) t
"""

GAUGE_UPTIME_STREAM_SQL = f"""
    WITH l AS (SELECT sensor_id, ts, ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) > 5 AS apart
               FROM ({VALID_GAUGE_LINES_SQL})),
    p AS (SELECT *, sum(CAST(coalesce(apart, true) AS INT)) OVER (PARTITION BY sensor_id ORDER BY ts) AS period FROM l)
    SELECT sensor_id, min(ts) AS up_from, max(ts) AS up_to, count(*) AS n FROM p GROUP BY sensor_id, period
"""

LEVEL_PERCENTILE_STREAM_SQL = """
    WITH r AS (SELECT seq, sensor_id, vc FROM gauge_readings WHERE vc <> -1)
    SELECT a.seq, a.sensor_id, a.vc, count(b.seq) AS n_before, count(b.seq) FILTER (b.vc < a.vc) AS n_lower,
           CASE WHEN count(b.seq) > 0 THEN 100.0::DOUBLE * count(b.seq) FILTER (b.vc < a.vc) / count(b.seq) END AS percentile
    FROM r a LEFT JOIN r b ON a.sensor_id = b.sensor_id AND b.seq < a.seq
    GROUP BY 1, 2, 3
"""

LEVEL_SPIKES_STREAM_SQL = """
    SELECT seq, sensor_id, ts, vc, smooth, abs(vc - smooth) > 10 AS spike
    FROM (SELECT *, CAST(median(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS 4 PRECEDING) AS DOUBLE) AS smooth
          FROM gauge_readings WHERE vc <> -1)
"""

PUMP_LEVELS_STREAM_SQL = f"""
    WITH g AS (SELECT * FROM ({VALID_GAUGE_LINES_SQL}) WHERE vc <> -1),
    p AS ({VALID_PUMP_LINES_SQL}),
    known AS (
      SELECT p.line_id, arg_max(struct_pack(ts := g.ts, vc := g.vc), struct_pack(ts := g.ts, k := -g.line_id)) AS l
      FROM p JOIN g ON p.sensor_id = g.sensor_id AND g.landed_at <= p.landed_at GROUP BY 1),
    later AS (
      SELECT sensor_id, arg_min(struct_pack(ts := ts, vc := vc), struct_pack(a := landed_at, k := line_id)) AS l
      FROM g GROUP BY 1)
    SELECT p.line_id, p.sensor_id, p.ts, p.n, coalesce(known.l.ts, later.l.ts) AS level_ts,
           coalesce(known.l.vc, later.l.vc) AS level
    FROM p LEFT JOIN known ON p.line_id = known.line_id LEFT JOIN later ON p.sensor_id = later.sensor_id
"""

WINDOW_TOP_N_STREAM_SQL = f"""
    WITH v AS (SELECT *, max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
               FROM ({VALID_GAUGE_LINES_SQL})),
    w AS (SELECT v.*, s.ws FROM v, LATERAL (SELECT unnest([ts - (ts % 5 + 5) % 5, ts - (ts % 5 + 5) % 5 - 5]) AS ws) s),
    c AS (SELECT ws, vc, count(*) AS n FROM w WHERE wm IS NULL OR wm < ws + 10 GROUP BY ws, vc)
    SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, CAST(rank AS INTEGER) AS rank, vc, n
    FROM (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, vc ASC) AS rank FROM c)
    WHERE rank <= 2
"""

WINDOW_JOIN_STREAM_SQL = f"""
    WITH l AS (
      SELECT line_id, f[1] AS sensor_id, CAST(f[2] AS INTEGER) AS ts, landed_at
      FROM (SELECT line_id, landed_at, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM gauge_lines)
      WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL),
    r AS ({VALID_PUMP_LINES_SQL}),
    m AS (SELECT 0 AS side, line_id, sensor_id, ts, NULL::INTEGER AS n, landed_at FROM l
          UNION ALL SELECT 1, line_id, sensor_id, ts, n, landed_at FROM r),
    w AS (SELECT *,
            max(CASE WHEN side = 0 THEN ts END) OVER o AS wa,
            max(CASE WHEN side = 1 THEN ts END) OVER o AS wb,
            ts - (ts % 10 + 10) % 10 AS ws
          FROM m WINDOW o AS (ORDER BY landed_at, side, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    k AS (SELECT * FROM w WHERE wa IS NULL OR wb IS NULL OR least(wa, wb) < ws + 10)
    SELECT a.sensor_id, to_timestamp(a.ws) AS window_start, a.line_id AS left_line_id, a.ts AS left_ts,
           b.line_id AS right_line_id, b.ts AS right_ts, b.n
    FROM k a JOIN k b ON a.side = 0 AND b.side = 1 AND a.sensor_id = b.sensor_id AND a.ws = b.ws
"""
