"""Windows and sessions of landing time on streams, each written once when it is over.

Landing time is recorded with each row and rises, so a window is over when a row has
landed at its end or later. What is still open waits as one row of sums per gauge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import sessions
from tidemark.sources.lines import gauge_readings_from_lines
from tidemark.sources.tables import SCHEMAS, read_table_stream
from tidemark.streaming.carried import batches_done, highest, keep_values, previous, previous_values, run_batches
from tidemark.streaming.jobs import StreamPaths
from tidemark.streaming.sinks import append_batch, read_appended

OPEN, CLOCK, DONE = "open", "clock", "done"
CLOCK_SCHEMA = "landed_us bigint"
WINDOW_SCHEMA = "sensor_id string, window_start timestamp, window_end timestamp, n bigint, vc_sum bigint"
SESSION_SCHEMA = "sensor_id string, session_start timestamp, session_end timestamp, n bigint, vc_sum bigint"


def _write_when_over(
    stream: DataFrame,
    paths: StreamPaths,
    time_col: str,
    schema: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    is_over: Callable[[Column], Column],
) -> None:
    """``merge`` puts a batch's rows into the open windows; those that ``is_over`` finds are written."""
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        before = previous_values(spark, paths, CLOCK, batch_id, CLOCK_SCHEMA)["landed_us"]
        clock = highest(before, batch.agg(F.max(F.unix_micros(time_col))).first()[0])
        merged = merge(batch, previous(spark, paths, OPEN, batch_id, schema)).persist()
        try:
            over = F.lit(False) if clock is None else is_over(F.timestamp_micros(F.lit(clock)))
            append_batch(merged.where(over), batch_id, paths.table(DONE))
            append_batch(merged.where(~over), batch_id, paths.table(OPEN))
        finally:
            merged.unpersist()
        keep_values(spark, {"landed_us": clock}, CLOCK_SCHEMA, batch_id, paths.table(CLOCK))

    run_batches(stream, paths, on_batch)


def landing_window_sums_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    size: str = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> None:
    """Count lines and sum levels of streamed gauge lines per gauge and window of landing time."""
    raw = read_table_stream(spark, source, SCHEMAS["gauge_lines"], max_files_per_trigger)
    lines = gauge_readings_from_lines(raw).select("sensor_id", "vc", "landed_at")
    keys = ["sensor_id", "window_start", "window_end"]

    def merge(batch: DataFrame, opened: DataFrame) -> DataFrame:
        window = F.window("landed_at", size)
        framed = batch.select("sensor_id", "vc", window.alias("w")).select(
            "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vc"
        )
        # sums first, so that only one row per window meets the open one
        sums = framed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum"))
        return sums.unionByName(opened).groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("vc_sum").alias("vc_sum"))

    _write_when_over(lines, paths, "landed_at", WINDOW_SCHEMA, merge, lambda clock: F.col("window_end") <= clock)


def landing_sessions_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    gap_s: float = 5,
    max_files_per_trigger: int | None = None,
) -> None:
    """Group streamed readings into sessions per gauge, which end after a gap of more than ``gap_s``.

    An open session waits as one row at its last reading, so that the next rows go on from there.
    """
    readings = read_table_stream(spark, source, SCHEMAS["gauge_readings"], max_files_per_trigger)
    gap = F.expr(f"INTERVAL {int(round(gap_s * 1_000_000))} MICROSECOND")

    def merge(batch: DataFrame, opened: DataFrame) -> DataFrame:
        rows = batch.select(
            "sensor_id", F.col("arrived_at").alias("at"), "seq", F.col("arrived_at").alias("first"),
            F.lit(1).cast("bigint").alias("n"), F.col("vc").cast("bigint").alias("vc_sum"),
        )
        waiting = opened.select(
            "sensor_id", (F.col("session_end") - gap).alias("at"), F.lit(-1).cast("bigint").alias("seq"),
            F.col("session_start").alias("first"), "n", "vc_sum",
        )
        totals = [F.min("first").alias("first"), F.sum("n").alias("n"), F.sum("vc_sum").alias("vc_sum")]
        found = sessions(rows.unionByName(waiting), ["sensor_id"], "at", gap_s, ["seq"], totals)
        return found.select("sensor_id", F.col("first").alias("session_start"), "session_end", "n", "vc_sum")

    _write_when_over(readings, paths, "arrived_at", SESSION_SCHEMA, merge, lambda clock: F.col("session_end") < clock)


def written_when_over(spark: SparkSession, paths: StreamPaths, schema: str, ended: bool = False) -> DataFrame:
    """The windows or sessions written so far; with ``ended`` also those still open."""
    written = read_appended(spark, paths.table(DONE), schema)
    if not ended:
        return written
    return written.unionByName(previous(spark, paths, OPEN, batches_done(spark, paths, CLOCK, CLOCK_SCHEMA), schema))
