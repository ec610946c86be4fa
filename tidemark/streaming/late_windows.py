"""Event-time windows on streams that fire again for late lines.

Each line is judged by the watermark it met on arrival, as in
:mod:`tidemark.operators.lateness`. A window's lines are kept after its first firing,
until the watermark has also passed the allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lateness import TOO_LATE, classify, window_firings
from tidemark.operators.scan import MAX, prefix_scan
from tidemark.sources.lines import GAUGE_LINE, parse_lines
from tidemark.sources.tables import SCHEMAS, read_table_stream
from tidemark.streaming.carried import batches_done, highest, keep_values, previous, previous_values, run_batches
from tidemark.streaming.jobs import StreamPaths
from tidemark.streaming.sinks import append_batch, read_appended

OPEN, MAXIMA, FIRINGS, LATE = "open_lines", "maxima", "firings", "late_lines"
OPEN_LINES = "line_id bigint, sensor_id string, vc int, window_start_s bigint, window_end_s bigint, lateness_class string"
MAXIMA_SCHEMA = "max_ts bigint, max_line bigint"
FIRING_SCHEMA = "sensor_id string, window_start timestamp, firing int, n bigint, vc_sum bigint, line_ids array<bigint>"
LATE_SCHEMA = "line_id bigint, sensor_id string, ts bigint, vc int, window_start timestamp, wm timestamp"


def _firings(lines: DataFrame) -> DataFrame:
    return window_firings(lines, ["sensor_id"], "line_id", "vc").withColumnRenamed("ids", "line_ids")


def late_windows_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    size_s: int = 10,
    delay_s: int = 3,
    lateness_s: int = 2,
    max_files_per_trigger: int | None = None,
) -> None:
    """Write every firing of per-gauge windows over streamed gauge lines, and the lines too late for any.

    A window fires when the watermark (the latest event time less ``delay_s``) passes its
    end, and again for each line that comes within ``lateness_s`` after that.
    """
    raw = read_table_stream(spark, source, SCHEMAS["gauge_lines"], max_files_per_trigger)
    lines = parse_lines(raw, GAUGE_LINE, keep=("line_id",)).where("_valid").select("line_id", "sensor_id", "ts", "vc")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        before = previous_values(spark, paths, MAXIMA, batch_id, MAXIMA_SCHEMA)
        newest = batch.agg(F.max("ts").alias("ts"), F.max("line_id").alias("line")).first()
        after = {"max_ts": highest(before["max_ts"], newest["ts"]), "max_line": highest(before["max_line"], newest["line"])}

        scanned = prefix_scan(batch, [], ["line_id"], {"_latest": (MAX, F.col("ts"))}, exclusive=True)
        met = F.greatest("_latest", F.lit(before["max_ts"]).cast("bigint")) - F.lit(delay_s)
        judged = classify(scanned.withColumn("wm_s", met), "ts", size_s, lateness_s).persist()
        try:
            start, wm = F.timestamp_seconds("window_start_s"), F.timestamp_seconds("wm_s")
            too_late = judged.where(F.col("lateness_class") == TOO_LATE)
            too_late = too_late.select("line_id", "sensor_id", "ts", "vc", start.alias("window_start"), wm.alias("wm"))
            append_batch(too_late, batch_id, paths.table(LATE))

            earlier = previous(spark, paths, OPEN, batch_id, OPEN_LINES)
            kept = judged.where(F.col("lateness_class") != TOO_LATE).select(earlier.columns).unionByName(earlier)
            # a window's end has been passed if it lies in (passed before, passed now]
            passed = None if after["max_ts"] is None else after["max_ts"] - delay_s
            passed_before = None if before["max_ts"] is None else before["max_ts"] - delay_s
            end = F.unix_seconds("window_start") + F.lit(size_s)
            closes = F.lit(False) if passed is None else end <= F.lit(passed)
            if passed_before is not None:
                closes = closes & (end > F.lit(passed_before))
            # line ids rise, so the last line of a later firing is the one that caused it
            is_new = F.element_at("line_ids", -1) > F.lit(-1 if before["max_line"] is None else before["max_line"])
            fires = F.when(F.col("firing") == 0, closes).otherwise(is_new)
            append_batch(_firings(kept).where(fires), batch_id, paths.table(FIRINGS))

            waits = F.lit(True) if passed is None else F.col("window_end_s") + F.lit(lateness_s) > F.lit(passed)
            append_batch(kept.where(waits), batch_id, paths.table(OPEN))
        finally:
            judged.unpersist()
        keep_values(spark, after, MAXIMA_SCHEMA, batch_id, paths.table(MAXIMA))

    run_batches(lines, paths, on_batch)


def late_window_firings(
    spark: SparkSession, paths: StreamPaths, ended: bool = False, delay_s: int = 3
) -> DataFrame:
    """The firings so far. With ``ended`` the feed counts as over, and windows still open fire too."""
    fired = read_appended(spark, paths.table(FIRINGS), FIRING_SCHEMA)
    if not ended:
        return fired
    done = batches_done(spark, paths, MAXIMA, MAXIMA_SCHEMA)
    latest = previous_values(spark, paths, MAXIMA, done, MAXIMA_SCHEMA)["max_ts"]
    lines = previous(spark, paths, OPEN, done, OPEN_LINES)
    if latest is not None:
        lines = lines.where(F.col("window_end_s") > F.lit(latest - delay_s))
    return fired.unionByName(_firings(lines))


def too_late_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_appended(spark, paths.table(LATE), LATE_SCHEMA)
