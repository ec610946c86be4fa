"""Alarms for levels that stay high, raised by timers while readings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.timers import KeyedLogic, Timers, instant
from tidemark.sources.tables import SCHEMAS, read_table_stream
from tidemark.streaming.jobs import StreamPaths
from tidemark.streaming.timers import run_timed_process, timed_output


class SustainedLevel(KeyedLogic):
    """Raise an alarm when a gauge stays above ``limit`` for ``hold_us``, and report its end.

    The first high reading of a run sets a timer. The first reading that isn't high cancels
    it, or clears the alarm if the timer has fired. Further high readings change nothing.
    An alarm is written when it is raised, and once more when it clears.
    """

    schema = "sensor_id string, seq bigint, raised_at timestamp, cleared_at timestamp"

    def __init__(self, limit: int = 10, hold_us: int = 5_000_000):
        self.limit, self.hold_us = limit, hold_us

    def row(self, key, row, clock, state, timers: Timers):
        if row.vc > self.limit:
            if "seq" not in state:
                state.update(seq=row.seq, due=clock + self.hold_us, raised=False)
                timers.set(state["due"])
        elif "seq" in state:
            if state["raised"]:
                yield (*key, state["seq"], instant(state["due"]), instant(clock))
            timers.cancel(state["due"])
            state.clear()

    def timer(self, key, at, state, timers: Timers):
        state["raised"] = True
        yield (*key, state["seq"], instant(at), None)


def sustained_level_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    logic: SustainedLevel | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Write alarms from streamed readings; readings without a level are skipped."""
    readings = read_table_stream(spark, source, SCHEMAS["gauge_readings"], max_files_per_trigger)
    arrived = F.unix_micros("arrived_at").alias("arrived_us")
    levels = readings.where(F.col("vc").isNotNull()).select("seq", "sensor_id", "vc", arrived)
    run_timed_process(
        levels, ["sensor_id"], "seq", "arrived_us", logic or SustainedLevel(), SustainedLevel.schema, paths
    )


def sustained_level_alarms(
    spark: SparkSession, paths: StreamPaths, ended: bool = False, logic: SustainedLevel | None = None
) -> DataFrame:
    """One row per alarm so far. ``cleared_at`` is null while the level is still high.

    With ``ended`` the feed counts as over, and gauges whose level is high raise their alarm.
    """
    written = timed_output(spark, paths, SustainedLevel.schema, (logic or SustainedLevel()) if ended else None)
    return written.groupBy("sensor_id", "seq", "raised_at").agg(F.max("cleared_at").alias("cleared_at"))
