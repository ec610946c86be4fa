"""Running results per gauge on streams.

Rows of a micro-batch are handled in ``seq`` order. Between micro-batches a gauge keeps what
its next reading needs: a count for each level, or the last few levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.timers import KeyedLogic
from tidemark.sources.tables import SCHEMAS, read_table_stream
from tidemark.streaming.jobs import StreamPaths
from tidemark.streaming.timers import run_ordered_process, timed_output

HISTOGRAMS = "seq bigint, sensor_id string, histogram map<int,bigint>"
COUNT_WINDOWS = "sensor_id string, seq bigint, n int, vc_sum bigint"


class RunningHistogram(KeyedLogic):
    """After each reading, the number of times that each level has occurred."""

    def row(self, key, row, clock, state, timers):
        state[row.vc] = state.get(row.vc, 0) + 1
        yield (row.seq, *key, list(state.items()))


class CountWindows(KeyedLogic):
    """On every ``slide``-th reading, the sum of the last ``size`` levels."""

    def __init__(self, size: int, slide: int):
        self.size, self.slide = size, slide

    def row(self, key, row, clock, state, timers):
        position = state["position"] = state.get("position", 0) + 1
        recent = state["recent"] = [*state.get("recent", ()), row.vc][-self.size :]
        if position % self.slide == 0:
            yield (*key, row.seq, len(recent), sum(recent))


def run_per_gauge(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    logic: KeyedLogic,
    schema: str,
    files: int | None,
    where: str = "vc IS NOT NULL",
) -> None:
    """Readings that don't meet ``where``, such as those without a level, are skipped as if absent."""
    readings = read_table_stream(spark, source, SCHEMAS["gauge_readings"], files)
    levels = readings.where(where).select("seq", "sensor_id", "ts", "vc")
    run_ordered_process(levels, ["sensor_id"], "seq", logic, schema, paths)


def histograms_stream(
    spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> None:
    """Write each reading with its gauge's histogram of levels up to it."""
    run_per_gauge(spark, source, paths, RunningHistogram(), HISTOGRAMS, max_files_per_trigger)


def histograms(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return timed_output(spark, paths, HISTOGRAMS)


def count_windows_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    size: int = 5,
    slide: int = 2,
    max_files_per_trigger: int | None = None,
) -> None:
    """Write windows over the last ``size`` readings of a gauge, one for every ``slide`` readings."""
    run_per_gauge(spark, source, paths, CountWindows(size, slide), COUNT_WINDOWS, max_files_per_trigger)


def count_windows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return timed_output(spark, paths, COUNT_WINDOWS)
