"""Streams with windows, joins, timers and sessions that stay open between micro-batches:
the same rows as over whole tables, wherever the feeds are cut."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from oracle import compare
from tidemark.plans import custom, event_windows, joins, processing_windows, rolling, streams
from tidemark.streaming import (
    deadlines,
    landing_windows,
    last_levels,
    late_joins,
    late_windows,
    per_gauge,
    unusual_levels,
    uptime,
)
from tidemark.streaming.carried import previous
from tidemark.streaming.jobs import StreamPaths
from tidemark.streaming.timers import timed_output


class Landing:
    """A folder in which a table's rows land piece by piece, in arrival order."""

    def __init__(self, spark, tables: str, table: str, key: str):
        self.rows = spark.read.parquet(os.path.join(tables, f"{table}.parquet")).orderBy(key).toArrow()
        self.folder, self.done, self.files = tempfile.mkdtemp(prefix="landing-"), 0, 0

    def land(self, share: float) -> None:
        """Let rows land until this share of all has."""
        import pyarrow.parquet as pq

        stop = round(len(self.rows) * share)
        part = self.rows.slice(self.done, stop - self.done)
        pq.write_table(part, os.path.join(self.folder, f"{self.files:03d}.parquet"))
        self.done, self.files = stop, self.files + 1


#: Shares of the rows that have landed by each stop: even parts, and a few rows at the start and end.
CUTS = [[0.3, 0.6, 1.0], [0.001, 0.002, 0.97, 1.0]]

JOBS = {
    "late windows": (
        "gauge_lines", "line_id", late_windows.late_windows_stream,
        lambda s, p: late_windows.late_window_firings(s, p, ended=True), event_windows.LATE_WINDOW_FIRINGS_SQL,
    ),
    "deadlines": (
        "gauge_readings", "seq", deadlines.event_deadlines_stream,
        lambda s, p: deadlines.event_deadlines(s, p, ended=True), streams.EVENT_DEADLINE_STREAM_SQL,
    ),
    "landing windows": (
        "gauge_lines", "line_id", landing_windows.landing_window_sums_stream,
        lambda s, p: landing_windows.written_when_over(s, p, landing_windows.WINDOW_SCHEMA, ended=True),
        processing_windows.PROCESSING_WINDOW_SUM_SQL,
    ),
    "sessions": (
        "gauge_readings", "seq", landing_windows.landing_sessions_stream,
        lambda s, p: landing_windows.written_when_over(s, p, landing_windows.SESSION_SCHEMA, ended=True),
        processing_windows.PROCESSING_SESSIONS_SQL,
    ),
    "uptime": ("gauge_lines", "line_id", uptime.uptime_stream, uptime.uptime_periods, streams.GAUGE_UPTIME_STREAM_SQL),
    "percentiles": (
        "gauge_readings", "seq", unusual_levels.level_percentiles_stream, unusual_levels.level_percentiles,
        streams.LEVEL_PERCENTILE_STREAM_SQL,
    ),
    "spikes": (
        "gauge_readings", "seq", unusual_levels.level_spikes_stream, unusual_levels.level_spikes,
        streams.LEVEL_SPIKES_STREAM_SQL,
    ),
}


@pytest.mark.parametrize("cuts", CUTS, ids=["even", "uneven"])
@pytest.mark.parametrize("job", JOBS)
def test_stopped_and_restarted(spark, data_root, job, cuts):
    tables = os.path.join(data_root, "sf0.001")
    table, key, run, result, sql = JOBS[job]
    landing, paths = Landing(spark, tables, table, key), StreamPaths(tempfile.mkdtemp(prefix="job-"))
    for share in cuts:
        landing.land(share)
        run(spark, landing.folder, paths, max_files_per_trigger=1)
    ok, message = compare(result(spark, paths), sql, tables)
    assert ok, message


def test_too_late_lines_have_their_own_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    landing, paths = Landing(spark, tables, "gauge_lines", "line_id"), StreamPaths(tempfile.mkdtemp(prefix="job-"))
    for share in (0.5, 1.0):
        landing.land(share)
        late_windows.late_windows_stream(spark, landing.folder, paths)
    ok, message = compare(late_windows.too_late_lines(spark, paths), event_windows.LATE_ROWS_SQL, tables)
    assert ok, message


TWO_FEEDS = {
    "late join": (
        late_joins.late_interval_join_stream, lambda s, p: late_joins.late_interval_pairs(s, p, ended=True),
        joins.INTERVAL_JOIN_LATE_SQL,
    ),
    "last levels": (
        last_levels.pump_levels_stream, lambda s, p: last_levels.pump_levels(s, p, ended=True),
        streams.PUMP_LEVELS_STREAM_SQL,
    ),
}


@pytest.mark.parametrize("job", TWO_FEEDS)
@pytest.mark.parametrize(
    "shares", [[(0.5, 0.5), (1.0, 1.0)], [(0.7, 0.1), (0.8, 0.9), (1.0, 1.0)], [(0.0, 1.0), (1.0, 1.0)]],
    ids=["together", "one ahead", "one after the other"],
)
def test_joined_feeds_may_be_read_at_different_speeds(spark, data_root, shares, job):
    run, result, sql = TWO_FEEDS[job]
    tables = os.path.join(data_root, "sf0.001")
    feeds = [Landing(spark, tables, table, "line_id") for table in ("gauge_lines", "pump_lines")]
    paths = StreamPaths(tempfile.mkdtemp(prefix="job-"))
    for both in shares:
        for feed, share in zip(feeds, both):
            feed.land(share)
        run(spark, feeds[0].folder, feeds[1].folder, paths)
    ok, message = compare(result(spark, paths), sql, tables)
    assert ok, message


def test_lost_state_is_an_error(spark, tmp_path):
    paths = StreamPaths(str(tmp_path))
    assert previous(spark, paths, "open", 0, "n int").count() == 0
    with pytest.raises(AnalysisException):
        previous(spark, paths, "open", 3, "n int").count()


def test_running_forms_keep_their_state(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    landing = Landing(spark, tables, "gauge_readings", "seq")
    windows, histograms = (StreamPaths(tempfile.mkdtemp(prefix="job-")) for _ in range(2))
    for share in (0.2, 0.7, 1.0):
        landing.land(share)
        per_gauge.count_windows_stream(spark, landing.folder, windows)
        per_gauge.histograms_stream(spark, landing.folder, histograms)
    ok, message = compare(per_gauge.count_windows(spark, windows), rolling.COUNT_SLIDING_SQL, tables)
    assert ok, message
    got = {r.seq: (r.sensor_id, r.histogram) for r in per_gauge.histograms(spark, histograms).collect()}
    want = {r.seq: (r.sensor_id, r.histogram) for r in rolling.running_histogram(spark, tables).collect()}
    assert got == want


def test_two_inputs_share_one_state(spark, data_root):
    """Pump lines are read far ahead of the readings, then the readings catch up."""
    tables = os.path.join(data_root, "sf0.001")
    feeds = [Landing(spark, tables, "gauge_readings", "seq"), Landing(spark, tables, "pump_lines", "line_id")]
    paths, logic = StreamPaths(tempfile.mkdtemp(prefix="job-")), custom.StrokesSinceReading()
    for shares in ((0.1, 0.8), (0.6, 0.9), (1.0, 1.0)):
        for feed, share in zip(feeds, shares):
            feed.land(share)
        streams.strokes_since_readings(spark, feeds[0].folder, feeds[1].folder, paths)
    before = timed_output(spark, paths, logic.schema).count()
    ended = streams.strokes_since_readings_output(spark, paths)
    assert 0 < before < ended.count()
    ok, message = compare(ended, custom.CUSTOM_TWO_INPUT_SQL, tables)
    assert ok, message
