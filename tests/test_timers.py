"""User logic with timers, on tables and on streams, against plain models and SQL."""

from __future__ import annotations

import gc
import tempfile
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from oracle import canon, compare, duckdb_rows
from test_streams import _restart_run
from tidemark.operators.lateness import watermark_seconds
from tidemark.operators.timers import KeyedLogic, KeyRun, Timers, instant, timed_process
from tidemark.operators.udfs import keyed_process
from tidemark.plans import custom, keyed_state, streams
from tidemark.sources.tables import SCHEMAS, read_table_stream
from tidemark.streaming import alarms, per_gauge
from tidemark.streaming.jobs import StreamPaths
from tidemark.streaming.timers import run_timed_process, timed_output


@given(st.lists(st.tuples(st.sampled_from(["set", "cancel", "due"]), st.integers(0, 20))))
def test_timers_match_a_plain_set(steps):
    timers, plain = Timers(), set()
    for step, at in steps:
        if step == "set":
            timers.set(at)
            plain.add(at)
        elif step == "cancel":
            timers.cancel(at)
            plain.discard(at)
        else:
            fired = []
            while (t := timers.pop_due(at)) is not None:
                fired.append(t)
            assert fired == sorted(t for t in plain if t <= at)
            plain -= set(fired)
        timers = Timers(timers.pending())  # as after a restart
        assert timers.pending() == sorted(plain)


class Chain(KeyedLogic):
    """Each timer sets the next one, up to 30."""

    def row(self, key, row, clock, state, timers):
        timers.set(clock + 10)
        yield ("row", clock)

    def timer(self, key, at, state, timers):
        if at < 30:
            timers.set(at + 10)
        yield ("timer", at)


def test_timers_set_by_timers_fire_before_the_next_row():
    run = KeyRun(Chain(), ("k",))
    out = [*run.take(None, 0), *run.take(None, 25), *run.advance(None)]
    assert out == [("row", 0), ("timer", 10), ("timer", 20), ("row", 25), ("timer", 30), ("timer", 35)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_event_time_timers(spark, data_root, folder):
    """The watermark that rows met drives the timers: same firings as the deadline job."""

    class Deadlines(KeyedLogic):
        """A timer 5 s after each event time, in event time."""

        def row(self, key, row, clock, state, timers):
            timers.set((row.ts + 5) * 1_000_000)
            return ()

        def timer(self, key, at, state, timers):
            yield (*key, instant(at))

    tables = f"{data_root}/{folder}"
    timed = spark.read.parquet(f"{tables}/gauge_readings.parquet").where("ts IS NOT NULL").select("seq", "sensor_id", "ts")
    met = watermark_seconds(timed, "ts", ["seq"], 3)
    # a timer fires once the watermark is past it, not when it reaches it
    clocked = met.withColumn("clock", F.col("wm_s") * 1_000_000 - 1)
    got = timed_process(clocked, ["sensor_id"], "seq", "clock", Deadlines(), "sensor_id string, deadline timestamp")
    cols, rows = duckdb_rows(keyed_state.EVENT_DEADLINE_SQL, tables)
    want = Counter((r[cols.index("sensor_id")], canon(r[cols.index("deadline")])) for r in rows)
    assert Counter((r.sensor_id, canon(r.deadline)) for r in got.collect()) == want


def test_missing_keys_keep_their_state(spark):
    """Rows of a null key come in several batches and still share one state."""
    rows = [(i, None if i % 2 else "a", None if i % 3 else 1) for i in range(40)]
    df = spark.createDataFrame(rows, "seq int, k string, n int")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")

    def count(key, part, state):
        state["n"] = state.get("n", 0) + len(part)
        return pd.DataFrame({"k": [key[0]], "n": [state["n"]]})

    class Count(KeyedLogic):
        def row(self, key, row, clock, state, timers):
            state["n"] = state.get("n", 0) + 1
            yield (key[0], state["n"])

    try:
        for keys in (["k"], ["k", "n"]):
            sizes = Counter(tuple(dict(zip(("seq", "k", "n"), r))[k] for k in keys) for r in rows)
            want = Counter()
            for key, n in sizes.items():
                want[key[0]] = max(want[key[0]], n)
            for result in (
                keyed_process(df, keys, "seq", count, "k string, n int"),
                timed_process(df, keys, "seq", "seq", Count(), "k string, n int"),
            ):
                assert dict(result.groupBy("k").agg(F.max("n")).collect()) == dict(want)
    finally:
        spark.conf.set(size, before)


def test_timers_on_a_stream_match_the_table_form(spark, sf001):
    def run(s, src, p):
        stream = read_table_stream(s, src, SCHEMAS["gauge_readings"], 1).select("seq", "sensor_id", "vc", "arrived_at")
        run_timed_process(stream, ["sensor_id"], "seq", "arrived_at", custom.GaugeWatch(), custom.GaugeWatch.schema, p)

    paths = _restart_run(spark, sf001, "gauge_readings", "seq", run)
    silent = timed_output(spark, paths, custom.GaugeWatch.schema).where("kind = 'silence'").count()
    assert silent > 0
    ended = timed_output(spark, paths, custom.GaugeWatch.schema, custom.GaugeWatch())
    ok, msg = compare(ended, custom.CUSTOM_KEYED_PROCESS_SQL, sf001)
    assert ok, msg


def test_sustained_alarms_survive_restarts(spark, sf001):
    paths = _restart_run(
        spark, sf001, "gauge_readings", "seq",
        lambda s, src, p: alarms.sustained_level_stream(s, src, p, max_files_per_trigger=1),
    )
    ok, msg = compare(alarms.sustained_level_alarms(spark, paths, ended=True), streams.SUSTAINED_LEVEL_ALARM_SQL, sf001)
    assert ok, msg
    assert 0 < alarms.sustained_level_alarms(spark, paths).where("cleared_at IS NULL").count()


def _busy_gauge(spark):
    """A landing folder with 5,000 readings of one gauge."""
    landing = tempfile.mkdtemp(prefix="landing-")
    rows = spark.range(5000).selectExpr(
        "id AS seq", "'g' AS sensor_id", "id AS ts", "1 AS vc", "timestamp_seconds(id) AS arrived_at"
    )
    rows.write.mode("append").parquet(landing)
    return landing


@pytest.mark.parametrize("timed", [True, False])
def test_a_busy_gauge_is_not_held_in_memory(spark, timed):
    """All its readings come in one micro-batch, and go by one after the other."""

    class RowsInMemory(KeyedLogic):
        def row(self, key, row, clock, state, timers):
            if row.seq == 4999:
                yield (*key, sum(isinstance(o, Row) for o in gc.get_objects()))

    landing, paths = _busy_gauge(spark), StreamPaths(tempfile.mkdtemp(prefix="job-"))
    schema = "sensor_id string, held int"
    if timed:
        stream = read_table_stream(spark, landing, SCHEMAS["gauge_readings"])
        run_timed_process(stream, ["sensor_id"], "seq", "arrived_at", RowsInMemory(), schema, paths)
    else:
        per_gauge.run_per_gauge(spark, landing, paths, RowsInMemory(), schema, None)
    (found,) = timed_output(spark, paths, schema).collect()
    assert found.held < 100


def test_waiting_rows_lie_in_a_table(spark):
    """Without pump lines all readings wait, and no gauge has a state yet."""
    pumps = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame([], SCHEMAS["pump_lines"]).write.mode("append").parquet(pumps)
    paths = StreamPaths(tempfile.mkdtemp(prefix="job-"))
    streams.strokes_since_readings(spark, _busy_gauge(spark), pumps, paths)
    assert spark.read.parquet(paths.table("waiting")).count() == 5000
    assert spark.read.parquet(paths.table("output")).count() == 0
    assert streams.strokes_since_readings_output(spark, paths).where("strokes = 0").count() == 5000
