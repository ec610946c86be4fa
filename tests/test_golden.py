"""Small hand-made inputs with outputs worked out by hand."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.joins import history_join, interval_join, joint_watermark, window_join
from tidemark.operators.lateness import classify, watermark_seconds, window_firings
from tidemark.operators.rolling import rolling, rolling_max_by, running_histogram, running_top_k
from tidemark.operators.stateful import event_deadlines, inactivity_alerts, jump_alerts, ttl_values
from tidemark.operators.transforms import (
    conditional_expand,
    route_split,
    tokenize,
    union_all,
    word_count,
)
from tidemark.operators.windows import count_sliding, count_tumbling, sessions
from tidemark.sources.lines import GAUGE_LINE, parse_lines, valid_lines
from tidemark.sources.tables import sequence_source


def readings(spark, rows):
    """Rows of (id, ts, vc) in arrival order, numbered by seq."""
    return spark.createDataFrame(
        [(i, k, ts, vc) for i, (k, ts, vc) in enumerate(rows)], "seq long, id string, ts long, vc int"
    )


KEYED = [("k", t, v) for t, v in zip(range(1, 7), [11, 21, 5, 21, 32, 6])]


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_rolling_sum_keeps_first_and_reduce_keeps_latest(spark):
    df = readings(spark, [("sensor_1", 1, 1), ("sensor_1", 2, 2), ("sensor_2", 2, 2), ("sensor_3", 3, 3)])
    out = rolling(df, ["id"], ["seq"], "vc", first_cols=["ts"])
    assert by_seq(out, "id", "first_ts", "vc_sum") == [
        ("sensor_1", 1, 1), ("sensor_1", 1, 3), ("sensor_2", 2, 2), ("sensor_3", 3, 3)
    ]
    assert by_seq(out, "ts", "vc_sum") == [(1, 1), (2, 3), (2, 2), (3, 3)]


def test_keyed_state_golden(spark):
    df = readings(spark, KEYED)
    out = rolling(df, ["id"], ["seq"], "vc", first_cols=["ts"])
    assert [r[0] for r in by_seq(out, "vc_sum")] == [11, 32, 37, 58, 90, 96]
    assert by_seq(out, "first_ts", "vc_max") == [(1, 11), (1, 21), (1, 21), (1, 21), (1, 32), (1, 32)]
    avg = [s / c for s, c in by_seq(out, "vc_sum", "vc_count")]
    assert avg == pytest.approx([11, 16, 37 / 3, 14.5, 18, 16])
    mb = rolling_max_by(df, ["id"], "seq", "vc", ["ts"])
    assert by_seq(mb, "max_ts", "max_vc") == [(1, 11), (2, 21), (2, 21), (2, 21), (5, 32), (5, 32)]
    alerts = jump_alerts(df, ["id"], "seq", "vc", 10)
    assert by_seq(alerts, "vc", "previous") == [(11, 0), (5, 21), (21, 5), (32, 21), (6, 32)]
    top = running_top_k(df, ["id"], "seq", "vc", 3)
    assert [r[0] for r in by_seq(top, "top")] == [
        [11], [21, 11], [21, 11, 5], [21, 21, 11], [32, 21, 21], [32, 21, 21]
    ]
    hist = running_histogram(df, ["id"], "seq", "vc", "seq long, id string, histogram map<int,bigint>", ["seq", "id"])
    counts = [h[0][v] for h, v in zip(by_seq(hist, "histogram"), [11, 21, 5, 21, 32, 6])]
    assert counts == [1, 1, 1, 2, 1, 1]
    tumbling = count_tumbling(df, ["id"], "seq", "vc", 5).collect()
    assert [(r["block"], r["vc_sum"]) for r in tumbling] == [(1, 90)]
    sliding = count_sliding(df, ["id"], "seq", "vc", 5, 2)
    assert by_seq(sliding, "vc_sum") == [(32,), (58,), (85,)]


def test_ttl_read_and_write_renewal(spark):
    base = dt.datetime(2026, 6, 1)
    pts = [0, 4, 8, 13, 14, 15, 16]
    vcs = [20, 1, 2, 3, 30, 10, 4]
    df = spark.createDataFrame(
        [(i, "k", v, base + dt.timedelta(seconds=p)) for i, (p, v) in enumerate(zip(pts, vcs))],
        "seq long, id string, vc int, pt timestamp",
    )
    both = ttl_values(df, ["id"], "seq", "pt", "vc", 10, 5, renew_on_read=True)
    write = ttl_values(df, ["id"], "seq", "pt", "vc", 10, 5, renew_on_read=False)
    assert [r[0] for r in by_seq(both, "stored")] == [None, 20, 20, None, None, 30, 30]
    assert [r[0] for r in by_seq(write, "stored")] == [None, 20, None, None, None, 30, 30]


def test_lateness_classes_and_firings(spark):
    df = readings(spark, [("k", t, t) for t in [1, 12, 5, 13, 6, 15, 7, 23]])
    wm = watermark_seconds(df, "ts", ["seq"], 3)
    assert [r[0] for r in by_seq(wm, "wm_s")] == [None, -2, 9, 9, 10, 10, 12, 12]
    classified = classify(wm, "ts", 10, 2)
    assert [r[0] for r in by_seq(classified, "lateness_class")] == [
        "on_time", "on_time", "on_time", "on_time", "refiring", "on_time", "too_late", "on_time"
    ]
    fired = window_firings(classified, ["id"], "seq", "vc").where(F.col("window_start") == dt.datetime(1970, 1, 1))
    rows = sorted((r["firing"], r["n"], r["vc_sum"]) for r in fired.collect())
    assert rows == [(0, 2, 6), (1, 3, 12)]


def test_interval_join_with_late_rows(spark):
    arrivals = [("left", 10), ("right", 7), ("right", 8), ("right", 12), ("right", 13),
                ("left", 7), ("left", 6), ("left", 8)]
    merged = spark.createDataFrame(
        [(i, side, "k", ts) for i, (side, ts) in enumerate(arrivals)], "o long, side string, sensor_id string, ts int"
    )
    marked = joint_watermark(merged, "side", "ts", ["o"], 3)
    late = marked.where(F.col("wm_s").isNotNull() & (F.col("ts") < F.col("wm_s")))
    assert [(r["side"], r["ts"]) for r in late.collect()] == [("left", 6)]
    ok = marked.subtract(late)
    left = ok.where("side = 'left'").select("sensor_id", F.col("ts").alias("lts"))
    right = ok.where("side = 'right'").select("sensor_id", F.col("ts").alias("rts"))
    pairs = sorted((r["lts"], r["rts"]) for r in interval_join(left, right, "sensor_id", "lts", "rts", -2, 2).collect())
    assert pairs == [(7, 7), (7, 8), (8, 7), (8, 8), (10, 8), (10, 12)]


def test_window_and_history_joins(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "key string, lts int")
    right = spark.createDataFrame(
        [("a", 1, 1), ("a", 11, 1), ("b", 2, 1), ("b", 12, 1), ("c", 14, 1), ("d", 15, 1)],
        "key string, rts int, n int",
    )
    pairs = sorted((r["key"], r["lts"], r["rts"]) for r in window_join(left, right, "key", "lts", "rts", 10).collect())
    assert pairs == [("a", 1, 1), ("a", 2, 1), ("b", 3, 2)]
    a = spark.createDataFrame([(1, "a1"), (1, "a2"), (2, "b"), (3, "c")], "id int, name string")
    b = spark.createDataFrame([(1, "aa1", 1), (1, "aa2", 2), (2, "bb", 1), (3, "cc", 1)], "id int, other string, n int")
    got = sorted((r["name"], r["other"]) for r in history_join(a, b, ["id"]).collect())
    assert got == [("a1", "aa1"), ("a1", "aa2"), ("a2", "aa1"), ("a2", "aa2"), ("b", "bb"), ("c", "cc")]


def test_event_deadline_timer(spark):
    df = readings(spark, [("k", t, 0) for t in [1, 2, 8, 9, 10]])
    out = event_deadlines(df, ["id"], "seq", "ts", 5, 3)
    got = sorted((r["deadline"], r["fired_after"]) for r in out.collect())
    # the watermark after ts 10 is 7, which passes deadline 6 only
    assert got == [(6, 4), (7, None), (13, None), (14, None), (15, None)]


def test_inactivity_and_sessions(spark):
    base = dt.datetime(2026, 6, 1)
    df = spark.createDataFrame(
        [(i, "k", 1, base + dt.timedelta(seconds=s)) for i, s in enumerate([0, 5, 11])],
        "seq long, id string, vc int, pt timestamp",
    )
    alerts = inactivity_alerts(df, ["id"], "seq", "pt", 5)
    assert sorted(r["seq"] for r in alerts.collect()) == [0, 1, 2]
    s = sessions(df, ["id"], "pt", 5, ["seq"], [F.count(F.lit(1)).alias("n")])
    got = sorted((r["session_start"], r["n"]) for r in s.collect())
    assert got == [(base, 2), (base + dt.timedelta(seconds=11), 1)]


def test_parsing_rule(spark):
    # made-up raw lines covering each parsing case
    lines = ["s1,1,2,extra", ",1,2", "s1,1", "s1,x,2", "s1, 1,2", "s1,1,2.0", "s1,1,2,,", "", "   ", "s1,+3,-4"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    parsed = valid_lines(parse_lines(df, GAUGE_LINE, keep=("line_id",)))
    got = sorted((r["line_id"], r["sensor_id"], r["ts"], r["vc"]) for r in parsed.collect())
    assert got == [(0, "s1", 1, 2), (1, "", 1, 2), (6, "s1", 1, 2), (9, "s1", 3, -4)]


def test_tokens_and_word_count(spark):
    df = spark.createDataFrame([(0, " a  b "), (1, ""), (2, "   "), (3, "hello gauge")], "note_id long, value string")
    toks = tokenize(df, "value", carry=["note_id"])
    got = sorted((r["note_id"], r["pos"], r["word"]) for r in toks.collect())
    assert got == [(0, 0, ""), (0, 1, "a"), (0, 2, ""), (0, 3, "b"), (1, 0, ""), (3, 0, "hello"), (3, 1, "gauge")]
    counts = {r["word"]: r["n"] for r in word_count(df, "value").collect()}
    assert counts == {"": 3, "a": 1, "b": 1, "hello": 1, "gauge": 1}


def test_stateless_operators(spark):
    df = readings(spark, [("sensor_1", 1, 1), ("sensor_1", 2, 2), ("sensor_2", 2, 2), ("sensor_3", 3, 3)])
    exp = conditional_expand(df, "id", {"sensor_1": ["vc"], "sensor_2": ["ts", "vc"]}, carry=["seq"])
    assert sorted(r["value"] for r in exp.collect()) == ["1", "2", "2", "2"]
    routed = route_split(df, "id", {"sensor_1": "s1", "sensor_2": "s2"})
    assert by_seq(routed, "route") == [("s1",), ("s1",), ("s2",), ("main",)]
    a = spark.createDataFrame([(1,), (2,), (3,)], "value int")
    b = spark.createDataFrame([(2,), (2,), (3,)], "value int")
    c = spark.createDataFrame([("2",), ("2",), ("3",)], "value string").select(F.col("value").cast("int"))
    values = sorted(r["value"] for r in union_all([a, b, c]).collect())
    assert values == [1, 2, 2, 2, 2, 2, 3, 3, 3]
    labels = [r["label"] for r in sequence_source(spark, 10).orderBy("index").collect()]
    assert labels == [f"Number{i}" for i in range(10)]


def test_window_function_per_window_and_batched_agree(spark):
    """Both call forms see each window whole, with its bounds."""
    from tidemark.operators.udfs import apply_to_windows
    from tidemark.plans.custom import window_summaries, window_summary

    rows = [
        (1, "a", 5, 0), (2, "a", 7, 3), (3, "a", 1, 9), (4, "a", 4, 10),
        (5, "b", 2, 1), (6, None, 3, 2), (7, None, 8, 4), (8, "b", 6, 19),
    ]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, vc int, ts bigint").select(
        "seq", "sensor_id", "vc", F.timestamp_seconds("ts").alias("et")
    )
    schema = "sensor_id string, window_start timestamp, window_end timestamp, n bigint, vc_range int, first_seq bigint"
    # many small Arrow batches, so windows straddle batch edges
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        one = apply_to_windows(df, ["sensor_id"], "et", "10 seconds", window_summary, schema)
        many = apply_to_windows(df, ["sensor_id"], "et", "10 seconds", window_summaries, schema, batched=True)
        a = sorted((tuple(r) for r in one.collect()), key=lambda r: (r[0] or "", r[1]))
        b = sorted((tuple(r) for r in many.collect()), key=lambda r: (r[0] or "", r[1]))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert a == b
    got = {(r[0], calendar.timegm(r[1].timetuple())): r[3:] for r in a}
    assert got[("a", 0)] == (3, 6, 1)
    assert got[("a", 10)] == (1, 0, 4)
    assert got[(None, 0)] == (2, 5, 6)
    assert got[("b", 10)] == (1, 0, 8)
    assert len(a) == 5


def test_running_histogram_matches_a_sequential_model(spark):
    """Every row's map equals the counts of its gauge's levels so far; the rows
    are spread over several chunks so chunk starts are exercised."""
    from tidemark.operators.rolling import running_histogram as histogram_scan
    from tidemark.operators.scan import add_chunks

    rows = []
    levels = [3, 3, 5, None, 3, 7, 5, 5, 9, 3, 1, 1]
    for i, vc in enumerate(levels * 5):
        rows.append((i, "hot" if i % 3 else None, vc))
    rows += [(1000 + i, "cold", 2) for i in range(4)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, vc int").where("vc IS NOT NULL")
    schema = "seq bigint, sensor_id string, histogram map<int,bigint>"
    # whole keys (no key is hot), and every key cut into chunks
    whole = histogram_scan(df, ["sensor_id"], "seq", "vc", schema, ["seq", "sensor_id"])
    cut = histogram_scan(add_chunks(df, "seq", 6), ["sensor_id"], "seq", "vc", schema, ["seq", "sensor_id"])
    got = {r["seq"]: dict(r["histogram"]) for r in whole.collect()}
    assert got == {r["seq"]: dict(r["histogram"]) for r in cut.collect()}
    want, seen = {}, {}
    for seq, sensor, vc in sorted(rows):
        if vc is None:
            continue
        hist = seen.setdefault(sensor, {})
        hist[vc] = hist.get(vc, 0) + 1
        want[seq] = dict(hist)
    assert got == want


def test_window_firings_match_a_sequential_model_with_null_keys(spark):
    """Firings under a 3 s delay and 2 s lateness, keys including null."""
    rows = [
        (1, "a", 1, 4), (2, None, 2, 5), (3, "a", 12, 1), (4, None, 8, 2), (5, "a", 9, 3),
        (6, None, 14, 6), (7, "a", 7, 2), (8, None, 3, 7), (9, "a", 30, 1), (10, None, 9, 8),
        (11, "a", 14, 4), (12, None, 12, 9),
    ]
    delay, size, lateness = 3, 10, 2
    df = spark.createDataFrame(rows, "line_id bigint, sensor_id string, ts bigint, vc int")
    classified = classify(watermark_seconds(df, "ts", ["line_id"], delay), "ts", size, lateness)
    out = window_firings(classified, ["sensor_id"], "line_id", "vc")
    got = sorted(
        ((r["sensor_id"] or "", calendar.timegm(r["window_start"].timetuple()), r["firing"], r["n"], r["vc_sum"], tuple(r["ids"])) for r in out.collect())
    )
    # sequential model: the watermark each line met, then firings per window
    high, on_time, refires = None, {}, []
    for line_id, sensor, ts, vc in rows:
        wm = None if high is None else high - delay
        start = ts - ts % size
        end = start + size
        win = (sensor or "", start)
        if wm is None or wm < end:
            on_time.setdefault(win, []).append((line_id, vc))
        elif wm < end + lateness:
            refires.append((win, line_id, vc))
        high = ts if high is None else max(high, ts)
    want = []
    for win, members in on_time.items():
        want.append((*win, 0, len(members), sum(v for _, v in members), tuple(sorted(i for i, _ in members))))
    grown = {}
    for win, line_id, vc in refires:
        members = grown.setdefault(win, list(on_time.get(win, [])))
        members.append((line_id, vc))
        firing = len(members) - len(on_time.get(win, []))
        want.append((*win, firing, len(members), sum(v for _, v in members), tuple(sorted(i for i, _ in members))))
    assert got == sorted(want)
    assert any(w[0] == "" and w[2] > 0 for w in want)
