"""Randomised checks of the arrival-order operators against row-at-a-time models.

Inputs are small generated rows with a hot key; the scans are forced into many
chunks so that carrying state across chunk boundaries is exercised.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.rolling import running_top_k
from tidemark.operators.scan import add_chunks, prefix_scan, previous_row
from tidemark.operators.stateful import jump_alerts, ttl_values

ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(-3, 40), st.integers(0, 9)),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    base = dt.datetime(2026, 6, 1)
    data, t = [], 0
    for i, (key, vc, gap) in enumerate(rows):
        t += gap
        data.append((i, key, vc, base + dt.timedelta(seconds=t)))
    return add_chunks(spark.createDataFrame(data, "seq long, k string, vc int, pt timestamp"), "seq", 7), data


@SETTINGS
@given(rows=ROWS)
def test_scan_matches_sequential_model(spark, rows):
    df, data = _frame(spark, rows)
    out = prefix_scan(df, ["k"], ["seq"], {"s": ("sum", F.col("vc").cast("bigint")), "m": ("max", F.col("vc"))})
    out = previous_row(out, ["k"], ["seq"], ["vc"])
    got = {r["seq"]: (r["s"], r["m"], r["prev_vc"]) for r in out.collect()}
    state = {}
    for seq, key, vc, _ in data:
        s, m, prev = state.get(key, (0, None, None))
        expect = (s + vc, vc if m is None else max(m, vc), prev)
        assert got[seq] == expect
        state[key] = (s + vc, expect[1], vc)


@SETTINGS
@given(rows=ROWS)
def test_running_top3_and_jumps(spark, rows):
    df, data = _frame(spark, rows)
    top = {r["seq"]: r["top"] for r in running_top_k(df, ["k"], "seq", "vc", 3).collect()}
    jumps = {r["seq"]: r["previous"] for r in jump_alerts(df, ["k"], "seq", "vc", 10).collect()}
    seen, last = {}, {}
    for seq, key, vc, _ in data:
        seen.setdefault(key, []).append(vc)
        assert top[seq] == sorted(seen[key], reverse=True)[:3]
        prev = last.get(key, 0)
        assert (seq in jumps) == (abs(vc - prev) > 10)
        last[key] = vc


@SETTINGS
@given(rows=ROWS)
def test_ttl_matches_state_machine(spark, rows):
    df, data = _frame(spark, rows)
    for renew in (True, False):
        got = {r["seq"]: r["stored"] for r in ttl_values(df, ["k"], "seq", "pt", "vc", 10, 5, renew).collect()}
        state = {}
        for seq, key, vc, pt in data:
            value, touch = state.get(key, (None, None))
            if value is not None and (pt - touch).total_seconds() >= 5:
                value, touch = None, None
            assert got[seq] == value
            if value is not None and renew:
                touch = pt
            if vc > 10:
                value, touch = vc, pt
            state[key] = (value, touch)


@SETTINGS
@given(rows=ROWS)
def test_scan_with_only_hot_keys_chunked_matches_sequential_model(spark, rows):
    from tidemark.operators.scan import CHUNK, add_key_chunks

    base = dt.datetime(2026, 6, 1)
    data = [(i, key, vc, base) for i, (key, vc, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, vc int, pt timestamp")
    chunked = add_key_chunks(df, ["k"], "seq", chunks=5, rows_per_chunk=4)
    per_key = {}
    for r in chunked.select("k", CHUNK).collect():
        per_key.setdefault(r["k"], set()).add(r[CHUNK])
    sizes = {k: sum(1 for row in data if row[1] == k) for k in per_key}
    for k, found in per_key.items():
        if sizes[k] <= 4:
            assert found == {0}
    out = prefix_scan(chunked, ["k"], ["seq"], {"s": ("sum", F.col("vc").cast("bigint"))})
    got = {r["seq"]: r["s"] for r in out.collect()}
    totals = {}
    for seq, key, vc, _ in data:
        totals[key] = totals.get(key, 0) + vc
        assert got[seq] == totals[key]
