"""Jobs on the prefix scan give the same rows whether busy gauges are cut into chunks or not."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import compare
from tidemark.operators import scan
from tidemark.plans import keyed_state, processing_windows, rolling

CASES = [
    (rolling.rolling_sum, rolling.ROLLING_SUM_SQL),
    (rolling.rolling_max_by, rolling.ROLLING_MAX_BY_SQL),
    (rolling.running_top3, rolling.RUNNING_TOP3_SQL),
    (rolling.count_tumbling, rolling.COUNT_TUMBLING_SQL),
    (rolling.count_sliding, rolling.COUNT_SLIDING_SQL),
    (keyed_state.jump_alert, keyed_state.JUMP_ALERT_SQL),
    (keyed_state.ttl_last_value, keyed_state.TTL_LAST_VALUE_SQL),
    (keyed_state.inactivity_alert, keyed_state.INACTIVITY_ALERT_SQL),
    (processing_windows.processing_sessions, processing_windows.PROCESSING_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_busy_gauges_in_chunks(spark, data_root, monkeypatch, job, sql):
    monkeypatch.setattr(scan, "ROWS_PER_CHUNK", 50)
    tables = os.path.join(data_root, "sf0.001")
    ok, message = compare(job(spark, tables), sql, tables)
    assert ok, message


def _busy_and_quiet(spark):
    """Gauges with null and repeated names, and long pauses; "b" has one high level early on."""
    rows = [(i, "a" if i % 3 else None, i * 7 % 40, i * 2 + i // 50 * 9) for i in range(300)]
    rows += [(1000 + i, "b", 30 if i == 5 else 1, i * 4 if i < 90 else i * 4 + 1) for i in range(100)]
    rows += [(2000 + i, "c", 20 - i, i) for i in range(4)]
    readings = spark.createDataFrame(rows, "seq bigint, sensor_id string, vc int, t int")
    return readings.unionByName(readings.where("seq IN (7, 1005, 2001)")).withColumn("at", F.timestamp_seconds("t"))


def _top3(df):
    return rolling.running_top_k(df, ["sensor_id"], "seq", "vc", 3).select("seq", "sensor_id", "top")


def _stored(df):
    return keyed_state.ttl_values(df, ["sensor_id"], "seq", "at", "vc", 10, 5).select("seq", "sensor_id", "stored")


@pytest.mark.parametrize("job", [_top3, _stored])
def test_chunks_start_where_the_ones_before_end(spark, monkeypatch, job):
    """Rows of busy gauges move once and aren't written in between, and nothing is lost at the edges of chunks."""
    readings = _busy_and_quiet(spark)
    whole = job(readings).collect()
    monkeypatch.setattr(scan, "ROWS_PER_CHUNK", 50)
    written = []
    monkeypatch.setattr(scan, "cut_lineage", lambda df, *_: written.append(df) or df)
    cut = job(readings)
    assert sorted(map(repr, cut.collect())) == sorted(map(repr, whole))
    assert not written
    assert job(readings.limit(0)).count() == 0


def test_scans_in_a_row_share_one_shuffle(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "gauge_readings.parquet"))
    top = rolling.running_top_k(df.where("vc IS NOT NULL"), ["sensor_id"], "seq", "vc", 3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
