"""Streaming jobs: stopping and restarting gives the same tables as one batch run."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from oracle import compare
from tidemark.plans import ingest, keyed_state, streams, words
from tidemark.plans.custom import jump_process
from tidemark.sources.tables import SCHEMAS, read_table_stream
from tidemark.streaming import jobs, keyed


def _land_in_parts(spark, source, folder, parts, key, bounds=None):
    """Split a table into ``parts`` files by arrival order (the landing folder)."""
    df = spark.read.parquet(source)
    if bounds is None:
        bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(key) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(key) <= edges[i + 1])
        path = os.path.join(folder, f"part-{i:03d}")
        df.where(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _restart_run(spark, sf001, table, key, run):
    landing = tempfile.mkdtemp(prefix="landing-")
    staged = tempfile.mkdtemp(prefix="staged-")
    pieces = _land_in_parts(spark, os.path.join(sf001, f"{table}.parquet"), staged, 3, key)
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="job-"))
    # first run sees one landed file, then the job stops; the rest land later
    for i, piece in enumerate(pieces):
        for name in os.listdir(piece):
            if name.endswith(".parquet"):
                os.link(os.path.join(piece, name), os.path.join(landing, f"{i:03d}-{name}"))
        run(spark, landing, paths)
    return paths


def test_landing_survives_restarts(spark, sf001):
    paths = _restart_run(spark, sf001, "gauge_lines", "line_id", lambda s, src, p: jobs.land_gauge_lines(s, src, p, 1))
    ok, msg = compare(jobs.landed_readings(spark, paths), ingest.PARSE_GAUGE_LINES_SQL, sf001)
    assert ok, msg
    ok, msg = compare(jobs.landed_quarantine(spark, paths), ingest.GAUGE_LINE_REJECTS_SQL, sf001)
    assert ok, msg


def test_word_counts_survive_restarts(spark, sf001):
    paths = _restart_run(spark, sf001, "shift_notes", "note_id", lambda s, src, p: jobs.count_words_stream(s, src, p, 1))
    ok, msg = compare(jobs.word_counts_table(spark, paths), words.WORD_COUNT_SQL, sf001)
    assert ok, msg


def test_alerts_survive_restarts(spark, sf001):
    from tidemark.plans.streams import ALERT_STREAM_SQL

    paths = _restart_run(spark, sf001, "gauge_lines", "line_id", lambda s, src, p: jobs.alert_stream(s, src, p, 1))
    ok, msg = compare(jobs.alert_tables(spark, paths), ALERT_STREAM_SQL, sf001)
    assert ok, msg


def test_gauge_totals_survive_restarts(spark, sf001):
    paths = _restart_run(
        spark, sf001, "gauge_readings", "seq", lambda s, src, p: jobs.gauge_totals_stream(s, src, p, 1)
    )
    ok, msg = compare(jobs.gauge_totals_table(spark, paths), streams.ROLLING_SUM_TABLE_SQL, sf001)
    assert ok, msg


def test_user_keyed_process_on_a_stream_matches_the_batch_rows(spark, sf001):
    schema = "seq bigint, sensor_id string, vc int, previous int"

    def run(s, src, p):
        stream = read_table_stream(s, src, SCHEMAS["gauge_readings"], 1)
        counted = stream.where(F.col("vc").isNotNull()).select("seq", "sensor_id", "vc")
        keyed.run_keyed_process(counted, ["sensor_id"], "seq", jump_process, schema, p)

    paths = _restart_run(spark, sf001, "gauge_readings", "seq", run)
    ok, msg = compare(keyed.keyed_process_output(spark, paths, schema), keyed_state.JUMP_ALERT_SQL, sf001)
    assert ok, msg


def test_history_join_stream_pairs_each_match_once_across_restarts(spark, sf001):
    """Both station tables land in three parts; stops between parts and salting
    must neither lose nor repeat a pair."""
    from tidemark.plans.joins import HISTORY_JOIN_SQL

    landings = []
    for table in ("station_tags", "station_visits"):
        staged = tempfile.mkdtemp(prefix="staged-")
        src = os.path.join(sf001, f"{table}.parquet")
        numbered = spark.read.parquet(src).withColumn("_n", F.monotonically_increasing_id())
        folder = tempfile.mkdtemp(prefix="num-")
        numbered.write.parquet(os.path.join(folder, "t"))
        landings.append((tempfile.mkdtemp(prefix="landing-"), _land_in_parts(spark, os.path.join(folder, "t"), staged, 3, "_n")))
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="job-"))
    for i in range(3):
        for landing, pieces in landings:
            for name in os.listdir(pieces[i]):
                if name.endswith(".parquet"):
                    os.link(os.path.join(pieces[i], name), os.path.join(landing, f"{i:03d}-{name}"))
        jobs.history_join_stream(spark, landings[0][0], landings[1][0], paths, salts=3, max_files_per_trigger=1)
    ok, msg = compare(jobs.history_pairs(spark, paths), HISTORY_JOIN_SQL, sf001)
    assert ok, msg


def test_streamed_folds_carry_state_across_restarts(spark, sf001):
    from tidemark.plans import rolling
    from tidemark.streaming import folds

    cases = [
        (["seq", "sensor_id", "ts", "vc"], folds.rolling_sum_fold, "seq bigint, sensor_id string, ts bigint, vc_sum bigint", rolling.ROLLING_SUM_SQL),
        (["seq", "sensor_id", "vc", "arrived_at"], folds.ttl_value_fold, "seq bigint, sensor_id string, vc int, stored int", keyed_state.TTL_LAST_VALUE_SQL),
    ]
    for cols, fold, schema, sql in cases:

        def run(s, src, p, cols=cols, fold=fold, schema=schema):
            stream = read_table_stream(s, src, SCHEMAS["gauge_readings"], 1)
            counted = stream.where(F.col("vc").isNotNull()).select(*cols)
            keyed.run_keyed_process(counted, ["sensor_id"], "seq", fold, schema, p)

        paths = _restart_run(spark, sf001, "gauge_readings", "seq", run)
        ok, msg = compare(keyed.keyed_process_output(spark, paths, schema), sql, sf001)
        assert ok, msg


def test_keyed_streams_run_with_the_default_state_store(spark, data_root):
    from tidemark.plans import streams

    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(provider, default)
    try:
        tables = os.path.join(data_root, "sf0.001")
        for query in (
            streams.alert_stream,
            streams.custom_keyed_process_stream,
            streams.rolling_sum_stream,
            streams.running_top3_stream,
            streams.ttl_last_value_stream,
            streams.ttl_write_only_stream,
        ):
            assert query(spark, tables).count() > 0
        assert spark.conf.get(provider) == default
    finally:
        spark.conf.set(provider, before)


def test_upserted_tables_keep_one_row_per_key(spark, tmp_path):
    from pyspark.sql import functions as F

    from tidemark.streaming.sinks import read_upserted, upsert_batch

    path, schema = str(tmp_path / "table"), "k string, at int, v int"
    batches = [[("a", 5, 1), ("b", 1, 1), ("", 1, 1)], [("a", 4, 2), ("c", 1, 2)], [], [("b", 2, 3), ("b", 3, 4)]]
    for i, rows in enumerate(batches):
        # the second run stands for a replay after a failure
        for _ in range(2):
            upsert_batch(spark.createDataFrame(rows, schema), i, path, ["k"], F.col("at"), buckets=3)
    found = sorted(tuple(r) for r in read_upserted(spark, path, schema).collect())
    assert found == [("", 1, 1), ("a", 5, 1), ("b", 3, 4), ("c", 1, 2)]


def test_history_join_stream_keeps_its_rows_in_tables(spark):
    """A row meets those of all earlier runs, without a join state that is searched row by row."""
    tags, visits = tempfile.mkdtemp(prefix="tags-"), tempfile.mkdtemp(prefix="visits-")
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="job-"))
    for i in range(2):
        spark.createDataFrame([(1, f"t{i}"), (1, f"t{i}")], "station_no long, tag string").write.mode("append").parquet(tags)
        visit = spark.createDataFrame([(1, f"c{i}", i), (2, "c", i)], "station_no long, crew string, visits int")
        visit.write.mode("append").parquet(visits)
        jobs.history_join_stream(spark, tags, visits, paths, salts=4)
    found = sorted((r.tag, r.crew) for r in jobs.history_pairs(spark, paths).collect())
    assert found == sorted([(f"t{i}", f"c{j}") for i in range(2) for j in range(2)] * 2)
    assert not os.path.exists(os.path.join(paths.checkpoint, "state"))
