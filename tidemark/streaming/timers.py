"""User logic on streams, with state and timers: the same :class:`KeyedLogic` as on tables.

Each micro-batch is laid out by key and sorted by Spark, and its rows stream through the
logic one by one. So a task holds the state of one key, however many rows the key has. A
key's state and pending timers go before its rows of the next micro-batch.

Before a row is handled, the timers that its clock has reached fire. A key that sends
nothing more has its timers fired too, once the clock of the whole stream is past them. So
the rows that come out are those of the table form, however the stream is cut into
micro-batches, as long as the clock rises from one micro-batch to the next.

A stream has no end. When a feed is over, :func:`timed_output` adds what the timers still
pending give, and :func:`co_output` what the rows still waiting give.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.timers import CLOCK, KeyedLogic, KeyRun, clock_micros, output_schema, to_batches
from tidemark.streaming.carried import batches_done, highest, keep_values, previous, previous_values, run_batches
from tidemark.streaming.jobs import StreamPaths, _run
from tidemark.streaming.sinks import BATCH, append_batch, read_appended

OUTPUT, WAITING, REACHED = "output", "waiting", "reached"
#: In the output table, rows with a value here hold the state of a key after their micro-batch.
SAVED = "_saved"
KEY = "_key"
REACHED_SCHEMA = "left bigint, right bigint"
#: Output rows made at a time; one may hold a whole histogram.
ROWS_AT_ONCE = 1000


def _handled(
    rows: DataFrame,
    saved: DataFrame | None,
    keys: Sequence[str],
    order: Sequence[str],
    logic: KeyedLogic,
    schema: str,
    until: int | None = None,
) -> DataFrame:
    """The logic's output for ``rows``, and then one row with the state of each key.

    ``rows`` have a clock. Timers due at ``until`` fire after a key's last row.
    """
    names = [c for c in rows.columns if c != CLOCK]
    whole = rows.withColumn(SAVED, F.lit(None).cast("binary"))
    if saved is not None:
        whole = whole.unionByName(saved.select(f"{KEY}.*", SAVED), allowMissingColumns=True)
    first = F.col(SAVED).isNull()  # false, which a saved state has, comes before true
    laid_out = whole.repartition(*keys).sortWithinPartitions(*keys, first, *order)
    key_fields = ", ".join(f"{k}: {rows.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{schema}, {KEY} struct<{key_fields}>, {SAVED} binary"
    arrow, make_row, at = output_schema(rows, schema), Row(*names), [names.index(k) for k in keys]
    nothing = (None,) * (len(arrow) - 2)

    def left(run: KeyRun) -> Iterator[tuple]:
        if until is not None:
            yield from ((*out, None, None) for out in run.advance(until))
        state, pending = run.saved()
        if state or pending:
            yield (*nothing, dict(zip(keys, run.key)), pickle.dumps((run.key, (state, pending))))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        run: KeyRun | None = None
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in (*names, CLOCK, SAVED)]
            for *values, clock, before in zip(*columns):
                key = tuple(values[i] for i in at)
                if run is None or run.key != key:
                    if run is not None:
                        yield from left(run)
                    run = KeyRun(logic, key, pickle.loads(before)[1] if before else None)
                if before is None:
                    for out in run.take(make_row(*values), clock):
                        yield (*out, None, None)
        if run is not None:
            yield from left(run)

    return laid_out.mapInArrow(lambda batches: to_batches(results(batches), arrow, ROWS_AT_ONCE), schema)


def _states(spark: SparkSession, paths: StreamPaths, batch_id: int) -> DataFrame | None:
    """The keys' states before a micro-batch, None before the first one."""
    if batch_id == 0:
        return None
    written = spark.read.parquet(os.path.join(paths.table(OUTPUT), f"{BATCH}={batch_id - 1}"))
    return written.where(F.col(SAVED).isNotNull()).select(KEY, SAVED)


def _is_late(time: Column, reached: int | None) -> Column:
    return F.lit(False) if reached is None else F.coalesce(time <= F.lit(reached), F.lit(False))


def run_ordered_process(
    stream: DataFrame, keys: Sequence[str], order_col: str, logic: KeyedLogic, schema: str, paths: StreamPaths
) -> None:
    """Run logic without timers over everything available and append its rows to the ``output`` table."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(CLOCK, F.lit(None).cast("long"))
        saved = _states(batch.sparkSession, paths, batch_id)
        append_batch(_handled(rows, saved, keys, [order_col], logic, schema), batch_id, paths.table(OUTPUT))

    _run(stream, paths, on_batch)


def run_timed_process(
    stream: DataFrame,
    keys: Sequence[str],
    order_col: str,
    clock_col: str,
    logic: KeyedLogic,
    schema: str,
    paths: StreamPaths,
    disorder_s: int = 10,
) -> None:
    """The streaming form of :func:`tidemark.operators.timers.timed_process`.

    It runs the logic over everything available and appends its rows to the ``output`` table.
    ``disorder_s`` is how many seconds the clock of a micro-batch may lie behind the latest
    one of the micro-batches before it. Rows further behind are dropped, and the timers of silent keys
    wait that much longer.
    """
    behind = disorder_s * 1_000_000

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = previous_values(spark, paths, REACHED, batch_id, REACHED_SCHEMA)["left"]
        rows = batch.where(~_is_late(F.col(CLOCK), None if latest is None else latest - behind))
        latest = highest(latest, batch.agg(F.max(CLOCK)).first()[0])
        until = None if latest is None else latest - behind
        saved = _states(spark, paths, batch_id)
        keep_values(spark, {"left": latest, "right": None}, REACHED_SCHEMA, batch_id, paths.table(REACHED))
        append_batch(_handled(rows, saved, keys, [order_col], logic, schema, until), batch_id, paths.table(OUTPUT))

    _run(stream.withColumn(CLOCK, clock_micros(stream, clock_col)), paths, on_batch)


def run_co_process(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    logic: KeyedLogic,
    schema: str,
    lateness_s: int,
    paths: StreamPaths,
) -> None:
    """Two streams keyed together: one ``logic`` with one state, in event-time order.

    Both streams have the same columns, among them ``time_col``, the event time in
    microseconds, and ``order``, which orders rows of one instant. ``logic`` needs no
    timers. Rows wait in a table until the slower stream is ``lateness_s`` seconds past them, so
    either may be read ahead of the other. Rows that are later than that are dropped.
    """
    behind, side = lateness_s * 1_000_000, "_side"

    def passed(latest: dict) -> int | None:
        return None if None in latest.values() else min(latest.values()) - behind

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark, time = batch.sparkSession, F.col(time_col)
        latest = previous_values(spark, paths, REACHED, batch_id, REACHED_SCHEMA)
        rows = batch.where(~_is_late(time, passed(latest))).drop(side)
        if batch_id:
            rows = rows.unionByName(previous(spark, paths, WAITING, batch_id, rows.schema))
        newest = batch.agg(*[F.max(F.when(F.col(side) == name, time)) for name in latest]).first()
        latest = {name: highest(before, at) for (name, before), at in zip(latest.items(), newest)}
        is_ready = _is_late(time, passed(latest))
        append_batch(rows.where(~is_ready), batch_id, paths.table(WAITING))
        keep_values(spark, latest, REACHED_SCHEMA, batch_id, paths.table(REACHED))
        ready = rows.where(is_ready).withColumn(CLOCK, F.lit(None).cast("long"))
        saved = _states(spark, paths, batch_id)
        append_batch(_handled(ready, saved, keys, [time_col, *order], logic, schema), batch_id, paths.table(OUTPUT))

    sides = [stream.withColumn(side, F.lit(name)) for stream, name in ((left, "left"), (right, "right"))]
    run_batches(sides[0].unionByName(sides[1]), paths, on_batch)


def _written(spark: SparkSession, paths: StreamPaths, schema: str) -> DataFrame:
    return read_appended(spark, paths.table(OUTPUT), f"{schema}, {SAVED} binary").where(F.col(SAVED).isNull()).drop(SAVED)


def timed_output(
    spark: SparkSession, paths: StreamPaths, schema: str, ended: KeyedLogic | None = None
) -> DataFrame:
    """The rows written so far. With ``ended``, the logic, the feed counts as over: timers
    still pending fire now. The saved states are only read, so the stream can go on later."""
    written = _written(spark, paths, schema)
    if ended is None:
        return written
    saved = _states(spark, paths, batches_done(spark, paths, REACHED, REACHED_SCHEMA))
    if saved is None:
        return written
    arrow = output_schema(saved, schema)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for blob in batch.column(0).to_pylist():
                key, state = pickle.loads(blob)
                yield from KeyRun(ended, key, state).advance(None)

    return written.unionByName(
        saved.select(SAVED).mapInArrow(lambda batches: to_batches(results(batches), arrow), schema)
    )


def co_output(
    spark: SparkSession,
    paths: StreamPaths,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    logic: KeyedLogic,
    schema: str,
) -> DataFrame:
    """All rows of :func:`run_co_process` once both streams are over: waiting rows are handled too."""
    written = _written(spark, paths, schema)
    done = batches_done(spark, paths, REACHED, REACHED_SCHEMA)
    if not done:
        return written
    waiting = spark.read.parquet(os.path.join(paths.table(WAITING), f"{BATCH}={done - 1}"))
    rows = waiting.withColumn(CLOCK, F.lit(None).cast("long"))
    rest = _handled(rows, _states(spark, paths, done), keys, [time_col, *order], logic, schema)
    return written.unionByName(rest.where(F.col(SAVED).isNull()).drop(KEY, SAVED))
