"""User logic for each key with state and timers.

The logic is a :class:`KeyedLogic`: ``row`` is called for each row of a key in order,
``timer`` for each timer that comes due. Both may set and cancel timers and change the
key's state, and return any number of output rows.

Time is a column of the data, never the clock of the run, so results are repeatable:

* processing time: the recorded arrival time of each row;
* event time: the watermark that each row met on arrival
  (:func:`tidemark.operators.lateness.watermark_seconds`).

Before a row is handled, the timers whose time its clock has reached fire, in order.
Timers still pending when the input ends fire then. :func:`timed_process` runs the logic
over a table; :mod:`tidemark.streaming.timers` runs the same logic on a stream.
"""

from __future__ import annotations

import datetime as dt
import heapq
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

CLOCK = "_clock"

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def instant(micros: int) -> dt.datetime:
    """A TIMESTAMP value for an output row."""
    return _EPOCH + dt.timedelta(microseconds=micros)


class Timers:
    """The pending timers of one key: instants in microseconds since 1970, each at most once."""

    def __init__(self, pending: Iterable[int] = ()):
        self._pending = set(pending)
        self._queue = sorted(self._pending)

    def set(self, at: int) -> None:
        if at not in self._pending:
            self._pending.add(at)
            heapq.heappush(self._queue, at)

    def cancel(self, at: int) -> None:
        self._pending.discard(at)

    def next(self) -> int | None:
        """The earliest pending instant."""
        while self._queue and self._queue[0] not in self._pending:
            heapq.heappop(self._queue)
        return self._queue[0] if self._queue else None

    def pop_due(self, clock: int | None) -> int | None:
        """Take the earliest timer that ``clock`` has reached; without a clock, the earliest."""
        at = self.next()
        if at is None or (clock is not None and at > clock):
            return None
        self._pending.remove(heapq.heappop(self._queue))
        return at

    def pending(self) -> list[int]:
        return sorted(self._pending)


class KeyedLogic:
    """What happens for each row and each due timer of a key. Subclass and override.

    ``state`` is the key's own dict. ``clock`` is the time at which a row arrived, None if
    it has none. Output rows are tuples in the order of the output columns.
    """

    def row(self, key: tuple, row: Row, clock: int | None, state: dict, timers: Timers) -> Iterable[tuple]:
        return ()

    def timer(self, key: tuple, at: int, state: dict, timers: Timers) -> Iterable[tuple]:
        return ()


class KeyRun:
    """The logic at work on one key: its state and timers, which can be saved and restored."""

    def __init__(self, logic: KeyedLogic, key: tuple, saved: tuple[dict, list[int]] | None = None):
        self.logic, self.key = logic, key
        self.state, pending = saved or ({}, [])
        self.timers = Timers(pending)

    def advance(self, clock: int | None) -> Iterator[tuple]:
        """Fire what is due at ``clock``; None stands for the end of the input."""
        while (at := self.timers.pop_due(clock)) is not None:
            yield from self.logic.timer(self.key, at, self.state, self.timers)

    def take(self, row: Row, clock: int | None) -> Iterator[tuple]:
        if clock is not None:
            yield from self.advance(clock)
        yield from self.logic.row(self.key, row, clock, self.state, self.timers)

    def saved(self) -> tuple[dict, list[int]]:
        return self.state, self.timers.pending()


def clock_micros(df: DataFrame, clock_col: str) -> Column:
    """The clock in microseconds since 1970, from a TIMESTAMP column or one of microseconds."""
    is_time = df.schema[clock_col].dataType.typeName().startswith("timestamp")
    return F.unix_micros(F.col(clock_col).cast("timestamp")) if is_time else F.col(clock_col).cast("long")


def output_schema(df: DataFrame, schema: str) -> pa.Schema:
    """The Arrow form of an output schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)


def to_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``size`` rows, made while the rows come in."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = [pa.array(values, field.type) for values, field in zip(zip(*held), schema)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()


def timed_process(
    df: DataFrame, keys: Sequence[str], order_col: str, clock_col: str, logic: KeyedLogic, schema: str
) -> DataFrame:
    """Run ``logic`` over each key's rows in ``order_col`` order, with timers on ``clock_col``.

    Rows are hash-partitioned by key and sorted within partitions. They stream through one
    by one; only the current key's state and timers are held. A null key is a key of its
    own. The logic is sequential, so one key's rows stay in one task: what an aggregate or
    a prefix scan can state belongs there.
    """
    key_list = list(keys)
    names = df.columns
    clocked = df.withColumn(CLOCK, clock_micros(df, clock_col))
    laid_out = clocked.repartition(*key_list).sortWithinPartitions(*key_list, order_col)
    arrow = output_schema(df, schema)
    make_row = Row(*names)
    at = [names.index(k) for k in key_list]

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        run: KeyRun | None = None
        for batch in batches:
            clocks = batch.column(CLOCK).to_pylist()
            columns = [batch.column(name).to_pylist() for name in names]
            for values, clock in zip(zip(*columns), clocks):
                key = tuple(values[i] for i in at)
                if run is None or run.key != key:
                    if run is not None:
                        yield from run.advance(None)
                    run = KeyRun(logic, key)
                yield from run.take(make_row(*values), clock)
        if run is not None:
            yield from run.advance(None)

    return laid_out.mapInArrow(lambda batches: to_batches(results(batches), arrow), schema)
