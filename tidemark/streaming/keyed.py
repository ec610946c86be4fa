"""User keyed logic on streams, with the same function as the batch form.

:func:`tidemark.operators.udfs.keyed_process` runs ``process(key, rows, state)``
over each key's rows of a table in order. :func:`keyed_process_stream` runs the
same function over a stream: Spark groups each micro-batch by key
(``transformWithStateInPandas``), the key's rows are sorted by the order column,
and the user's ``state`` dict is kept as keyed value state in the stream's
checkpoint, so a stop and restart resumes from it. Results equal the batch
form's as long as the order column rises from one micro-batch to the next (files
land in arrival order).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from tidemark.streaming.jobs import StreamPaths, _run
from tidemark.streaming.sinks import append_batch, read_appended


class UserKeyedProcessor(StatefulProcessor):
    """Calls ``process(key, rows, state)`` once per key and micro-batch, rows in
    ``order_col`` order, with ``state`` restored from and saved to keyed state."""

    def __init__(self, process: Callable[[tuple, pd.DataFrame, dict], pd.DataFrame], order_col: str):
        self.process = process
        self.order_col = order_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.saved = handle.getValueState("user_state", "blob binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf = pdf.sort_values(self.order_col, kind="stable").reset_index(drop=True)
        state = pickle.loads(self.saved.get()[0]) if self.saved.exists() else {}
        out = self.process(tuple(key), pdf, state)
        self.saved.update((pickle.dumps(state),))
        if out is not None and len(out):
            yield out

    def close(self) -> None:
        pass


def _struct(spark: SparkSession, schema: str | StructType) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def keyed_process_stream(
    stream: DataFrame,
    keys: list[str],
    order_col: str,
    process: Callable[[tuple, pd.DataFrame, dict], pd.DataFrame],
    schema: str | StructType,
) -> DataFrame:
    """The streaming form of ``keyed_process``: a streaming DataFrame of the
    rows ``process`` returns (append mode)."""
    return stream.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=UserKeyedProcessor(process, order_col),
        outputStructType=_struct(stream.sparkSession, schema),
        outputMode="Append",
        timeMode="None",
    )


def run_keyed_process(
    stream: DataFrame,
    keys: list[str],
    order_col: str,
    process: Callable[[tuple, pd.DataFrame, dict], pd.DataFrame],
    schema: str,
    paths: StreamPaths,
) -> None:
    """Run :func:`keyed_process_stream` over everything available and append its
    rows to the ``output`` table under ``paths`` (replays overwrite their batch)."""
    out = keyed_process_stream(stream, keys, order_col, process, schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, paths.table("output"))

    _run(out, paths, on_batch)


def keyed_process_output(spark: SparkSession, paths: StreamPaths, schema: str) -> DataFrame:
    return read_appended(spark, paths.table("output"), schema)
