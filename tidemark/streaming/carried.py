"""What one micro-batch leaves for the next, as tables.

Jobs that work in ``foreachBatch`` keep their own state: each micro-batch reads what the
one before it wrote and writes the state after it, under its own id. A replayed batch
reads and overwrites the same folders, so it gives the same state. State that can't be
read is an error: going on without it would lose open windows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.jobs import StreamPaths
from tidemark.streaming.sinks import BATCH, append_batch


def run_batches(stream: DataFrame, paths: StreamPaths, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Handle everything available now in micro-batches, then stop.

    A batch is read by several jobs of its handler, so it is held until the handler is done.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def previous(spark: SparkSession, paths: StreamPaths, name: str, batch_id: int, schema: str) -> DataFrame:
    """State table ``name`` as the batch before ``batch_id`` left it; empty for the first batch."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(paths.table(name), f"{BATCH}={batch_id - 1}"))


def previous_values(spark: SparkSession, paths: StreamPaths, name: str, batch_id: int, schema: str) -> dict:
    """A state table of one row, such as maxima so far, as a dict; None for every column at first."""
    found = previous(spark, paths, name, batch_id, schema)
    row = found.first()
    return row.asDict() if row else dict.fromkeys(found.columns)


def keep_values(spark: SparkSession, values: dict, schema: str, batch_id: int, path: str) -> None:
    """Write the one-row state table that :func:`previous_values` reads."""
    names = [column.split()[0] for column in schema.split(",")]
    append_batch(spark.createDataFrame([tuple(values[n] for n in names)], schema), batch_id, path)


def batches_done(spark: SparkSession, paths: StreamPaths, name: str, schema: str) -> int:
    """How many batches have written state table ``name``."""
    last = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(paths.table(name)).agg(F.max(BATCH)).first()[0]
    return 0 if last is None else last + 1


def highest(*values):
    """The largest value that isn't None."""
    return max((v for v in values if v is not None), default=None)
