"""User-supplied logic, for what a Column expression cannot state.

Every entry point takes plain Python (pandas) callables and runs them through
Arrow-batched pandas UDFs, never row-at-a-time Python UDFs:

* :func:`map_column`: a vectorised per-row function used as a projection,
  a predicate or a key (``pandas_udf``);
* :func:`expand_rows`: zero or more output rows per input row (``mapInPandas``);
* :func:`map_with_lifecycle`: setup and teardown once per task around the rows;
* :func:`fold`: an accumulator with create / add / merge / finish, folded per
  task first and merged per key after one shuffle of small partial states, so a
  hot key costs one partial per task;
* :func:`apply_to_windows`: a function over all rows of each window, with bounds;
* :func:`keyed_process`: per-key logic over rows in arrival order, with state;
* :func:`co_process`: the same over two differently typed inputs;
* :func:`project_pairs`: a projection of each matched pair of a join.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_column(
    fn: Callable[..., pd.Series], return_type: str, *cols: str | Column
) -> Column:
    """A vectorised function of one or more columns as a Column."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return udf(*[F.col(c) if isinstance(c, str) else c for c in cols])


def expand_rows(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``fn`` to every Arrow batch; it may return any number of rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema=schema)


def map_with_lifecycle(
    df: DataFrame,
    setup: Callable[[int], Any],
    fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
    teardown: Callable[[Any], None],
    schema: str,
) -> DataFrame:
    """Run ``setup(partition_id)`` once per task before its rows, ``fn(resource,
    batch)`` per batch and ``teardown(resource)`` once after them, even when the
    task fails. On a stream, this happens once per task of every micro-batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        resource = setup(ctx.partitionId() if ctx else 0)
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema=schema)


def fold(
    df: DataFrame,
    keys: Sequence[str],
    create: Callable[[], Any],
    add: Callable[[Any, pd.DataFrame], Any],
    merge: Callable[[Any, Any], Any],
    finish: Callable[[Any], dict],
    schema: str,
) -> DataFrame:
    """Fold each key's rows with a user accumulator.

    Each task folds its own rows per key (``create`` then ``add`` per batch), the
    partial accumulators (pickled, one per key and task) are shuffled by key,
    merged with ``merge`` and turned into one output row by ``finish``, which
    returns a dict of the non-key output columns.
    """
    key_list = list(keys)
    key_schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in df.schema if f.name in key_list
    )

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for pdf in batches:
            for k, part in pdf.groupby(key_list, sort=False, dropna=False):
                k = k if isinstance(k, tuple) else (k,)
                acc = accs.get(k)
                accs[k] = add(create() if acc is None else acc, part)
        rows = [(*k, pickle.dumps(acc)) for k, acc in accs.items()]
        yield pd.DataFrame(rows, columns=[*key_list, "_acc"])

    partials = df.mapInPandas(partial, schema=f"{key_schema}, _acc binary")

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for blob in pdf["_acc"]:
            part = pickle.loads(blob)
            acc = part if acc is None else merge(acc, part)
        out = {k: [pdf[k].iloc[0]] for k in key_list}
        out.update({name: [value] for name, value in finish(acc).items()})
        return pd.DataFrame(out)

    return partials.groupBy(*key_list).applyInPandas(combine, schema=schema)


def _frame(results: list) -> pd.DataFrame:
    """One DataFrame from per-group results given as DataFrames or row dicts."""
    if all(isinstance(r, dict) for r in results):
        return pd.DataFrame(results)
    return pd.concat([pd.DataFrame([r]) if isinstance(r, dict) else r for r in results], ignore_index=True)


def apply_to_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: str,
    fn: Callable[..., pd.DataFrame | dict],
    schema: str,
    slide: str | None = None,
    batched: bool = False,
) -> DataFrame:
    """Run a user function over all rows of each key and window (no keys: one
    global window per time bucket).

    Per window (default): ``fn(key, start, end, rows)`` returns a DataFrame, or
    a dict for one output row. Batched: ``fn(rows)`` receives many *whole*
    windows at once, with ``window_start`` and ``window_end`` columns beside the
    keys, and returns a DataFrame; vectorised logic (``rows.groupby(...)``) then
    costs one Python call per Arrow batch instead of one per window.

    Rows are hash-partitioned by (key, window) and sorted, then streamed through
    in Arrow batches; a window is never split between calls, and only the
    windows of the current batch are held in memory.
    """
    w = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    framed = df.withColumn("_w", w).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}
    ).drop("_w")
    group = [*keys, "window_start", "window_end"]
    laid_out = framed.repartition(*group).sortWithinPartitions(*group)
    key_list = list(keys)

    def per_window(part: pd.DataFrame) -> list:
        ids = part.groupby(group, sort=False, dropna=False).ngroup().to_numpy()
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(part)]
        rows = part.drop(columns=["window_start", "window_end"])
        starts, ends = part["window_start"].to_numpy(), part["window_end"].to_numpy()
        outs = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            key = tuple(rows[k].iat[a] for k in key_list)
            outs.append(fn(key, pd.Timestamp(starts[a]), pd.Timestamp(ends[a]), rows.iloc[a:b]))
        return outs

    def handle(part: pd.DataFrame) -> pd.DataFrame | None:
        if batched:
            return fn(part.reset_index(drop=True))
        outs = per_window(part)
        return _frame(outs) if outs else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: pd.DataFrame | None = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            # the last window may go on in the next batch: hold it back
            ids = pdf.groupby(group, sort=False, dropna=False).ngroup().to_numpy()
            tail = int(np.flatnonzero(ids != ids[-1])[-1]) + 1 if (ids != ids[-1]).any() else 0
            done, pending = pdf.iloc[:tail], pdf.iloc[tail:]
            if len(done):
                out = handle(done)
                if out is not None and len(out):
                    yield out
        if pending is not None and len(pending):
            out = handle(pending)
            if out is not None and len(out):
                yield out

    return laid_out.mapInPandas(run, schema=schema)


def keyed_process(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    process: Callable[[tuple, pd.DataFrame, dict], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``process(key, rows, state)`` over each key's rows in ``order_col``
    order; ``state`` is a per-key dict that survives from one call to the next.

    Rows are hash-partitioned by key and sorted within partitions, then streamed
    through in Arrow batches, so a key's rows are never gathered in memory at
    once: only the key's state is kept. Logic that is sequential per key runs
    its key in one task by nature; associative logic belongs in :func:`fold` or
    the prefix scans. On a stream, the same function runs with checkpointed
    state through :func:`tidemark.streaming.keyed.keyed_process_stream`. Logic that
    needs timers is a :class:`tidemark.operators.timers.KeyedLogic`.
    """
    key_list = list(keys)
    laid_out = df.repartition(*key_list).sortWithinPartitions(*key_list, order_col)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, {}
        for pdf in batches:
            for values, part in pdf.groupby(key_list, sort=False, dropna=False):
                # a missing key comes as NaN, which doesn't equal the one of the last batch
                key = tuple(None if pd.isna(v) else v for v in values)
                if key != current:
                    # rows are sorted by key, so the key before is done
                    current, state = key, {}
                out = process(key, part, state)
                if out is not None and len(out):
                    yield out

    return laid_out.mapInPandas(run, schema=schema)


def co_process(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_col: str,
    left_cols: dict[str, Column],
    right_cols: dict[str, Column],
    process: Callable[[tuple, pd.DataFrame, dict], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Two inputs of different types keyed together: each side is mapped to a
    common schema with an ``input`` tag, then processed per key as one ordered
    sequence sharing one state."""
    a = left.select(F.lit("left").alias("input"), *[c.alias(n) for n, c in left_cols.items()])
    b = right.select(F.lit("right").alias("input"), *[c.alias(n) for n, c in right_cols.items()])
    return keyed_process(a.unionByName(b), keys, order_col, process, schema)


def project_pairs(
    joined: DataFrame, fn: Callable[..., pd.Series], return_type: str, cols: Sequence[str], name: str
) -> DataFrame:
    """Add ``name`` = ``fn`` applied to columns of each matched pair."""
    return joined.withColumn(name, map_column(fn, return_type, *cols))
