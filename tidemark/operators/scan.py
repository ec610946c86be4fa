"""Prefix scans in arrival order that do not put a hot key into one task.

Every "after each row, the result so far" operator (running sums, maxima, the
previous reading, the watermark each row met, ...) is a prefix scan of an
associative operation along an order column, optionally per key. Spark's plain
``Window.partitionBy(key).orderBy(seq)`` sends all rows of one key to one task,
so a gauge holding a third of the data would be processed by one core. Here the
order column is cut into *chunks* at approximate quantiles, and the scan runs in
two levels:

1. inside each ``(key, chunk)``: an ordinary running window, in parallel;
2. across chunks: the per-chunk totals (one row per key and chunk, a small table)
   are scanned per key in chunk order and joined back onto the rows.

The combination is exact for any associative ``sum``, ``max`` or ``min`` (the
latter two also over structs, which gives first/last/arg-max). The number of chunks
follows the number of tasks, so the driver's part stays small however many rows there are.

Only keys with more than ``ROWS_PER_CHUNK`` rows are cut (:func:`add_key_chunks`). Where
there are none, keys are *whole*: a scan is one running window per key, and several scans
in a row share its shuffle and sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from tidemark.session import shuffle_partitions

CHUNK = "_chunk"

SUM, MAX, MIN = "sum", "max", "min"

#: A key with more rows than this is cut into chunks; others stay whole.
ROWS_PER_CHUNK = 1_000_000

#: Marks a ``_chunk`` column under which these keys have one chunk each.
WHOLE = "whole_keys"

#: The ``_chunk`` of keys that stay whole; those of other keys are higher.
UNCUT = 0

#: Tells a chunk's own rows from those put before them by :func:`start_chunks`.
OWN = "_own"

#: Whether Spark removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The most bytes of rows that a task hands to a Python function at a time.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_AGG = {SUM: F.sum, MAX: F.max, MIN: F.min}


def default_chunks(df: DataFrame) -> int:
    """Two chunks for each shuffle partition."""
    return max(8, 2 * shuffle_partitions(df.sparkSession))


def _numeric(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp")).cast("double")
    return F.col(col).cast("double")


def chunk_splits(df: DataFrame, order_col: str, chunks: int | None = None) -> list[float]:
    """Approximate-quantile cut points of ``order_col`` (one small driver result).

    Only ``chunks - 1`` numbers come back to the driver, however large the data.
    """
    n = chunks or default_chunks(df)
    probe = df.select(_numeric(df, order_col).alias("_o"))
    probs = [i / n for i in range(1, n)]
    quantiles = probe.approxQuantile("_o", probs, 1.0 / (4 * n)) if probs else []
    cuts = sorted({q for q in quantiles if not math.isnan(q)})
    splits = [-math.inf, *cuts, math.inf]
    if len(splits) < 3:
        splits = [-math.inf, 0.0, math.inf]
    return splits


def add_chunks(
    df: DataFrame,
    order_col: str,
    chunks: int | None = None,
    splits: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``_chunk``: a range bucket of ``order_col``, rising with it."""
    splits = list(splits) if splits is not None else chunk_splits(df, order_col, chunks)
    with_num = df.withColumn("_o", _numeric(df, order_col))
    bucketed = Bucketizer(
        splits=splits, inputCol="_o", outputCol=CHUNK, handleInvalid="keep"
    ).transform(with_num)
    return bucketed.drop("_o").withColumn(CHUNK, F.col(CHUNK).cast("int"))


def add_key_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    chunks: int | None = None,
    rows_per_chunk: int | None = None,
) -> DataFrame:
    """Add ``_chunk`` for a scan per key: range buckets of ``order_col`` for
    keys with more than ``rows_per_chunk`` rows, ``UNCUT`` for every other key."""
    keys = list(keys)
    if not keys:
        return add_chunks(df, order_col, chunks)
    most = chunks or default_chunks(df)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    busy = counts.where(F.col("_rows") > F.lit(rows_per_chunk or ROWS_PER_CHUNK))
    # a key behind these has less than one chunk's share of all rows, so it may stay whole
    hot_keys = busy.orderBy(F.desc("_rows")).limit(most).select(*keys)
    found = hot_keys.collect()
    if not found:
        return df.select("*", F.lit(UNCUT).alias(CHUNK, metadata={WHOLE: keys}))
    names = [f"_hk{i}" for i in range(len(keys))]
    hot = df.sparkSession.createDataFrame(found, hot_keys.schema).toDF(*names).withColumn("_hot", F.lit(True))
    cond = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
    marked = df.join(F.broadcast(hot), on=cond, how="left").drop(*names)
    splits = chunk_splits(marked.where("_hot"), order_col, most)
    chunked = add_chunks(marked, order_col, splits=splits)
    chunk = F.when(F.col("_hot"), F.col(CHUNK) + F.lit(UNCUT + 1)).otherwise(F.lit(UNCUT))
    return chunked.withColumn(CHUNK, chunk).drop("_hot")


def whole_keys(df: DataFrame) -> list[str] | None:
    """The keys that each have one chunk in ``df``; None if there may be more."""
    return df.schema[CHUNK].metadata.get(WHOLE) if CHUNK in df.columns else None


def between_scans(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df``, ready for the next scan: written out first, unless its keys are whole.

    Scans of whole keys share one shuffle, where others would repeat all work before them.
    """
    return df if whole_keys(df) == list(keys) else cut_lineage(df)


def start_chunks(df: DataFrame, keys: Sequence[str], starts: DataFrame) -> DataFrame:
    """``df`` with the rows of ``starts`` added, for scans that run inside each ``(key, chunk)``.

    The rows of ``starts`` stand for all earlier chunks of their key: they have an order before the
    chunk's own rows, and scans over both give what scans over the whole key would. So each chunk is
    a whole key to the scans that follow, and they share one shuffle. ``_own`` is false for added rows.
    """
    both = df.withColumn(OWN, F.lit(True)).unionByName(starts.withColumn(OWN, F.lit(False)), allowMissingColumns=True)
    return both.withMetadata(CHUNK, {WHOLE: [*keys, CHUNK]})


def _surrogate_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Non-null stand-ins for the keys, so equi-joins keep null-keyed rows."""
    names = []
    for i, k in enumerate(keys):
        # a number stands for itself; other types by their text
        is_number = isinstance(df.schema[k].dataType, T.NumericType)
        value = F.coalesce(F.col(k), F.lit(0)) if is_number else F.coalesce(F.col(k).cast("string"), F.lit(""))
        df = df.withColumn(f"_k{i}", value).withColumn(
            f"_n{i}", F.col(k).isNull()
        )
        names += [f"_k{i}", f"_n{i}"]
    return df, names


def _combine(kind: str, pre: Column, run: Column) -> Column:
    if kind == SUM:
        return F.when(pre.isNull(), run).when(run.isNull(), pre).otherwise(pre + run)
    if kind == MAX:
        return F.greatest(pre, run)
    return F.least(pre, run)


def _frames(ordered: WindowSpec) -> dict[bool, WindowSpec]:
    """The rows up to each row: without it (True) and with it (False)."""
    return {
        True: ordered.rowsBetween(Window.unboundedPreceding, -1),
        False: ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow),
    }


def _is_exclusive(spec: tuple, default: bool) -> bool:
    if len(spec) > 2:
        return spec[2] == "exclusive"
    return default


def cut_lineage(df: DataFrame, name: str = "stage", batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as parquet under the shared checkpoint folder and read it back.

    Used where several outputs or chained scans read one intermediate result;
    without it the work before it would be repeated for every reader. Parquet
    (rather than an RDD checkpoint) lets each reader prune columns and push its
    filters into the scan, and survives the loss of any executor.

    The shuffle files behind the table are removed as soon as it is written. Otherwise
    they would fill the executors' disks until the driver's memory is next cleaned.

    Tables are compressed with zstd: texts take less of the disk, and unlike with snappy
    no buffers as large as a page stay outside the heap.

    With ``batch_bytes``, rows go to Python functions in batches of about this size. Each
    task holds a batch several times, which counts where rows are large.
    """
    from tidemark.session import run_folder

    spark = df.sparkSession
    path = run_folder(spark, name)
    settings = {SHUFFLE_CLEANUP: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.parquet(path, compression="zstd")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.parquet(path)


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: dict[str, tuple],
    *,
    exclusive: bool = False,
    reverse: bool = False,
    chunks: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggs``: the scan of ``kind`` over ``expr``.

    Each entry is ``(kind, expr)`` or ``(kind, expr, "exclusive" | "inclusive")``.

    ``order`` must be a total order within each key; its first column is the one
    cut into chunks. With ``exclusive`` the current row is left out (the value
    "before" the row); with ``reverse`` the scan runs from the end, so an
    exclusive ``min`` of the order gives the *next* row. If ``df`` already has a
    ``_chunk`` column it is reused.
    """
    if whole_keys(df) not in (None, list(keys)):
        df = df.drop(CHUNK)
    if CHUNK not in df.columns:
        df = add_key_chunks(df, keys, order[0], chunks)
    row_order = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    if whole_keys(df) is not None:
        running = _frames(Window.partitionBy(*keys).orderBy(*row_order))
        return df.select(
            "*", *[_AGG[a[0]](a[1]).over(running[_is_exclusive(a, exclusive)]).alias(n) for n, a in aggs.items()]
        )
    d, kcols = _surrogate_keys(df, keys)
    names = list(aggs)
    d = d.select("*", *[aggs[n][1].alias(f"_in_{n}") for n in names])

    # Chunk totals aggregate map-side before their (small) shuffle; the rows
    # themselves are shuffled once, by (key, chunk), for the running window, and
    # the join back onto them reuses that partitioning.
    totals = d.groupBy(*kcols, CHUNK).agg(
        *[_AGG[aggs[n][0]](F.col(f"_in_{n}")).alias(f"_tot_{n}") for n in names]
    )
    chunk_order = F.col(CHUNK).desc() if reverse else F.col(CHUNK).asc()
    across = (
        Window.partitionBy(*kcols).orderBy(chunk_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = totals.select(
        *kcols,
        CHUNK,
        *[_AGG[aggs[n][0]](F.col(f"_tot_{n}")).over(across).alias(f"_pre_{n}") for n in names],
    )

    frames = _frames(Window.partitionBy(*kcols, CHUNK).orderBy(*row_order))
    d = d.select(
        "*",
        *[
            _AGG[aggs[n][0]](F.col(f"_in_{n}"))
            .over(frames[_is_exclusive(aggs[n], exclusive)])
            .alias(f"_run_{n}")
            for n in names
        ],
    )
    joined = d.join(before, on=[*kcols, CHUNK], how="inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            _combine(aggs[n][0], F.col(f"_pre_{n}"), F.col(f"_run_{n}")).alias(n)
            for n in names
        ],
    )
    return out


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    *,
    prefix: str = "prev_",
    reverse: bool = False,
    chunks: int | None = None,
) -> DataFrame:
    """Add ``prefix + col`` holding the previous row's values within the key.

    With ``reverse`` it is the next row instead. A struct column ``prefix +
    "row"`` is also added; it is null when there is no such row, which tells a
    missing row apart from a row whose values are null.
    """
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in cols])
    kind = MIN if reverse else MAX
    out = prefix_scan(
        df, keys, order, {f"{prefix}row": (kind, packed)},
        exclusive=True, reverse=reverse, chunks=chunks,
    )
    return out.select("*", *[F.col(f"{prefix}row.{c}").alias(f"{prefix}{c}") for c in cols])
