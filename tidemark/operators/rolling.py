"""Rolling aggregations: one updated result per input row, in arrival order.

All of them are prefix scans per key along an explicit order column (a DataFrame
has no order of its own). Sums, maxima, "first row" and "row holding the maximum"
are associative, so they run on the chunked scan of :mod:`tidemark.operators.scan`
and a hot key is split across tasks. The running top-k uses k chained running
maxima (each a scan), which is linear per key instead of the quadratic cumulative
list. A chunk of a hot key starts with the k largest values before it, so these
scans run inside chunks. The running histogram carries the histogram of earlier
chunks into each chunk and finishes inside the chunk with a small fold over its
sorted rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.scan import (
    CHUNK,
    MAX,
    MIN,
    OWN,
    SUM,
    UNCUT,
    WHOLE,
    add_key_chunks,
    between_scans,
    prefix_scan,
    start_chunks,
    whole_keys,
)

#: Histograms held in memory at a time while a chunk is folded.
HISTOGRAMS_PER_SLICE = 1000


def rolling(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    *,
    first_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<v>_sum``, ``<v>_max``, ``<v>_count`` and ``first_<c>`` per row.

    ``first_<c>`` is ``c`` of the key's first row (null if that value is null).
    """
    v = F.col(value_col)
    aggs = {
        "_sum": (SUM, v.cast("bigint")),
        "_max": (MAX, v),
        "_count": (SUM, F.when(v.isNotNull(), F.lit(1)).cast("bigint")),
    }
    if first_cols:
        aggs["_first"] = (MIN, F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"f_{c}") for c in first_cols]))
    out = prefix_scan(df, keys, order, aggs)
    out = out.withColumnsRenamed(
        {"_sum": f"{value_col}_sum", "_max": f"{value_col}_max", "_count": f"{value_col}_count"}
    )
    for c in first_cols:
        out = out.withColumn(f"first_{c}", F.col(f"_first.f_{c}"))
    return out.drop("_first") if first_cols else out


def rolling_max_by(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, carry: Sequence[str]
) -> DataFrame:
    """The whole earlier-or-current row with the largest value; earliest wins ties.

    Adds ``max_<order>`` and ``max_<c>`` for ``value_col`` and each ``carry``.
    """
    packed = F.struct(
        F.col(value_col).alias("v"),
        (-F.col(order_col)).alias("neg_order"),
        F.col(order_col).alias("o"),
        *[F.col(c).alias(f"c_{c}") for c in carry],
    )
    out = prefix_scan(df, keys, [order_col], {"_best": (MAX, packed)})
    return out.select(
        *[c for c in df.columns],
        F.col("_best.o").alias(f"max_{order_col}"),
        F.col("_best.v").alias(f"max_{value_col}"),
        *[F.col(f"_best.c_{c}").alias(f"max_{c}") for c in carry],
    )


def running_top_k(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, k: int
) -> DataFrame:
    """After each row, the ``k`` largest values so far per key, descending,
    duplicates kept (fewer while the key has fewer rows). Adds ``top``.

    Inserting ``v`` into a sorted top list changes its j-th entry to
    ``max(old_j, min(v, old_{j-1}))``. Unrolled, the j-th largest after a row is
    the running maximum of ``min(v, (j-1)-th largest before that row)``, and the
    "before" value is the same running maximum with the row left out. So the
    list takes ``k`` hot-key-safe scans, each computing both frames at once.
    """
    cur = df if whole_keys(df) == list(keys) else add_key_chunks(df.drop(CHUNK), keys, order_col)
    if whole_keys(cur) != list(keys):
        started = start_chunks(cur, keys, _largest_before_chunks(cur, keys, order_col, value_col, k))
        return running_top_k(started, [*keys, CHUNK], order_col, value_col, k).where(OWN).drop(OWN)
    v = F.col(value_col)
    names = []
    cand = v
    for j in range(1, k + 1):
        aggs = {f"_m{j}": (MAX, cand, "inclusive")}
        if j < k:
            aggs[f"_b{j}"] = (MAX, cand, "exclusive")
        cur = prefix_scan(cur, keys, [order_col], aggs)
        names.append(f"_m{j}")
        if j < k:
            before = F.col(f"_b{j}")
            cand = F.when(before.isNotNull(), F.least(v, before))
            cur = between_scans(cur, keys)
    top = F.filter(F.array(*[F.col(n) for n in names]), lambda x: x.isNotNull())
    return cur.withColumn("top", top).drop(*names, *[f"_b{j}" for j in range(1, k)])


def _largest_before_chunks(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, k: int
) -> DataFrame:
    """For each chunk of a busy key, the ``k`` largest values of its earlier chunks, one a row."""
    by_value = Window.partitionBy(*keys, CHUNK).orderBy(F.desc(value_col))
    busy = df.where(F.col(CHUNK) != F.lit(UNCUT)).select(*keys, CHUNK, order_col, value_col)
    largest = busy.withColumn("_place", F.row_number().over(by_value)).where(F.col("_place") <= F.lit(k))
    so_far = running_top_k(largest.withMetadata(CHUNK, {WHOLE: list(keys)}), keys, CHUNK, value_col, k)
    # a list only grows with its key's rows, so a chunk's largest list is its last
    ends = so_far.groupBy(*keys, CHUNK).agg(F.max("top").alias("top"), F.max(order_col).alias(order_col))
    following = F.lead(CHUNK).over(Window.partitionBy(*keys).orderBy(CHUNK))
    starts = ends.withColumn("_next", following).where(F.col("_next").isNotNull())
    return starts.select(*keys, F.col("_next").alias(CHUNK), order_col, F.explode("top").alias(value_col))


def running_histogram(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_schema: str,
    carry: Sequence[str],
) -> DataFrame:
    """After each row, the map ``value -> occurrences so far`` for its key.

    The rows of a key are cut into chunks. Counts per (key, chunk, value) are
    aggregated in Spark; one pandas pass per key over that small table (chunks x
    distinct values) gives the histogram each chunk starts from. It goes before the
    chunk's sorted rows, which a task then folds as they come: it holds one map and
    a slice of the output, however long the chunk.
    """
    d = df if CHUNK in df.columns else add_key_chunks(df, keys, order_col)
    counts = d.groupBy(*keys, CHUNK, value_col).agg(F.count(F.lit(1)).alias("_c"))
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in d.schema if f.name in keys)
    value_type = d.schema[value_col].dataType.simpleString()
    start_schema = f"{key_schema}, {CHUNK} int, _start map<{value_type},bigint>"

    def carry_counts(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK, kind="stable")
        hist: dict = {}
        rows = []
        for chunk, part in pdf.groupby(CHUNK, sort=True):
            rows.append({**{k: part[k].iloc[0] for k in keys}, CHUNK: int(chunk), "_start": dict(hist)})
            for value, c in zip(part[value_col].tolist(), part["_c"].tolist()):
                hist[value] = hist.get(value, 0) + int(c)
        return pd.DataFrame(rows, columns=[*keys, CHUNK, "_start"])

    start = counts.groupBy(*keys).applyInPandas(carry_counts, schema=start_schema)
    cols = list(dict.fromkeys([*keys, CHUNK, order_col, value_col, *carry]))
    rows = d.select(*cols, F.lit(None).cast(f"map<{value_type},bigint>").alias("_start"))
    # zeros, as pandas would turn integers beside nulls into floats
    zeros = {f.name: F.lit(0).cast(f.dataType) for f in rows.schema if isinstance(f.dataType, T.NumericType)}
    start = start.withColumns({n: zero for n, zero in zeros.items() if n not in start.columns})
    rows = rows.unionByName(start, allowMissingColumns=True)
    rows = rows.repartition(*keys, CHUNK).sortWithinPartitions(
        *keys, CHUNK, F.col("_start").isNull(), F.col(order_col)
    )

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hist: dict = {}
        for batch in batches:
            for low in range(0, len(batch), HISTOGRAMS_PER_SLICE):
                pdf = batch.iloc[low : low + HISTOGRAMS_PER_SLICE]
                snapshots, is_row = [], []
                for first, value in zip(pdf["_start"].tolist(), pdf[value_col].tolist()):
                    is_row.append(first is None)
                    if first is not None:
                        hist = dict(first)
                        continue
                    hist[value] = hist.get(value, 0) + 1
                    snapshots.append(dict(hist))
                out = pdf.loc[is_row, list(carry)].copy()
                out["histogram"] = snapshots
                yield out

    return rows.mapInPandas(fold, schema=out_schema)


def word_positions_running(tokens: DataFrame, order: Sequence[str]) -> DataFrame:
    """For each token occurrence, how many times its word occurred so far."""
    return prefix_scan(tokens, ["word"], order, {"n": (SUM, F.lit(1).cast("bigint"))})


__all__ = [
    "rolling",
    "rolling_max_by",
    "running_histogram",
    "running_top_k",
    "word_positions_running",
]
