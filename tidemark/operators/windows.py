"""Window assigners and evaluators over event or processing time.

Time windows are Spark's own ``window`` and aggregations: tumbling and sliding
windows are epoch-aligned and empty windows produce nothing. Aggregations are
partial-then-final (map-side combine), so a hot key only costs one small partial
row per task. Evaluators that must keep every row of a window (contents) collect
them, because their output is exactly that list.

Sessions and count windows depend on arrival order inside a key and are built on
:mod:`tidemark.operators.scan`, which splits hot keys across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import interval
from tidemark.operators.scan import (
    CHUNK,
    MAX,
    SUM,
    add_key_chunks,
    between_scans,
    cut_lineage,
    prefix_scan,
    previous_row,
    whole_keys,
)


def _window(time_col: str, size_s: float, slide_s: float | None) -> Column:
    if slide_s is None or slide_s == size_s:
        return F.window(F.col(time_col), interval(size_s))
    return F.window(F.col(time_col), interval(size_s), interval(slide_s))


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_s: float,
    aggs: Sequence[Column],
    slide_s: float | None = None,
    with_end: bool = True,
) -> DataFrame:
    """Group rows by key and time window and evaluate ``aggs``.

    Output: keys, ``window_start``, optionally ``window_end``, then the aggregates.
    """
    grouped = df.groupBy(*keys, _window(time_col, size_s, slide_s).alias("w")).agg(*aggs)
    bounds = [F.col("w.start").alias("window_start")]
    if with_end:
        bounds.append(F.col("w.end").alias("window_end"))
    rest = [c for c in grouped.columns if c not in (*keys, "w")]
    return grouped.select(*keys, *bounds, *rest)


def window_aggregate_by_offset(
    df: DataFrame, keys: Sequence[str], time_col: str, size_s: int, aggs: Sequence[Column], slide_s: int
) -> DataFrame:
    """The rows of :func:`window_aggregate` for sliding windows, where most groups are small.

    Windows that don't overlap are grouped together, one set for each offset of the slide. So no
    row is copied into all its windows at once, which would multiply the groups that a
    task holds. ``df`` is read once for each offset, so it should be cheap to read.
    """
    if size_s % slide_s:
        return window_aggregate(df, keys, time_col, size_s, aggs, slide_s)
    sets = []
    for offset in range(0, size_s, slide_s):
        window = F.window(F.col(time_col), interval(size_s), interval(size_s), interval(offset))
        sets.append(df.groupBy(*keys, window.alias("w")).agg(*aggs))
    grouped = reduce(DataFrame.unionByName, sets)
    rest = [c for c in grouped.columns if c not in (*keys, "w")]
    return grouped.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *rest)


def window_reduce(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_s: float,
    value_col: str,
    order_col: str,
    carry_col: str,
    slide_s: float | None = None,
) -> DataFrame:
    """Fold a window into one row: summed value and the last row's ``carry_col``."""
    return window_aggregate(
        df,
        keys,
        time_col,
        size_s,
        [
            F.max_by(F.col(carry_col), F.col(order_col)).alias(carry_col),
            F.sum(value_col).alias(f"{value_col}_sum"),
        ],
        slide_s,
    )


def window_contents(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_s: float,
    order_col: str,
    fields: Sequence[str],
    slide_s: float | None = None,
    name: str = "readings",
) -> DataFrame:
    """Key, bounds, row count and every row of the window in ``order_col`` order."""
    packed = F.struct(*[F.col(c) for c in (order_col, *[f for f in fields if f != order_col])])
    return window_aggregate(
        df,
        keys,
        time_col,
        size_s,
        [F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(packed)).alias(name)],
        slide_s,
    )


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_s: float,
    order: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Gap sessions per key: a row more than ``gap_s`` after the previous row
    of its key starts a new session; exactly ``gap_s`` apart stays together.

    Output: keys, ``session_start`` (first time), ``session_end`` (last time +
    gap) and ``aggs``. Both steps are chunked prefix scans, so one busy key is
    spread over many tasks instead of being sorted in one.
    """
    gap_us = int(round(gap_s * 1_000_000))
    t_us = F.unix_micros(F.col(time_col))
    with_prev = previous_row(df.withColumn("_t", t_us), keys, ["_t", *order], ["_t"])
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("prev_row").isNull() | (F.col("_t") - F.col("prev__t") > F.lit(gap_us)),
            F.col("_t"),
        ),
    ).drop("prev_row", "prev__t")
    starts = between_scans(starts, keys)
    labelled = prefix_scan(starts, keys, ["_t", *order], {"_session": (MAX, F.col("_start"))})
    out = labelled.groupBy(*keys, "_session").agg(
        F.max("_t").alias("_last"), *aggs
    )
    rest = [c for c in out.columns if c not in (*keys, "_session", "_last")]
    return out.select(
        *keys,
        F.timestamp_micros(F.col("_session")).alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"),
        *rest,
    )


def merged_periods(
    df: DataFrame, keys: Sequence[str], start: str, end: str, gap: int, sums: Sequence[str]
) -> DataFrame:
    """Periods per key, joined wherever one starts at most ``gap`` after the end of those before.

    The whole numbers ``start`` and ``end`` bound each row's period. Periods may overlap, and a
    single instant is a period too. The columns ``sums`` are added up; others are left out.
    """
    totals = [F.sum(c).alias(c) for c in sums]
    # periods with one start belong together, and a scan needs a total order
    rows = df.groupBy(*keys, start).agg(F.max(end).alias(end), *totals)
    reached = prefix_scan(rows, keys, [start], {"_reach": (MAX, F.col(end))}, exclusive=True)
    distance = F.try_subtract(F.col(start).cast("bigint"), F.col("_reach").cast("bigint"))
    # no distance: nothing came before, or it lies further back than a number can tell
    first = F.when(F.coalesce(distance > F.lit(gap), F.lit(True)), F.col(start))
    begun = between_scans(reached.withColumn("_first", first), keys)
    labelled = prefix_scan(begun, keys, [start], {"_period": (MAX, F.col("_first"))})
    out = labelled.groupBy(*keys, "_period").agg(F.max(end).alias(end), *totals)
    return out.withColumnRenamed("_period", start)


def count_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str) -> DataFrame:
    """Add ``pos`` (1, 2, ... per key in order) and ``running`` (sum of value)."""
    return prefix_scan(
        df,
        keys,
        order,
        {"pos": (SUM, F.lit(1).cast("bigint")), "running": (SUM, F.col(value_col).cast("bigint"))},
    )


def count_tumbling(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, size: int
) -> DataFrame:
    """Sum ``value_col`` over each block of ``size`` consecutive rows per key.

    An incomplete last block gives nothing. Output: keys, ``block`` (from 1),
    ``first_<order>``, ``last_<order>``, ``<value>_sum``.
    """
    pos = prefix_scan(df, keys, [order_col], {"pos": (SUM, F.lit(1).cast("bigint"))})
    blocks = pos.withColumn("block", F.floor((F.col("pos") - 1) / F.lit(size)) + 1)
    out = blocks.groupBy(*keys, "block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(order_col).alias(f"first_{order_col}"),
        F.max(order_col).alias(f"last_{order_col}"),
        F.sum(value_col).alias(f"{value_col}_sum"),
    )
    return out.where(F.col("_n") == F.lit(size)).drop("_n").withColumn(
        "block", F.col("block").cast("bigint")
    )


def count_sliding(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    size: int,
    slide: int,
) -> DataFrame:
    """On every ``slide``-th row per key, sum the last ``size`` rows (fewer at the start).

    With a hot key, the window sum is a difference of prefix sums, looked up ``size``
    rows back with an equi-join on ``(key, position)``, which no hot key can skew.
    """
    df = df if CHUNK in df.columns else add_key_chunks(df, keys, order_col)
    if whole_keys(df) == list(keys):
        ordered = Window.partitionBy(*keys).orderBy(order_col)
        recent = ordered.rowsBetween(1 - size, Window.currentRow)
        windows = df.select(
            *keys,
            order_col,
            F.count(F.lit(1)).over(recent).cast("int").alias("n"),
            F.sum(F.col(value_col).cast("bigint")).over(recent).alias(f"{value_col}_sum"),
            F.row_number().over(ordered).alias("_pos"),
        )
        return windows.where(F.col("_pos") % F.lit(slide) == 0).drop("_pos")
    scanned = cut_lineage(count_positions(df, keys, [order_col], value_col))
    firing = scanned.where(F.col("pos") % F.lit(slide) == 0)
    back = scanned.select(
        *[F.col(k).alias(f"_b_{k}") for k in keys],
        (F.col("pos") + F.lit(size)).alias("_b_pos"),
        F.col("running").alias("_b_running"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys] + [
        F.col("pos") == F.col("_b_pos")
    ]
    joined = firing.join(back, on=cond, how="left")
    return joined.select(
        *keys,
        F.col(order_col),
        F.least(F.col("pos"), F.lit(size)).cast("int").alias("n"),
        (F.col("running") - F.coalesce(F.col("_b_running"), F.lit(0))).alias(f"{value_col}_sum"),
    )
