"""Top-N per window: exact ranking, and a bounded-error version for huge windows.

Exact: count per (window, value) with map-side partial aggregation, then keep
``row_number() <= n`` per window ordered by count descending, value ascending.
Spark plans the limit as a ``WindowGroupLimit`` below the shuffle.

Approximate: each task keeps, per window, a Misra-Gries summary of at most ``k``
counters while it reads its rows in Arrow batches; summaries are merged in Spark
by adding counters, keeping the k largest and lowering them by the (k+1)-th
largest, floored at 0 (a mergeable summary), so every reported count ``n``
satisfies ``c - W/(k+1) <= n <= c`` for a window of ``W`` rows, a window with at
least ``n`` values always reports ``n``, and no task holds more than a few
summaries of ``k`` counters per window. With ``k >= 1/eps`` the error is at most
``eps * W``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_top_n(
    counts: DataFrame, group: Sequence[str], value_col: str, count_col: str, n: int
) -> DataFrame:
    """Keep the ``n`` best rows per group by count desc, value asc; adds ``rank``."""
    w = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col(value_col).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= F.lit(n))


def window_top_n(
    df: DataFrame, time_col: str, value_col: str, size: str, slide: str, n: int
) -> DataFrame:
    """The ``n`` most frequent values per sliding window.

    Output: ``window_start``, ``window_end``, ``rank``, value, ``n``.
    """
    counts = df.groupBy(F.window(F.col(time_col), size, slide).alias("w"), F.col(value_col)).agg(
        F.count(F.lit(1)).alias("n")
    )
    top = rank_top_n(counts, ["w"], value_col, "n", n)
    return top.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("rank").cast("int").alias("rank"),
        F.col(value_col),
        F.col("n"),
    )


def _misra_gries_trim(counts: pd.DataFrame, group: list[str], k: int) -> pd.DataFrame:
    """Keep the ``k`` largest counters per group, each lowered by the group's
    (k+1)-th largest counter and floored at 0. A window thus never loses all of
    its values (ties can leave counters at 0), and memory stays ``k`` per window."""
    counts = counts.sort_values([*group, "_c"], ascending=[True] * len(group) + [False])
    rank = counts.groupby(group, sort=False).cumcount()
    cut = counts.loc[rank == k, [*group, "_c"]].rename(columns={"_c": "_cut"})
    if cut.empty:
        return counts
    counts = counts.loc[rank < k].merge(cut, on=group, how="left")
    counts["_c"] = (counts["_c"] - counts["_cut"].fillna(0).astype("int64")).clip(lower=0)
    return counts.drop(columns="_cut")


def _summaries(window_cols: Sequence[str], value_col: str, k: int):
    group = list(window_cols)
    keys = [*group, value_col]

    def consolidate(frames: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(frames, ignore_index=True).groupby(keys, sort=False)["_c"].sum().reset_index()

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = pd.DataFrame({c: pd.Series(dtype="int64") for c in [*keys, "_c"]})
        buffered: list[pd.DataFrame] = []
        buffered_rows = 0
        limit = 0
        for pdf in batches:
            if pdf.empty:
                continue
            counted = pdf.groupby(keys, sort=False).size().rename("_c").reset_index()
            buffered.append(counted)
            buffered_rows += len(counted)
            # fold the buffered batch counts in once they outgrow the summary
            # (amortised linear); trim once the summary outgrows k counters per
            # window by a margin, so memory stays bounded by a few summaries
            if buffered_rows > max(len(state), 4 * k):
                state = consolidate([state, *buffered])
                buffered, buffered_rows = [], 0
                limit = max(limit, 4 * k * state[group].drop_duplicates().shape[0])
                if len(state) > limit:
                    state = _misra_gries_trim(state, group, k)
        if buffered:
            state = consolidate([state, *buffered])
        yield _misra_gries_trim(state, group, k)[[*keys, "_c"]]

    return summarize


def approx_window_top_n(
    df: DataFrame,
    time_col: str,
    value_col: str,
    size: str,
    slide: str,
    n: int,
    k: int = 1000,
) -> DataFrame:
    """Top ``n`` values per sliding window from Misra-Gries summaries of ``k`` counters."""
    win = df.select(F.window(F.col(time_col), size, slide).alias("w"), F.col(value_col)).where(
        F.col(value_col).isNotNull()
    )
    flat = win.select(
        F.unix_micros(F.col("w.start")).alias("_ws"),
        F.unix_micros(F.col("w.end")).alias("_we"),
        F.col(value_col),
    )
    vtype = df.schema[value_col].dataType.simpleString()
    partial = flat.mapInPandas(
        _summaries(["_ws", "_we"], value_col, k),
        schema=f"_ws bigint, _we bigint, {value_col} {vtype}, _c bigint",
    )
    added = partial.groupBy("_ws", "_we", value_col).agg(F.sum("_c").alias("_c"))
    # merge step: subtract the (k+1)-th largest summed counter of the window
    by_count = Window.partitionBy("_ws", "_we").orderBy(F.col("_c").desc())
    ranked = added.withColumn("_r", F.row_number().over(by_count))
    cut = ranked.where(F.col("_r") == F.lit(k + 1)).select("_ws", "_we", F.col("_c").alias("_cut"))
    lowered = F.greatest(F.col("_c") - F.coalesce(F.col("_cut"), F.lit(0)), F.lit(0))
    merged = ranked.where(F.col("_r") <= F.lit(k)).join(cut, on=["_ws", "_we"], how="left").select(
        "_ws", "_we", value_col, lowered.alias("n")
    )
    top = rank_top_n(merged, ["_ws", "_we"], value_col, "n", n)
    return top.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros("_we").alias("window_end"),
        F.col("rank").cast("int").alias("rank"),
        F.col(value_col),
        F.col("n").cast("bigint").alias("n"),
    )
