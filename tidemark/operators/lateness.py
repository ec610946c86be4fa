"""Event-time watermarks as a column, and what they decide for each row.

For a row, the watermark it meets is the largest event time among *earlier
arrivals* (all keys together), minus a delay; the first row meets none. Spark's
``withWatermark`` only advances between micro-batches and silently drops late
rows, so the per-row watermark is computed here as an exclusive prefix maximum
along the arrival order, on the chunked scan (no single-partition window).

From it each row gets a class for its tumbling window ``[start, end)``:

* ``on_time``: no watermark yet, or ``wm < end``;
* ``refiring``: ``end <= wm < end + lateness`` (the window fires again);
* ``too_late``: ``wm >= end + lateness`` (side output only).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import tumbling_start_seconds
from tidemark.operators.scan import MAX, prefix_scan

ON_TIME, REFIRING, TOO_LATE = "on_time", "refiring", "too_late"


def watermark_seconds(
    df: DataFrame,
    ts_col: str,
    order: Sequence[str],
    delay_s: int = 0,
    name: str = "wm_s",
) -> DataFrame:
    """Add ``name``: the largest ``ts_col`` among rows earlier in ``order``,
    minus ``delay_s`` (seconds; null for the first row)."""
    out = prefix_scan(df, [], order, {"_wmax": (MAX, F.col(ts_col))}, exclusive=True)
    return out.withColumn(name, F.col("_wmax").cast("bigint") - F.lit(delay_s)).drop("_wmax")


def classify(
    df: DataFrame,
    ts_col: str,
    size_s: int,
    lateness_s: int = 0,
    wm_col: str = "wm_s",
) -> DataFrame:
    """Add ``window_start_s``, ``window_end_s`` and ``lateness_class``."""
    start = tumbling_start_seconds(F.col(ts_col), size_s)
    end = start + F.lit(size_s)
    wm = F.col(wm_col)
    cls = (
        F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
        .when(wm < end + F.lit(lateness_s), F.lit(REFIRING))
        .otherwise(F.lit(TOO_LATE))
    )
    return df.withColumns(
        {"window_start_s": start, "window_end_s": end, "lateness_class": cls}
    )


def kept_window_contents(
    classified: DataFrame,
    keys: Sequence[str],
    order_col: str,
    fields: Sequence[str],
    size_s: int,
) -> DataFrame:
    """Per key and window, the rows that were on time, in arrival order."""
    kept = classified.where(F.col("lateness_class") == ON_TIME)
    packed = F.struct(F.col(order_col), *[F.col(f) for f in fields if f != order_col])
    out = kept.groupBy(*keys, "window_start_s").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(packed)).alias("readings")
    )
    return out.select(
        *keys,
        F.timestamp_seconds("window_start_s").alias("window_start"),
        F.timestamp_seconds(F.col("window_start_s") + F.lit(size_s)).alias("window_end"),
        "n",
        "readings",
    )


def window_firings(
    classified: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Every firing of every window under allowed lateness.

    A window with on-time rows fires once (``firing = 0``) with them; each
    re-firing row, in arrival order, fires it again (``firing = 1, 2, ...``) with
    the on-time rows plus the re-firing rows up to it. Output per firing:
    keys, ``window_start``, ``firing``, ``n``, ``<value>_sum`` and the ids
    (``order_col``) ascending.
    """
    wkeys = [*keys, "window_start_s"]
    on_time = (
        classified.where(F.col("lateness_class") == ON_TIME)
        .groupBy(*wkeys)
        .agg(
            F.count(F.lit(1)).alias("_n0"),
            F.sum(F.col(value_col).cast("bigint")).alias("_s0"),
            F.sort_array(F.collect_list(order_col)).alias("_ids0"),
        )
    )
    first = on_time.select(
        *wkeys,
        F.lit(0).alias("firing"),
        F.col("_n0").alias("n"),
        F.col("_s0").alias("vc_sum"),
        F.col("_ids0").alias("ids"),
    )
    refire = classified.where(F.col("lateness_class") == REFIRING)
    w = Window.partitionBy(*wkeys).orderBy(order_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # each firing re-emits the window's full contents so far, so the id lists
    # grow with the number of re-firings: that is the size of the output itself
    refire = refire.select(
        *wkeys,
        F.row_number().over(w).alias("firing"),
        F.sum(F.col(value_col).cast("bigint")).over(running).alias("_s"),
        F.collect_list(order_col).over(running).alias("_ids"),
    )
    # null-safe on the keys, so a window of a null key finds its on-time rows
    on_time_keyed = on_time.select(*[F.col(c).alias(f"_ok{i}") for i, c in enumerate(wkeys)], "_n0", "_s0", "_ids0")
    cond = [refire[c].eqNullSafe(on_time_keyed[f"_ok{i}"]) for i, c in enumerate(wkeys)]
    later = refire.join(on_time_keyed, on=cond, how="left").select(
        *[refire[c] for c in wkeys],
        F.col("firing"),
        (F.coalesce(F.col("_n0"), F.lit(0)) + F.col("firing")).alias("n"),
        (F.coalesce(F.col("_s0"), F.lit(0)) + F.col("_s")).alias("vc_sum"),
        F.array_sort(F.concat(F.coalesce(F.col("_ids0"), F.array().cast("array<bigint>")), F.col("_ids"))).alias("ids"),
    )
    out = first.unionByName(later)
    return out.select(
        *keys,
        F.timestamp_seconds("window_start_s").alias("window_start"),
        F.col("firing").cast("int").alias("firing"),
        F.col("n").cast("bigint").alias("n"),
        F.col("vc_sum").cast("bigint").alias("vc_sum"),
        F.col("ids"),
    )


def class_counts(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and window: how many rows were on time, re-firing, too late."""
    cls = F.col("lateness_class")
    out = classified.groupBy(*keys, "window_start_s").agg(
        F.count(F.when(cls == ON_TIME, 1)).alias("on_time"),
        F.count(F.when(cls == REFIRING, 1)).alias("refiring"),
        F.count(F.when(cls == TOO_LATE, 1)).alias("too_late"),
    )
    return out.select(
        *keys,
        F.timestamp_seconds("window_start_s").alias("window_start"),
        "on_time",
        "refiring",
        "too_late",
    )
