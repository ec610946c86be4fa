"""Keyed joins: over all history, within a time window, within a time interval,
and an interval join whose late rows go to per-side outputs.

All are inner equi-joins that keep duplicates (m x n pairs). A hot key would put
all its pairs into one task, so:

* the time-bounded joins add a time bucket to the join key: the window start for
  window joins, and for interval joins a bucket of the interval's width, with
  the left side copied into the (at most two) buckets its interval reaches;
* every join then parts the pairs of busy keys (:func:`split_join`). A key with m
  left and n right rows has m x n pairs, which form a grid; both sides are dealt to
  rows and columns of cells by a hash of the row, and copied along the other
  direction. Every pair meets in exactly one cell, and no cell has more than about
  ``pairs_per_task`` pairs, whichever side is the busy one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import tumbling_start_seconds
from tidemark.operators.scan import MAX, cut_lineage, prefix_scan


#: Pairs of one key that one join task should make at most.
PAIRS_PER_TASK = 10_000_000


def split_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], pairs_per_task: int) -> DataFrame:
    """Keys with more pairs than one task should make: ``keys..., _across, _down``.

    ``_across`` parts of the left rows and ``_down`` parts of the right rows make the
    cells, in proportion to the rows of each side.
    """
    one = F.lit(1.0)
    ln = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    rn = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    m, n = F.col("_m").cast("double"), F.col("_n").cast("double")
    cells = m * n / F.lit(float(pairs_per_task))
    across = F.least(m, F.greatest(one, F.ceil(F.sqrt(cells * m / n)).cast("double")))
    busy = ln.join(rn, on=list(keys), how="inner").where(cells > one).withColumn("_across", across)
    down = F.least(n, F.greatest(one, F.ceil(cells / F.col("_across")).cast("double")))
    return busy.select(*keys, F.col("_across").cast("int"), down.cast("int").alias("_down"))


def split_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Callable[[Callable[[str], Column], Callable[[str], Column]], Column] | None = None,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Inner equi-join on ``keys`` that spreads the pairs of busy keys over tasks.

    Without ``condition`` the result has the columns of ``left.join(right,
    keys)``. With it, ``condition(l, r)`` adds a predicate over columns of the
    two sides (``l("x")``, ``r("y")``) and the result is the aliased pair
    (``_l.*``, ``_r.*``) for the caller to select from.
    """
    keys = list(keys)
    # Written, so that the pairs are counted once for both sides. Spark then also knows how many keys there are
    # before it plans the join, and needn't shuffle the rows for a few.
    busy = cut_lineage(split_keys(left, right, keys, pairs_per_task), "busy-keys")
    across, down = F.coalesce(F.col("_across"), F.lit(1)), F.coalesce(F.col("_down"), F.lit(1))

    def cells(side: DataFrame, own: Column, own_name: str, other: Column, other_name: str) -> DataFrame:
        row = F.xxhash64(*[F.col(c) for c in side.columns])
        dealt = side.withColumn("_row", row).join(busy, on=keys, how="left")
        dealt = dealt.withColumn(own_name, F.pmod(F.col("_row"), own).cast("int"))
        copied = F.explode(F.sequence(F.lit(0), other - F.lit(1)))
        return dealt.withColumn(other_name, copied).drop("_row", "_across", "_down")

    ls = cells(left, across, "_i", down, "_j")
    rs = cells(right, down, "_j", across, "_i")
    if condition is None:
        return ls.join(rs, on=[*keys, "_i", "_j"], how="inner").drop("_i", "_j")
    return _aliased_join(ls, rs, [*keys, "_i", "_j"], condition)


def _aliased_join(left: DataFrame, right: DataFrame, keys: list[str], condition) -> DataFrame:
    """Inner join of ``left`` as ``_l`` and ``right`` as ``_r`` on equal ``keys``
    and ``condition(l, r)``."""
    la, ra = left.alias("_l"), right.alias("_r")

    def lcol(c: str) -> Column:
        return F.col(f"_l.{c}")

    def rcol(c: str) -> Column:
        return F.col(f"_r.{c}")

    cond = condition(lcol, rcol)
    for k in keys:
        cond = cond & (lcol(k) == rcol(k))
    return la.join(ra, on=cond, how="inner")


def history_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Every pair of rows with equal keys, over all history; busy keys in parts."""
    return split_join(left, right, keys, pairs_per_task=pairs_per_task)


def window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    size_s: int,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Pairs with equal key whose event times fall in the same tumbling window.

    Adds ``window_start_s``; the window is part of the join key, so a busy key is
    spread over its windows, and a window still too busy is parted.
    """
    lw = left.withColumn("window_start_s", tumbling_start_seconds(F.col(left_ts), size_s))
    rw = right.withColumn("window_start_s", tumbling_start_seconds(F.col(right_ts), size_s))
    return split_join(lw, rw, [key, "window_start_s"], pairs_per_task=pairs_per_task)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    lower_s: int,
    upper_s: int,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Pairs with equal key and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Both bounds are inclusive. The join key is ``(key, bucket)`` with buckets of
    width ``upper - lower`` (at least 1); a left row is copied into the buckets
    its interval touches (at most two), so every pair meets in exactly one bucket.
    Column names of the two sides must not clash apart from ``key``.
    """
    width = max(upper_s - lower_s, 1)
    lo = F.floor((F.col(left_ts).cast("bigint") + F.lit(lower_s)) / F.lit(width))
    hi = F.floor((F.col(left_ts).cast("bigint") + F.lit(upper_s)) / F.lit(width))
    lb = left.withColumn("_bucket", F.explode(F.sequence(lo, hi)))
    rb = right.withColumn("_bucket", F.floor(F.col(right_ts) / F.lit(width)))

    def in_range(lcol, rcol):
        at = lcol(left_ts).cast("bigint")
        return (rcol(right_ts) >= at + F.lit(lower_s)) & (rcol(right_ts) <= at + F.lit(upper_s))

    joined = split_join(lb, rb, [key, "_bucket"], condition=in_range, pairs_per_task=pairs_per_task)

    def lcol(c: str):
        return F.col(f"_l.{c}")

    def rcol(c: str):
        return F.col(f"_r.{c}")

    return joined.select(
        lcol(key).alias(key),
        *[lcol(c).alias(c) for c in left.columns if c != key],
        *[rcol(c).alias(c) for c in right.columns if c != key],
    )


def joint_watermark(
    merged: DataFrame,
    side_col: str,
    ts_col: str,
    order: Sequence[str],
    delay_s: int,
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """For rows of two merged inputs, the watermark each row meets: per side the
    largest earlier ``ts`` of that side minus ``delay_s``, and ``wm_s`` the lower
    of the two, null until both sides have an earlier row."""
    a, b = sides
    ts = F.col(ts_col)
    out = prefix_scan(
        merged,
        [],
        order,
        {
            "_wa": (MAX, F.when(F.col(side_col) == a, ts)),
            "_wb": (MAX, F.when(F.col(side_col) == b, ts)),
        },
        exclusive=True,
    )
    both = F.col("_wa").isNotNull() & F.col("_wb").isNotNull()
    wm = F.when(both, F.least(F.col("_wa"), F.col("_wb")) - F.lit(delay_s))
    return out.withColumn("wm_s", wm).drop("_wa", "_wb")
