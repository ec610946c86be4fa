"""Per-key state and timers, evaluated over a whole table in arrival order.

Each operator is what a keyed process function with value state or timers emits,
rewritten as prefix scans (see :mod:`tidemark.operators.scan`) so that a key with
a third of the rows is still spread over many tasks:

* ``jump_alerts``: value state holding the previous level;
* ``ttl_values``: value state with a time-to-live renewed on read and write, or on
  write only;
* ``event_deadlines``: event-time timers fired by a global watermark;
* ``processing_deadlines`` / ``inactivity_alerts``: processing-time timers,
  merged per instant or cancelled by the key's next row.

The streaming counterparts live in :mod:`tidemark.streaming`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import (
    CHUNK,
    MAX,
    MIN,
    OWN,
    UNCUT,
    WHOLE,
    add_key_chunks,
    between_scans,
    prefix_scan,
    previous_row,
    start_chunks,
    whole_keys,
)


def jump_alerts(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    limit: int,
    initial: int = 0,
) -> DataFrame:
    """Rows whose value differs by more than ``limit`` from the key's previous
    row (the first row is compared with ``initial``). Adds ``previous``."""
    prev = previous_row(df, keys, [order_col], [value_col])
    previous = F.coalesce(F.col(f"prev_{value_col}"), F.lit(initial)).cast(
        df.schema[value_col].dataType
    )
    out = prev.withColumn("previous", previous).drop("prev_row", f"prev_{value_col}")
    diff = F.abs(F.col(value_col).cast("bigint") - F.col("previous").cast("bigint"))
    return out.where(diff > F.lit(limit))


def ttl_values(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    time_col: str,
    value_col: str,
    threshold: int,
    ttl_s: float,
    renew_on_read: bool = True,
) -> DataFrame:
    """Emit the key's stored value before each row, then store the row's value
    when it is above ``threshold``. A stored value expires once ``ttl_s`` has
    passed since its last write (and, with ``renew_on_read``, its last read).
    Adds ``stored``.

    Write-only TTL: the stored value is the last earlier write if it is younger
    than the TTL. Read-and-write TTL: every row touches a live value, so a value
    survives exactly until a gap of at least the TTL between consecutive rows
    of the key; the stored value is the last write since the latest such gap.
    A chunk of a busy key starts with the row before it and the value stored by then.
    """
    ttl_us = int(round(ttl_s * 1_000_000))
    t = F.unix_micros(F.col(time_col))
    write = F.when(
        F.col(value_col) > F.lit(threshold),
        F.struct(F.col(order_col).alias("o"), t.alias("t"), F.col(value_col).alias("v")),
    )
    if not renew_on_read:
        out = prefix_scan(df, keys, [order_col], {"_w": (MAX, write)}, exclusive=True)
        alive = (t - F.col("_w.t")) < F.lit(ttl_us)
        return out.withColumn("stored", F.when(alive, F.col("_w.v"))).drop("_w")

    cur = df if whole_keys(df) == list(keys) else add_key_chunks(df.drop(CHUNK), keys, order_col)
    if whole_keys(cur) != list(keys):
        started = start_chunks(cur, keys, _stored_before_chunks(cur, keys, order_col, time_col, value_col, write, ttl_us))
        out = ttl_values(started, [*keys, CHUNK], order_col, time_col, value_col, threshold, ttl_s)
        return out.where(OWN).drop(OWN)

    with_prev = previous_row(cur.withColumn("_t", t), keys, [order_col], ["_t"])
    gap = F.col("prev_row").isNull() | ((F.col("_t") - F.col("prev__t")) >= F.lit(ttl_us))
    marked = with_prev.withColumn("_break", F.when(gap, F.col(order_col))).drop("prev_row", "prev__t")
    marked = between_scans(marked, keys)
    out = prefix_scan(
        marked,
        keys,
        [order_col],
        {"_w": (MAX, write, "exclusive"), "_since": (MAX, F.col("_break"), "inclusive")},
    )
    alive = F.col("_w.o") >= F.col("_since")
    return out.withColumn("stored", F.when(alive, F.col("_w.v"))).drop("_w", "_since", "_break", "_t")


def _stored_before_chunks(
    df: DataFrame, keys: Sequence[str], order_col: str, time_col: str, value_col: str, write: Column, ttl_us: int
) -> DataFrame:
    """For each chunk of a busy key, the row before it, with the value that was stored after that row."""
    inside = [*keys, CHUNK]
    busy = df.where(F.col(CHUNK) != F.lit(UNCUT)).select(*inside, order_col, time_col, value_col)
    rows = previous_row(busy.withMetadata(CHUNK, {WHOLE: inside}), inside, [order_col], [time_col])
    row = F.struct(order_col, time_col)

    def pause(time: Column, before: Column) -> Column:
        return F.unix_micros(time) - F.unix_micros(before) >= F.lit(ttl_us)

    ends = rows.groupBy(*inside).agg(
        F.min(row).alias("first"),
        F.max(row).alias("last"),
        F.max(write).alias("written"),
        F.max(F.when(pause(F.col(time_col), F.col(f"prev_{time_col}")), F.col(order_col))).alias("since"),
    )
    by_chunk = Window.partitionBy(*keys).orderBy(CHUNK)
    so_far = by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    between = pause(F.col(f"first.{time_col}"), F.lag(f"last.{time_col}").over(by_chunk))
    ends = ends.withColumn("since", F.greatest("since", F.when(between, F.col(f"first.{order_col}"))))
    ends = ends.select(
        *keys,
        F.lead(CHUNK).over(by_chunk).alias(CHUNK),
        "last.*",
        F.max("written").over(so_far).alias("written"),
        F.max("since").over(so_far).alias("since"),
    )
    alive = F.col("since").isNull() | (F.col("written.o") >= F.col("since"))
    starts = ends.where(F.col(CHUNK).isNotNull())
    return starts.select(*keys, CHUNK, order_col, time_col, F.when(alive, F.col("written.v")).alias(value_col))


def event_deadlines(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    ts_col: str,
    after_s: int,
    delay_s: int,
) -> DataFrame:
    """Event-time timers: each row sets ``(key, deadline = ts + after_s)``.

    The watermark after a row is the largest ``ts`` so far (all keys) minus
    ``delay_s``; a pending timer fires right after the first row whose watermark
    passes the deadline. Setting a pending timer again merges; setting it after
    it fired gives a new firing. Timers still pending at the end fire there
    (``fired_after`` null). Output: keys, ``deadline`` (seconds), ``fired_after``.

    "First row whose watermark passes d" is the first arrival with
    ``ts >= d + delay + 1``: a suffix minimum over distinct event seconds,
    looked up for every distinct threshold with one more global scan of a table
    no larger than the number of distinct seconds.
    """
    timers = df.select(
        *keys,
        F.col(order_col).alias("_o"),
        (F.col(ts_col) + F.lit(after_s)).alias("deadline"),
    )
    firsts = df.groupBy(F.col(ts_col).alias("_v")).agg(F.min(order_col).alias("_first"))
    thresholds = timers.select((F.col("deadline") + F.lit(delay_s + 1)).alias("_v")).distinct()
    # ascending key: larger seconds first; at equal seconds the arrival entry
    # sorts before the threshold, so a threshold sees every second >= itself
    table = firsts.select(
        (F.col("_v") * F.lit(-2)).alias("_key"), F.col("_v"), F.col("_first"), F.lit(False).alias("_is_q")
    ).unionByName(
        thresholds.select(
            (F.col("_v") * F.lit(-2) + F.lit(1)).alias("_key"),
            F.col("_v"),
            F.lit(None).cast(df.schema[order_col].dataType).alias("_first"),
            F.lit(True).alias("_is_q"),
        )
    )
    scanned = prefix_scan(table, [], ["_key"], {"_fire": (MIN, F.col("_first"))})
    fire_at = scanned.where(F.col("_is_q")).select(
        (F.col("_v") - F.lit(delay_s + 1)).alias("deadline"), F.col("_fire")
    )
    joined = timers.join(fire_at, on="deadline", how="left")
    fired_after = F.when(F.col("_fire").isNull(), F.lit(None)).when(
        F.col("_o") <= F.col("_fire"), F.col("_fire")
    ).otherwise(F.col("_o"))
    return joined.select(*keys, "deadline", fired_after.alias("fired_after")).distinct()


def processing_deadlines(
    df: DataFrame, keys: Sequence[str], time_col: str, after_s: float
) -> DataFrame:
    """Processing-time timers at ``time + after_s``; equal instants merge.

    Output: keys, ``fire_at``, ``n`` = rows that set the timer.
    """
    fire = F.timestamp_micros(F.unix_micros(F.col(time_col)) + F.lit(int(round(after_s * 1_000_000))))
    return df.groupBy(*keys, fire.alias("fire_at")).agg(F.count(F.lit(1)).alias("n"))


def inactivity_alerts(
    df: DataFrame, keys: Sequence[str], order_col: str, time_col: str, after_s: float
) -> DataFrame:
    """Each row sets ``deadline = time + after_s`` and cancels the key's pending
    one; a deadline fires unless the key's next row comes strictly before it.
    Output: keys, ``order_col``, ``deadline``."""
    after_us = int(round(after_s * 1_000_000))
    nxt = previous_row(
        df.withColumn("_t", F.unix_micros(F.col(time_col))),
        keys,
        [order_col],
        ["_t"],
        prefix="next_",
        reverse=True,
    )
    deadline = F.col("_t") + F.lit(after_us)
    fires = F.col("next_row").isNull() | (F.col("next__t") >= deadline)
    return nxt.where(fires).select(*keys, order_col, F.timestamp_micros(deadline).alias("deadline"))
