"""Jobs that run user-supplied Python logic over the monitoring tables.

Each one shows one way of plugging a function into the library (see
:mod:`tidemark.operators.udfs`); the functions themselves are ordinary pandas
code and would be replaced by a user's own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import window_join
from tidemark.operators.timers import KeyedLogic, Timers, instant, timed_process
from tidemark.operators.udfs import (
    apply_to_windows,
    co_process,
    expand_rows,
    fold,
    map_column,
    project_pairs,
)
from tidemark.plans.common import (
    HUB_GAUGE,
    SECOND_GAUGE,
    VALID_PUMP_LINES_SQL,
    counted_readings,
    pump_strokes,
    readings,
)
from tidemark.plans.keyed_state import INACTIVITY_ALERT_SQL, JUMP_ALERT_SQL

# --- user functions ------------------------------------------------------------


def level_band(vc: pd.Series) -> pd.Series:
    """Level band label: ``low`` up to 10, ``high`` above, ``unknown`` when null."""
    band = pd.Series("unknown", index=vc.index)
    band[vc.notna() & (vc <= 10)] = "low"
    band[vc.notna() & (vc > 10)] = "high"
    return band


def is_valid_level(vc: pd.Series) -> pd.Series:
    """A level that is present and not the sensor error code -1."""
    return vc.notna() & (vc != -1)


def expand_two_gauges(pdf: pd.DataFrame) -> pd.DataFrame:
    """Hub gauge: one text row with its level; second gauge: two rows with time
    and level; any other gauge: no rows."""

    def text(s: pd.Series) -> pd.Series:
        return s.astype("Int64").astype("string")

    hub = pdf[pdf["sensor_id"] == HUB_GAUGE]
    second = pdf[pdf["sensor_id"] == SECOND_GAUGE]
    parts = [
        pd.DataFrame({"seq": hub["seq"], "pos": 0, "value": text(hub["vc"])}),
        pd.DataFrame({"seq": second["seq"], "pos": 0, "value": text(second["ts"])}),
        pd.DataFrame({"seq": second["seq"], "pos": 1, "value": text(second["vc"])}),
    ]
    out = pd.concat(parts, ignore_index=True)
    out["pos"] = out["pos"].astype("int32")
    return out


class LevelStats:
    """Accumulator of count, sum, minimum and maximum of levels."""

    def __init__(self):
        self.n = 0
        self.total = 0
        self.low = None
        self.high = None


def stats_create() -> LevelStats:
    return LevelStats()


def stats_add(acc: LevelStats, rows: pd.DataFrame) -> LevelStats:
    vc = rows["vc"].dropna()
    if len(vc):
        acc.n += len(vc)
        acc.total += int(vc.astype("int64").sum())
        lo, hi = int(vc.min()), int(vc.max())
        acc.low = lo if acc.low is None else min(acc.low, lo)
        acc.high = hi if acc.high is None else max(acc.high, hi)
    return acc


def stats_merge(a: LevelStats, b: LevelStats) -> LevelStats:
    merged = LevelStats()
    merged.n = a.n + b.n
    merged.total = a.total + b.total
    lows = [x for x in (a.low, b.low) if x is not None]
    highs = [x for x in (a.high, b.high) if x is not None]
    merged.low = min(lows) if lows else None
    merged.high = max(highs) if highs else None
    return merged


def stats_finish(acc: LevelStats) -> dict:
    return {
        "n": acc.n,
        "vc_sum": acc.total,
        "vc_min": acc.low,
        "vc_max": acc.high,
        "vc_avg": acc.total / acc.n if acc.n else None,
    }


def window_summary(key: tuple, start, end, rows: pd.DataFrame) -> dict:
    """Per window: row count, level range (max - min) and the first seq."""
    vc = rows["vc"]
    return {
        "sensor_id": key[0],
        "window_start": start,
        "window_end": end,
        "n": len(rows),
        "vc_range": int(vc.max() - vc.min()),
        "first_seq": int(rows["seq"].min()),
    }


def window_summaries(rows: pd.DataFrame) -> pd.DataFrame:
    """:func:`window_summary` for many whole windows in one call, vectorised."""
    by = rows.groupby(["sensor_id", "window_start", "window_end"], sort=False, dropna=False)
    out = by.agg(n=("vc", "size"), vc_max=("vc", "max"), vc_min=("vc", "min"), first_seq=("seq", "min"))
    out = out.reset_index()
    # a group of null gauge ids comes back as NaN; hand it on as a null string
    out["sensor_id"] = out["sensor_id"].astype(object).where(out["sensor_id"].notna(), None)
    out["vc_range"] = (out["vc_max"] - out["vc_min"]).astype("int32")
    return out[["sensor_id", "window_start", "window_end", "n", "vc_range", "first_seq"]]


def jump_process(key: tuple, rows: pd.DataFrame, state: dict) -> pd.DataFrame:
    """Keyed logic with value state: alert when the level moves by more than 10
    from the previous one (0 before the first)."""
    vc = rows["vc"].astype("int64")
    prev = vc.shift(1, fill_value=state.get("previous", 0))
    state["previous"] = int(vc.iloc[-1])
    hit = (vc - prev).abs() > 10
    return pd.DataFrame(
        {
            "seq": rows["seq"][hit],
            "sensor_id": rows["sensor_id"][hit],
            "vc": rows["vc"][hit].astype("int32"),
            "previous": prev[hit].astype("int32"),
        }
    )


class GaugeWatch(KeyedLogic):
    """Keyed logic with state and a timer: report when the level jumps by more than
    ``limit``, and when a gauge has sent nothing for ``silence_us`` after a reading."""

    schema = "sensor_id string, kind string, seq bigint, vc int, previous int, silent_from timestamp"

    def __init__(self, limit: int = 10, silence_us: int = 5_000_000):
        self.limit, self.silence_us = limit, silence_us

    def row(self, key, row, clock, state, timers: Timers):
        if "due" in state:
            timers.cancel(state["due"])
        state["seq"], state["due"] = row.seq, clock + self.silence_us
        timers.set(state["due"])
        if row.vc is not None:
            previous, state["vc"] = state.get("vc", 0), row.vc
            if abs(row.vc - previous) > self.limit:
                yield (*key, "jump", row.seq, row.vc, previous, None)

    def timer(self, key, at, state, timers: Timers):
        yield (*key, "silence", state["seq"], None, None, instant(at))


def strokes_since_reading(key: tuple, rows: pd.DataFrame, state: dict) -> pd.DataFrame:
    """Two inputs sharing state: for each reading, the pump strokes counted at the
    gauge since its previous reading (by event time)."""
    out_seq, out_strokes = [], []
    strokes = state.get("strokes", 0)
    for kind, seq, n in zip(rows["input"], rows["id"], rows["amount"]):
        if kind == "right":
            strokes += int(n) if pd.notna(n) else 0
        else:
            out_seq.append(int(seq))
            out_strokes.append(strokes)
            strokes = 0
    state["strokes"] = strokes
    return pd.DataFrame({"sensor_id": key[0], "seq": out_seq, "strokes": out_strokes})


class StrokesSinceReading(KeyedLogic):
    """:func:`strokes_since_reading` row by row, for two streams that share one state."""

    schema = "sensor_id string, seq bigint, strokes bigint"

    def row(self, key, row, clock, state, timers: Timers):
        if row.input == "right":
            state["strokes"] = state.get("strokes", 0) + (row.amount or 0)
        else:
            yield (*key, row.id, state.pop("strokes", 0))


def strokes_per_level(n: pd.Series, vc: pd.Series) -> pd.Series:
    """Pump strokes per unit of level for a matched pair (null when level <= 0)."""
    return n.astype("float64") / vc.where(vc > 0).astype("float64")


# --- jobs ------------------------------------------------------------------------


def custom_scalar_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function as predicate (valid levels), projection (level band) and
    key (readings per gauge and band)."""
    df = readings(spark, data_dir)
    kept = df.where(map_column(is_valid_level, "boolean", "vc"))
    banded = kept.withColumn("band", map_column(level_band, "string", "vc"))
    return banded.groupBy("sensor_id", "band").agg(F.count(F.lit(1)).alias("n"))


def custom_row_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function turning each reading into zero, one or two text rows."""
    return expand_rows(
        readings(spark, data_dir).select("seq", "sensor_id", "ts", "vc"),
        expand_two_gauges,
        "seq bigint, pos int, value string",
    )


def custom_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user accumulator folded per gauge: count, sum, min, max and mean level."""
    return fold(
        counted_readings(spark, data_dir).select("sensor_id", "vc"),
        ["sensor_id"],
        stats_create,
        stats_add,
        stats_merge,
        stats_finish,
        "sensor_id string, n bigint, vc_sum bigint, vc_min int, vc_max int, vc_avg double",
    )


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function over all readings of each gauge's 10 s event-time window."""
    df = counted_readings(spark, data_dir).where(F.col("ts").isNotNull()).select(
        "seq", "sensor_id", "vc", F.timestamp_seconds("ts").alias("et")
    )
    return apply_to_windows(
        df,
        ["sensor_id"],
        "et",
        "10 seconds",
        window_summaries,
        "sensor_id string, window_start timestamp, window_end timestamp, n bigint, "
        "vc_range int, first_seq bigint",
        batched=True,
    )


def custom_keyed_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """User keyed logic with state and timers, over each gauge's readings in arrival
    order: level jumps, and gauges that fell silent for 5 s of arrival time."""
    watched = readings(spark, data_dir).select("seq", "sensor_id", "vc", "arrived_at")
    return timed_process(watched, ["sensor_id"], "seq", "arrived_at", GaugeWatch(), GaugeWatch.schema)


def custom_two_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and pump strokes keyed together by gauge, in event-time order,
    with shared state: strokes counted since the gauge's previous reading."""
    left = readings(spark, data_dir).where(F.col("ts").isNotNull())
    right = pump_strokes(spark, data_dir)
    # order: event second, then readings before strokes, then arrival id
    return co_process(
        left,
        right,
        ["sensor_id"],
        "order",
        {
            "sensor_id": F.col("sensor_id"),
            "order": F.struct(F.col("ts").cast("bigint").alias("t"), F.lit(0).alias("side"), F.col("seq").alias("id")),
            "id": F.col("seq"),
            "amount": F.lit(None).cast("int"),
        },
        {
            "sensor_id": F.col("sensor_id"),
            "order": F.struct(F.col("ts").cast("bigint").alias("t"), F.lit(1).alias("side"), F.col("line_id").alias("id")),
            "id": F.col("line_id"),
            "amount": F.col("n"),
        },
        strokes_since_reading,
        "sensor_id string, seq bigint, strokes bigint",
    )


def custom_join_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user projection of each (reading, pump line) pair of the 10 s window join."""
    left = readings(spark, data_dir).where(F.col("ts").isNotNull()).select(
        "sensor_id", "seq", F.col("ts").alias("reading_ts"), "vc"
    )
    right = pump_strokes(spark, data_dir).select("sensor_id", "line_id", F.col("ts").alias("pump_ts"), "n")
    pairs = window_join(left, right, "sensor_id", "reading_ts", "pump_ts", 10)
    return project_pairs(pairs, strokes_per_level, "double", ["n", "vc"], "strokes_per_level").select(
        "sensor_id", "seq", "line_id", "strokes_per_level"
    )


CUSTOM_SCALAR_MAP_SQL = """
    SELECT sensor_id, CASE WHEN vc <= 10 THEN 'low' ELSE 'high' END AS band, count(*) AS n
    FROM gauge_readings WHERE vc IS NOT NULL AND vc <> -1 GROUP BY 1, 2
"""

CUSTOM_KEYED_PROCESS_SQL = f"""
    SELECT sensor_id, 'jump' AS kind, seq, vc, previous, NULL AS silent_from FROM ({JUMP_ALERT_SQL})
    UNION ALL
    SELECT sensor_id, 'silence', seq, NULL, NULL, deadline FROM ({INACTIVITY_ALERT_SQL})
"""

CUSTOM_FOLD_SQL = """
    SELECT sensor_id, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum, min(vc) AS vc_min,
           max(vc) AS vc_max, avg(vc) AS vc_avg
    FROM gauge_readings WHERE vc IS NOT NULL GROUP BY 1
"""

CUSTOM_WINDOW_FUNCTION_SQL = """
    SELECT sensor_id, to_timestamp(ts - (ts % 10 + 10) % 10) AS window_start,
           to_timestamp(ts - (ts % 10 + 10) % 10 + 10) AS window_end,
           count(*) AS n, CAST(max(vc) - min(vc) AS INTEGER) AS vc_range, min(seq) AS first_seq
    FROM gauge_readings WHERE vc IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOM_TWO_INPUT_SQL = f"""
    WITH m AS (
      SELECT sensor_id, CAST(ts AS BIGINT) AS ts, 0 AS side, seq AS id, NULL::INTEGER AS n
      FROM gauge_readings WHERE ts IS NOT NULL
      UNION ALL
      SELECT sensor_id, CAST(ts AS BIGINT), 1, line_id, n FROM ({VALID_PUMP_LINES_SQL})),
    g AS (SELECT *, sum(CASE WHEN side = 0 THEN 1 ELSE 0 END)
                      OVER (PARTITION BY sensor_id ORDER BY ts, side, id ROWS UNBOUNDED PRECEDING) AS grp
          FROM m),
    s AS (SELECT sensor_id, grp, sum(n) AS strokes FROM g WHERE side = 1 GROUP BY 1, 2)
    SELECT g.sensor_id, g.id AS seq, CAST(coalesce(s.strokes, 0) AS BIGINT) AS strokes
    FROM g LEFT JOIN s ON g.sensor_id = s.sensor_id AND s.grp = g.grp - 1
    WHERE g.side = 0
"""

CUSTOM_JOIN_PAIR_SQL = """
    WITH p AS (
      SELECT line_id, f[1] AS sensor_id, CAST(f[2] AS INTEGER) AS pump_ts, CAST(f[3] AS INTEGER) AS n
      FROM (SELECT line_id, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM pump_lines)
      WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
    SELECT r.sensor_id, r.seq, p.line_id,
           CASE WHEN r.vc > 0 THEN CAST(p.n AS DOUBLE) / r.vc END AS strokes_per_level
    FROM gauge_readings r JOIN p
      ON r.sensor_id = p.sensor_id
     AND r.ts - (r.ts % 10 + 10) % 10 = p.pump_ts - (p.pump_ts % 10 + 10) % 10
    WHERE r.ts IS NOT NULL
"""
