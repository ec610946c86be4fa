"""Join jobs: station tags with crew visits, and gauge readings with pump strokes,
as matched pairs or as per-key summaries side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import tumbling_start_seconds
from tidemark.operators.joins import history_join as join_all
from tidemark.operators.joins import interval_join as join_interval
from tidemark.operators.joins import joint_watermark
from tidemark.operators.joins import window_join as join_window
from tidemark.operators.scan import add_chunks, chunk_splits, cut_lineage
from tidemark.plans.common import (
    SPLIT_FIELDS_SQL,
    VALID_PUMP_LINES_SQL,
    strict_int_sql,
    gauge_key_times,
    pump_strokes,
    readings,
)
from tidemark.sources.outputs import land_outputs
from tidemark.sources.tables import read_table

DELAY_S = 3


def history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (tag, visit) pair of the same station, duplicates multiplied."""
    tags = read_table(spark, data_dir, "station_tags").select("station_no", "tag")
    visits = read_table(spark, data_dir, "station_visits").select("station_no", "crew", "visits")
    return join_all(tags, visits, ["station_no"]).select("station_no", "tag", "crew", "visits")


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    left = readings(spark, data_dir).where(F.col("ts").isNotNull()).select(
        "sensor_id", "seq", F.col("ts").alias("reading_ts"), "vc"
    )
    right = pump_strokes(spark, data_dir).select(
        "sensor_id", "line_id", F.col("ts").alias("pump_ts"), "n"
    )
    return left, right


def window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings paired with pump strokes of the same gauge in the same 10 s window."""
    left, right = _sides(spark, data_dir)
    out = join_window(left, right, "sensor_id", "reading_ts", "pump_ts", 10)
    return out.select(
        "sensor_id",
        F.timestamp_seconds("window_start_s").alias("window_start"),
        "seq",
        "reading_ts",
        "vc",
        "line_id",
        "pump_ts",
        "n",
    )


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings paired with pump strokes of the same gauge within 2 s either side."""
    left, right = _sides(spark, data_dir)
    out = join_interval(left, right, "sensor_id", "reading_ts", "pump_ts", -2, 2)
    return out.select("sensor_id", "seq", "reading_ts", "vc", "line_id", "pump_ts", "n")


def interval_join_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval join (±2 s) of gauge and pump line feeds under 3 s watermarks;
    rows behind the joint watermark go to per-side late outputs.

    Each kind of row is written to an output of its own. Rows have ``kind`` ``match``, ``left_late`` or ``right_late``.
    """
    left = gauge_key_times(spark, data_dir)
    right = pump_strokes(spark, data_dir)
    merged = left.select(
        F.lit("left").alias("side"), F.lit(0).alias("side_rank"), "line_id", "sensor_id", "ts",
        F.lit(None).cast("int").alias("n"), F.unix_micros("landed_at").alias("landed_us"),
    ).unionByName(
        right.select(
            F.lit("right").alias("side"), F.lit(1).alias("side_rank"), "line_id", "sensor_id", "ts",
            "n", F.unix_micros("landed_at").alias("landed_us"),
        )
    )
    # chunk the merged arrival order at cut points of the raw landing times (two
    # one-column scans) rather than parsing both feeds once more for them
    landed = F.unix_micros("landed_at").alias("landed_us")
    raw_times = read_table(spark, data_dir, "gauge_lines").select(landed).unionByName(
        read_table(spark, data_dir, "pump_lines").select(landed)
    )
    merged = add_chunks(merged, "landed_us", splits=chunk_splits(raw_times, "landed_us"))
    marked = joint_watermark(merged, "side", "ts", ["landed_us", "side_rank", "line_id"], DELAY_S)
    late = F.col("wm_s").isNotNull() & (F.col("ts") < F.col("wm_s"))
    # three outputs read the marked rows: materialise them once
    marked = cut_lineage(marked.withColumn("late", late))
    on_left = marked.where((F.col("side") == "left") & ~F.col("late")).select(
        "sensor_id", F.col("line_id").alias("left_line_id"), F.col("ts").alias("left_ts")
    )
    on_right = marked.where((F.col("side") == "right") & ~F.col("late")).select(
        "sensor_id", F.col("line_id").alias("right_line_id"), F.col("ts").alias("right_ts"), "n"
    )
    matches = join_interval(on_left, on_right, "sensor_id", "left_ts", "right_ts", -2, 2).select(
        F.lit("match").alias("kind"), "sensor_id", "left_line_id", "left_ts", "right_line_id", "right_ts", "n"
    )
    late_rows = marked.where(F.col("late")).select(
        F.when(F.col("side") == "left", "left_late").otherwise("right_late").alias("kind"),
        "sensor_id",
        F.when(F.col("side") == "left", F.col("line_id")).alias("left_line_id"),
        F.when(F.col("side") == "left", F.col("ts")).alias("left_ts"),
        F.when(F.col("side") == "right", F.col("line_id")).alias("right_line_id"),
        F.when(F.col("side") == "right", F.col("ts")).alias("right_ts"),
        F.when(F.col("side") == "right", F.col("n")).alias("n"),
    )
    return land_outputs(matches.unionByName(late_rows), "kind", "interval-join")


HISTORY_JOIN_SQL = """
    SELECT t.station_no, t.tag, v.crew, v.visits
    FROM station_tags t JOIN station_visits v ON t.station_no = v.station_no
"""

_PUMPS = f"(SELECT sensor_id, line_id, ts AS pump_ts, n FROM ({VALID_PUMP_LINES_SQL}))"
_READS = "(SELECT sensor_id, seq, ts AS reading_ts, vc FROM gauge_readings WHERE ts IS NOT NULL)"

WINDOW_JOIN_SQL = f"""
    SELECT r.sensor_id, to_timestamp(r.reading_ts - (r.reading_ts % 10 + 10) % 10) AS window_start,
           r.seq, r.reading_ts, r.vc, p.line_id, p.pump_ts, p.n
    FROM {_READS} r JOIN {_PUMPS} p
      ON r.sensor_id = p.sensor_id
     AND r.reading_ts - (r.reading_ts % 10 + 10) % 10 = p.pump_ts - (p.pump_ts % 10 + 10) % 10
"""

INTERVAL_JOIN_SQL = f"""
    SELECT r.sensor_id, r.seq, r.reading_ts, r.vc, p.line_id, p.pump_ts, p.n
    FROM {_READS} r JOIN {_PUMPS} p
      ON r.sensor_id = p.sensor_id AND p.pump_ts BETWEEN r.reading_ts - 2 AND r.reading_ts + 2
"""


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: its tag rows and crew visits side by side, without pairing
    them. Each table is summed per station first (combined map-side, so a busy
    station costs one partial row per task) and the two small summaries are
    then joined, keeping stations found in only one table.

    Columns: ``station_no, tag_rows, tags`` (rows with a tag), ``visit_rows,
    visits_total`` (sum of the non-null visit counts; null when none).
    """
    tags = read_table(spark, data_dir, "station_tags").groupBy("station_no").agg(
        F.count(F.lit(1)).alias("tag_rows"), F.count("tag").alias("tags")
    )
    visits = read_table(spark, data_dir, "station_visits").groupBy("station_no").agg(
        F.count(F.lit(1)).alias("visit_rows"), F.sum(F.col("visits").cast("bigint")).alias("visits_total")
    )
    both = tags.join(visits, on="station_no", how="full_outer")
    return both.select(
        "station_no",
        F.coalesce("tag_rows", F.lit(0)).alias("tag_rows"),
        F.coalesce("tags", F.lit(0)).alias("tags"),
        F.coalesce("visit_rows", F.lit(0)).alias("visit_rows"),
        "visits_total",
    )


def pump_level_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge and 10 s event-time window: readings and level sum next to pump
    lines and strokes, to relate pumping to water level.

    Both feeds are aggregated per (gauge, window) on their own and the summaries
    joined in full, so a window with readings but no pumping (or the other way
    round) is kept with zero counts and a null sum on the missing side.
    """
    reads = readings(spark, data_dir).where(F.col("ts").isNotNull() & F.col("vc").isNotNull())
    levels = reads.groupBy("sensor_id", tumbling_start_seconds(F.col("ts"), 10).alias("ws")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")
    )
    pumps = pump_strokes(spark, data_dir)
    strokes = pumps.groupBy("sensor_id", tumbling_start_seconds(F.col("ts").cast("bigint"), 10).alias("ws")).agg(
        F.count(F.lit(1)).alias("pump_lines"), F.sum(F.col("n").cast("bigint")).alias("strokes")
    )
    both = levels.join(strokes, on=["sensor_id", "ws"], how="full_outer")
    return both.select(
        "sensor_id",
        F.timestamp_seconds("ws").alias("window_start"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "vc_sum",
        F.coalesce("pump_lines", F.lit(0)).alias("pump_lines"),
        "strokes",
    )


INTERVAL_JOIN_LATE_SQL = f"""
    WITH l AS (
      SELECT line_id, f[1] AS sensor_id, CAST(f[2] AS INTEGER) AS ts, landed_at
      FROM (SELECT line_id, landed_at, value, {SPLIT_FIELDS_SQL} AS f FROM gauge_lines)
      WHERE len(f) >= 2 AND {strict_int_sql('f[2]', 'INTEGER')}),
    r AS ({VALID_PUMP_LINES_SQL}),
    m AS (SELECT 0 AS side, line_id, sensor_id, ts, NULL::INTEGER AS n, landed_at FROM l
          UNION ALL SELECT 1, line_id, sensor_id, ts, n, landed_at FROM r),
    w AS (SELECT *,
            max(CASE WHEN side = 0 THEN ts END) OVER o AS wa,
            max(CASE WHEN side = 1 THEN ts END) OVER o AS wb
          FROM m WINDOW o AS (ORDER BY landed_at, side, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    k AS (SELECT *, coalesce(wa IS NOT NULL AND wb IS NOT NULL AND ts < least(wa, wb) - 3, false) AS late FROM w)
    SELECT 'match' AS kind, a.sensor_id, a.line_id AS left_line_id, a.ts AS left_ts,
           b.line_id AS right_line_id, b.ts AS right_ts, b.n
    FROM k a JOIN k b
      ON a.side = 0 AND b.side = 1 AND NOT a.late AND NOT b.late
     AND a.sensor_id = b.sensor_id AND b.ts BETWEEN a.ts - 2 AND a.ts + 2
    UNION ALL
    SELECT CASE WHEN side = 0 THEN 'left_late' ELSE 'right_late' END, sensor_id,
           CASE WHEN side = 0 THEN line_id END, CASE WHEN side = 0 THEN ts END,
           CASE WHEN side = 1 THEN line_id END, CASE WHEN side = 1 THEN ts END,
           CASE WHEN side = 1 THEN n END
    FROM k WHERE late
"""

STATION_ACTIVITY_SQL = """
    WITH t AS (SELECT station_no, count(*) AS tag_rows, count(tag) AS tags FROM station_tags GROUP BY 1),
    v AS (SELECT station_no, count(*) AS visit_rows, CAST(sum(visits) AS BIGINT) AS visits_total
          FROM station_visits GROUP BY 1)
    SELECT coalesce(t.station_no, v.station_no) AS station_no, coalesce(tag_rows, 0) AS tag_rows,
           coalesce(tags, 0) AS tags, coalesce(visit_rows, 0) AS visit_rows, visits_total
    FROM t FULL OUTER JOIN v ON t.station_no = v.station_no
"""

PUMP_LEVEL_WINDOWS_SQL = f"""
    WITH l AS (SELECT sensor_id, ts - (ts % 10 + 10) % 10 AS ws, count(*) AS readings,
                      CAST(sum(vc) AS BIGINT) AS vc_sum
               FROM gauge_readings WHERE ts IS NOT NULL AND vc IS NOT NULL GROUP BY 1, 2),
    p AS (SELECT sensor_id, ts - (ts % 10 + 10) % 10 AS ws, count(*) AS pump_lines,
                 CAST(sum(n) AS BIGINT) AS strokes
          FROM ({VALID_PUMP_LINES_SQL}) GROUP BY 1, 2)
    SELECT coalesce(l.sensor_id, p.sensor_id) AS sensor_id, to_timestamp(coalesce(l.ws, p.ws)) AS window_start,
           coalesce(readings, 0) AS readings, vc_sum, coalesce(pump_lines, 0) AS pump_lines, strokes
    FROM l FULL OUTER JOIN p ON l.sensor_id = p.sensor_id AND l.ws = p.ws
"""
