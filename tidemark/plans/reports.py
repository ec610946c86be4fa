"""Reports that set the feeds side by side: what each gauge did in a day, and what pumping did to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_day
from tidemark.operators.scan import MAX, MIN, between_scans, cut_lineage, prefix_scan
from tidemark.operators.windows import merged_periods
from tidemark.plans.common import (
    VALID_GAUGE_LINES_SQL,
    VALID_PUMP_LINES_SQL,
    notes,
    parsed_gauge_lines,
    pump_strokes,
    readings,
)

#: Pump lines further apart than this belong to two runs of the pump.
RUN_GAP_S = 5


def daily_gauge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge and UTC day: readings with their lowest, highest and mean level, pump
    strokes, and crew notes, written as a table.

    Resent readings and pump lines count once, and sensor errors (level -1) not at all. The
    sources are stacked and summed together, so they need no join and never multiply.
    """
    columns = ["sensor_id", "ts", F.col("vc").alias("amount")]
    typed = readings(spark, data_dir).where("ts IS NOT NULL")
    levels = parsed_gauge_lines(spark, data_dir).select(columns).unionByName(typed.select(columns))
    strokes = pump_strokes(spark, data_dir).select("sensor_id", F.col("ts").cast("bigint"), F.col("n").alias("amount"))
    measured = levels.where("amount <> -1").withColumn("source", F.lit("level"))
    once = measured.unionByName(strokes.withColumn("source", F.lit("pump"))).distinct()
    written = notes(spark, data_dir).where("sensor_id IS NOT NULL").select(
        "sensor_id", F.unix_seconds("written_at").alias("ts"), F.lit(None).cast("int").alias("amount"), F.lit("note").alias("source")
    )

    def of(source: str, value: str = "amount"):
        return F.when(F.col("source") == source, F.col(value))

    report = (
        once.unionByName(written)
        .groupBy("sensor_id", utc_day(F.col("ts")).alias("day"))
        .agg(
            F.count(of("level")).alias("readings"),
            F.min(of("level")).alias("level_min"),
            F.max(of("level")).alias("level_max"),
            F.avg(of("level")).alias("level_avg"),
            F.coalesce(F.sum(of("pump")), F.lit(0)).cast("bigint").alias("strokes"),
            F.count(of("note", "source")).alias("notes"),
        )
    )
    return cut_lineage(report, "daily-gauge-report")


def pump_run_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run of a pump with its strokes, and its gauge's last level before and first level after.

    Runs and levels are put in one order of event time and scanned in both directions, so a
    busy gauge is spread over tasks and a level may lie any time away.
    """
    lines = pump_strokes(spark, data_dir).select("sensor_id", "ts", "n").distinct()
    lines = lines.select("sensor_id", F.col("ts").alias("run_start"), F.col("ts").alias("run_end"), F.col("n").alias("strokes"))
    # the runs are read three times below
    runs = cut_lineage(merged_periods(lines, ["sensor_id"], "run_start", "run_end", RUN_GAP_S, ["strokes"]), "pump-runs")
    measured = readings(spark, data_dir).where("ts IS NOT NULL AND vc <> -1")
    levels = measured.groupBy("sensor_id", "ts").agg(F.min_by("vc", "seq").alias("vc"))

    # at one instant a run's start (0) comes before the level (1), and its end (2) after it
    events = levels.select("sensor_id", F.col("ts").alias("at"), F.lit(1).alias("place"), F.struct("ts", "vc").alias("level"))
    for place, bound in ((0, "run_start"), (2, "run_end")):
        at = runs.select("sensor_id", F.col(bound).cast("bigint").alias("at"), F.lit(place).alias("place"), F.struct(*runs.columns[1:]).alias("run"))
        events = events.unionByName(at, allowMissingColumns=True)
    keys, order = ["sensor_id"], ["at", "place"]
    forth = between_scans(prefix_scan(events, keys, order, {"before": (MAX, F.col("level"))}), keys)
    both = prefix_scan(forth, keys, order, {"after": (MIN, F.col("level"))}, reverse=True)
    before, after = F.max(F.when(F.col("place") == 0, F.col("before"))), F.max(F.when(F.col("place") == 2, F.col("after")))
    found = both.where("place <> 1").groupBy("sensor_id", "run").agg(before.alias("before"), after.alias("after"))
    return found.select(
        "sensor_id",
        "run.run_start",
        "run.run_end",
        "run.strokes",
        F.col("before.ts").alias("before_ts"),
        F.col("before.vc").alias("level_before"),
        F.col("after.ts").alias("after_ts"),
        F.col("after.vc").alias("level_after"),
        (F.col("after.vc").cast("bigint") - F.col("before.vc")).alias("change"),
    )


DAILY_GAUGE_REPORT_SQL = f"""
    WITH l AS (
      SELECT sensor_id, CAST(to_timestamp(ts) AS DATE) AS day, count(*) AS readings, min(vc) AS level_min,
             max(vc) AS level_max, avg(vc) AS level_avg
      FROM (SELECT sensor_id, ts, vc FROM ({VALID_GAUGE_LINES_SQL}) UNION SELECT sensor_id, ts, vc FROM gauge_readings)
      WHERE ts IS NOT NULL AND vc <> -1 GROUP BY 1, 2),
    p AS (
      SELECT sensor_id, CAST(to_timestamp(ts) AS DATE) AS day, CAST(sum(n) AS BIGINT) AS strokes
      FROM (SELECT DISTINCT sensor_id, ts, n FROM ({VALID_PUMP_LINES_SQL})) GROUP BY 1, 2),
    c AS (
      SELECT sensor_id, CAST(written_at AS DATE) AS day, count(*) AS notes
      FROM shift_notes WHERE sensor_id IS NOT NULL GROUP BY 1, 2)
    SELECT sensor_id, day, coalesce(readings, 0) AS readings, level_min, level_max, level_avg,
           coalesce(strokes, 0) AS strokes, coalesce(notes, 0) AS notes
    FROM l FULL JOIN p USING (sensor_id, day) FULL JOIN c USING (sensor_id, day)
"""

PUMP_RUN_EFFECT_SQL = f"""
    WITH p AS (SELECT DISTINCT sensor_id, ts, n FROM ({VALID_PUMP_LINES_SQL})),
    s AS (SELECT *, ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) > {RUN_GAP_S} AS apart FROM p),
    r AS (SELECT *, sum(CAST(coalesce(apart, true) AS INT)) OVER (PARTITION BY sensor_id ORDER BY ts) AS run FROM s),
    runs AS (SELECT sensor_id, min(ts) AS run_start, max(ts) AS run_end, CAST(sum(n) AS BIGINT) AS strokes
             FROM r GROUP BY sensor_id, run),
    l AS (SELECT sensor_id, ts, arg_min(vc, seq) AS vc FROM gauge_readings
          WHERE ts IS NOT NULL AND vc <> -1 GROUP BY 1, 2)
    SELECT r.*, b.ts AS before_ts, b.vc AS level_before, a.ts AS after_ts, a.vc AS level_after,
           CAST(a.vc AS BIGINT) - b.vc AS change
    FROM runs r
    ASOF LEFT JOIN l b ON r.sensor_id = b.sensor_id AND b.ts < r.run_start
    ASOF LEFT JOIN l a ON r.sensor_id = a.sensor_id AND a.ts > r.run_end
"""
