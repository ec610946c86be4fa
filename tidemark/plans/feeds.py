"""Jobs over both gauge feeds together: their health, and their merged history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import strict_long
from tidemark.functions.timecols import tumbling_start
from tidemark.operators.lateness import watermark_seconds
from tidemark.operators.scan import cut_lineage
from tidemark.plans.common import VALID_GAUGE_LINES_SQL, gauge_lines, parsed_gauge_lines, readings
from tidemark.sources.lines import GAUGE_LINE, VALID, parse_lines

HOUR_S = 3600
DELAY_S = 3


def _feed_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The rows of both feeds that hold a reading, and the rejected lines."""
    parsed = parse_lines(gauge_lines(spark, data_dir), GAUGE_LINE, keep=("line_id",))
    fields = F.split("value", ",", 3)
    columns = {
        "sensor_id": F.when(F.col(VALID), F.col("sensor_id")).otherwise(F.get(fields, F.lit(0))),
        "ts": F.when(F.col(VALID), F.col("ts")).otherwise(strict_long(F.get(fields, F.lit(1)))),
    }
    lines = parsed.withColumns(columns).withColumn("feed", F.lit("lines")).withColumnRenamed("line_id", "at")
    typed = readings(spark, data_dir).select(F.lit("readings").alias("feed"), F.col("seq").alias("at"), "sensor_id", "ts", "vc")
    return lines.where(VALID).select(typed.columns).unionByName(typed), lines.where(~F.col(VALID)).select("feed", "sensor_id", "ts")


def gauge_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, gauge and event-time hour: all rows, rejected lines, sensor errors
    (level -1), redelivered readings, and rows behind the 3 s watermark."""
    rows, rejected = _feed_rows(spark, data_dir)
    marked = []
    for feed in ("lines", "readings"):
        own = rows.where(F.col("feed") == feed)
        marked.append(watermark_seconds(own, "ts", ["at"], DELAY_S).select(*rows.columns, "wm_s"))
    # a reading is redelivered in every copy but the first, which may lie in another row only
    same = ["feed", "sensor_id", "ts", "vc"]
    late = F.coalesce(F.col("ts") < F.col("wm_s"), F.lit(False)).cast("bigint")
    copies = marked[0].unionByName(marked[1]).groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.sum(late).alias("late"))
    whole = F.col("ts").isNotNull() & F.col("vc").isNotNull()
    good = copies.select(
        *same[:3],
        "n",
        F.lit(0).cast("bigint").alias("rejected"),
        F.when(F.col("vc") == -1, F.col("n")).otherwise(0).alias("sensor_errors"),
        F.when(whole, F.col("n") - 1).otherwise(0).alias("redelivered"),
        "late",
    )
    none = F.lit(0).cast("bigint")
    bad = rejected.select(
        "feed", "sensor_id", "ts", F.lit(1).cast("bigint").alias("n"), F.lit(1).cast("bigint").alias("rejected"),
        none.alias("sensor_errors"), none.alias("redelivered"), none.alias("late"),
    )
    counts = ["n", "rejected", "sensor_errors", "redelivered", "late"]
    return (
        good.unionByName(bad)
        .groupBy("feed", "sensor_id", tumbling_start(F.col("ts"), HOUR_S).alias("window_start"))
        .agg(*[F.sum(c).alias(c) for c in counts])
    )


def gauge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading of either feed once, with its first arrival and number of copies,
    written as a table."""
    lines = parsed_gauge_lines(spark, data_dir).select("sensor_id", "ts", "vc", F.col("landed_at").alias("at"))
    typed = readings(spark, data_dir).where("ts IS NOT NULL AND vc IS NOT NULL")
    both = lines.unionByName(typed.select("sensor_id", "ts", "vc", F.col("arrived_at").alias("at")))
    merged = both.groupBy("sensor_id", "ts", "vc").agg(
        F.min("at").alias("first_at"), F.count(F.lit(1)).alias("copies")
    )
    return cut_lineage(merged, "gauge-history")


GAUGE_FEED_QUALITY_SQL = f"""
    WITH valid AS ({VALID_GAUGE_LINES_SQL}),
    good AS (
      SELECT 'lines' AS feed, line_id AS pos, sensor_id, ts, vc FROM valid
      UNION ALL SELECT 'readings', seq, sensor_id, ts, vc FROM gauge_readings),
    marked AS (
      SELECT *, max(ts) OVER (PARTITION BY feed ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top,
             row_number() OVER (PARTITION BY feed, sensor_id, ts, vc ORDER BY pos) AS copy FROM good),
    bad AS (
      SELECT string_split(value, ',') AS f FROM gauge_lines WHERE line_id NOT IN (SELECT line_id FROM valid)),
    every AS (
      SELECT feed, sensor_id, ts, 0 AS rejected, CAST(coalesce(vc = -1, false) AS INT) AS sensor_errors,
             CAST(copy > 1 AND ts IS NOT NULL AND vc IS NOT NULL AS INT) AS redelivered,
             CAST(coalesce(ts < top - 3, false) AS INT) AS late FROM marked
      UNION ALL
      SELECT 'lines', f[1], CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END,
             1, 0, 0, 0 FROM bad)
    SELECT feed, sensor_id, to_timestamp(ts - (ts % 3600 + 3600) % 3600) AS window_start, count(*) AS n,
           CAST(sum(rejected) AS BIGINT) AS rejected, CAST(sum(sensor_errors) AS BIGINT) AS sensor_errors,
           CAST(sum(redelivered) AS BIGINT) AS redelivered, CAST(sum(late) AS BIGINT) AS late
    FROM every GROUP BY ALL
"""

GAUGE_HISTORY_SQL = f"""
    SELECT sensor_id, ts, vc, min(arrival) AS first_at, count(*) AS copies
    FROM (SELECT sensor_id, ts, vc, landed_at AS arrival FROM ({VALID_GAUGE_LINES_SQL})
          UNION ALL SELECT sensor_id, ts, vc, arrived_at FROM gauge_readings WHERE ts IS NOT NULL AND vc IS NOT NULL)
    GROUP BY ALL
"""
