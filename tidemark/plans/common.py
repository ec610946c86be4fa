"""Loaders shared by the monitoring jobs, and SQL fragments for their checks.

Each job function in :mod:`tidemark.plans` takes ``(spark, data_dir)``: the
folder holding the tables, read as ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.lines import (
    gauge_key_times_from_lines,
    gauge_readings_from_lines,
    pump_strokes_from_lines,
    ticks_from_lines,
)
from tidemark.sources.tables import read_table

#: The gauge whose readings several routing jobs single out, and a second one.
HUB_GAUGE = "rg-hub-0001"
SECOND_GAUGE = "rg00-00001"


def gauge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gauge_lines")


def parsed_gauge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid gauge lines: ``line_id, sensor_id, ts, vc, landed_at``."""
    return gauge_readings_from_lines(
        gauge_lines(spark, data_dir).select("line_id", "landed_at", "value")
    )


def gauge_key_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauge lines read as ``(sensor_id, ts)`` only, ts fitting INT."""
    return gauge_key_times_from_lines(
        gauge_lines(spark, data_dir).select("line_id", "landed_at", "value")
    )


def pump_strokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pump lines: ``line_id, sensor_id, ts, n, landed_at``."""
    return pump_strokes_from_lines(read_table(spark, data_dir, "pump_lines"))


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid counter lines: ``line_id, tick, landed_at``."""
    return ticks_from_lines(read_table(spark, data_dir, "tick_lines"))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed gauge readings: ``seq, sensor_id, ts, vc, arrived_at``."""
    return read_table(spark, data_dir, "gauge_readings")


def counted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a level; rows with a null level are skipped as if absent."""
    return readings(spark, data_dir).where(F.col("vc").isNotNull())


def notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shift_notes")


# --- SQL fragments (DuckDB) used by the reference queries beside each job ---

#: Comma split with trailing empty fields dropped, as a DuckDB list ``f``.
SPLIT_FIELDS_SQL = "string_split(regexp_replace(value, ',+$', ''), ',')"

#: A strict integer test for field ``x`` fitting ``t``.
def strict_int_sql(x: str, t: str) -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS {t}) IS NOT NULL)"


VALID_GAUGE_LINES_SQL = f"""
    SELECT line_id, f[1] AS sensor_id, CAST(f[2] AS BIGINT) AS ts,
           CAST(f[3] AS INTEGER) AS vc, landed_at
    FROM (SELECT line_id, landed_at, value, {SPLIT_FIELDS_SQL} AS f FROM gauge_lines)
    WHERE value IS NOT NULL AND len(f) >= 3
      AND {strict_int_sql('f[2]', 'BIGINT')} AND {strict_int_sql('f[3]', 'INTEGER')}
"""

VALID_PUMP_LINES_SQL = f"""
    SELECT line_id, f[1] AS sensor_id, CAST(f[2] AS INTEGER) AS ts,
           CAST(f[3] AS INTEGER) AS n, landed_at
    FROM (SELECT line_id, landed_at, value, {SPLIT_FIELDS_SQL} AS f FROM pump_lines)
    WHERE value IS NOT NULL AND len(f) >= 3
      AND {strict_int_sql('f[2]', 'INTEGER')} AND {strict_int_sql('f[3]', 'INTEGER')}
"""

VALID_TICKS_SQL = f"""
    SELECT line_id, CAST(value AS INTEGER) AS tick, landed_at
    FROM tick_lines
    WHERE value IS NOT NULL AND {strict_int_sql('value', 'INTEGER')}
"""
