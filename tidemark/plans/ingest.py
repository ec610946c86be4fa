"""Ingest jobs: raw landed lines to typed tables plus a quarantine.

One pass over the raw lines writes both: valid lines with their typed fields, and
rejected lines unchanged. Each job returns one of the two as read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.common import (
    SPLIT_FIELDS_SQL,
    VALID_GAUGE_LINES_SQL,
    VALID_PUMP_LINES_SQL,
    VALID_TICKS_SQL,
    gauge_lines,
    strict_int_sql,
)
from tidemark.sources.lines import (
    GAUGE_LINE,
    PUMP_LINE,
    TICK_LINE,
    VALID,
    LineRule,
    gauge_readings_from_lines,
    parse_lines,
)
from tidemark.sources.outputs import land_outputs
from tidemark.sources.tables import read_table


def _land(lines: DataFrame, rule: LineRule, keep: tuple[str, ...], name: str) -> DataFrame:
    """Both outputs of a feed, told apart by ``route``: ``valid`` or ``reject``."""
    parsed = parse_lines(lines, rule, keep=keep)
    # a valid line's text is in its fields
    text = F.when(~F.col(VALID), F.col("value"))
    route = F.when(F.col(VALID), "valid").otherwise("reject")
    return land_outputs(parsed.withColumns({"value": text, "route": route}).drop(VALID), "route", name)


def _landed_gauge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    keep = ("line_id", "landed_at", "file_name")
    return _land(gauge_lines(spark, data_dir), GAUGE_LINE, keep, "gauge-lines")


def parse_gauge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed gauge readings from every valid raw gauge line (resent copies too)."""
    landed = _landed_gauge_lines(spark, data_dir).where("route = 'valid'")
    return landed.select("line_id", "sensor_id", "ts", "vc", "landed_at")


def parse_gauge_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`parse_gauge_lines`, but the job fails on the first bad line."""
    return gauge_readings_from_lines(gauge_lines(spark, data_dir), strict=True)


def gauge_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gauge lines that break the gauge line rule, unchanged."""
    landed = _landed_gauge_lines(spark, data_dir).where("route = 'reject'")
    return landed.select("line_id", "file_name", "value")


def parse_pump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pump strokes ``(line_id, sensor_id, ts, n, landed_at)``."""
    lines = read_table(spark, data_dir, "pump_lines")
    landed = _land(lines, PUMP_LINE, ("line_id", "landed_at"), "pump-lines").where("route = 'valid'")
    return landed.select("line_id", "sensor_id", "ts", "n", "landed_at")


def parse_tick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter lines that are exactly one integer, as ``(line_id, tick, landed_at)``."""
    lines = read_table(spark, data_dir, "tick_lines")
    landed = _land(lines, TICK_LINE, ("line_id", "landed_at"), "tick-lines").where("route = 'valid'")
    return landed.select("line_id", "tick", "landed_at")


PARSE_GAUGE_LINES_SQL = VALID_GAUGE_LINES_SQL

GAUGE_LINE_REJECTS_SQL = f"""
    SELECT line_id, file_name, value FROM gauge_lines
    WHERE line_id NOT IN (SELECT line_id FROM ({VALID_GAUGE_LINES_SQL}))
"""

PARSE_PUMP_LINES_SQL = VALID_PUMP_LINES_SQL

PARSE_TICK_LINES_SQL = VALID_TICKS_SQL

__all__ = ["SPLIT_FIELDS_SQL", "strict_int_sql"]
