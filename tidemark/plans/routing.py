"""Stateless jobs over the readings: projection, filters, expansion, routing,
alerts, unions and per-row functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.transforms import (
    co_map,
    conditional_expand as expand_op,
    filter_equals,
    main_and_warnings,
    route_split as route_op,
    union_all,
)
from tidemark.operators.udfs import map_with_lifecycle
from tidemark.plans.common import (
    HUB_GAUGE,
    SECOND_GAUGE,
    VALID_PUMP_LINES_SQL,
    VALID_TICKS_SQL,
    notes,
    pump_strokes,
    readings,
    ticks,
)
from tidemark.sources.outputs import land_outputs


def project_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading reduced to its sensor id (duplicates stay)."""
    return readings(spark, data_dir).select("seq", "sensor_id")


def filter_sensor(spark: SparkSession, data_dir: str, target: str = HUB_GAUGE) -> DataFrame:
    """Only the readings of one gauge, compared exactly."""
    return filter_equals(readings(spark, data_dir), "sensor_id", target)


def conditional_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level of the hub gauge as one text row; time and level of the second gauge
    as two; nothing for other gauges."""
    return expand_op(
        readings(spark, data_dir),
        "sensor_id",
        {HUB_GAUGE: ["vc"], SECOND_GAUGE: ["ts", "vc"]},
        carry=["seq"],
    )


def route_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading in exactly one output: first, second or main."""
    routed = route_op(readings(spark, data_dir), "sensor_id", {HUB_GAUGE: "first", SECOND_GAUGE: "second"})
    return land_outputs(routed, "route", "route-split")


def threshold_alert(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Warnings: readings whose level is above the limit. All readings go to the
    output ``main``, the warnings to ``warning`` as well."""
    landed = land_outputs(main_and_warnings(readings(spark, data_dir), "vc", limit), "output", "threshold-alert")
    return landed.where("output = 'warning'").select("seq", "sensor_id", "ts", "vc")


def union_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels, pump strokes and counter ticks as one integer column."""
    return union_all(
        [
            readings(spark, data_dir).select(F.col("vc").alias("value")),
            pump_strokes(spark, data_dir).select(F.col("n").alias("value")),
            ticks(spark, data_dir).select(F.col("tick").alias("value")),
        ]
    )


def co_map_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels and note lines in one text column, each marked with its origin."""
    return co_map(
        readings(spark, data_dir),
        notes(spark, data_dir),
        "level",
        "note",
        {"src_id": F.col("seq"), "value": F.col("vc").cast("string")},
        {"src_id": F.col("note_id"), "value": F.col("value")},
    )


class _Increment:
    """A per-task resource: counts the rows it handled."""

    def __init__(self, task: int):
        self.task = task
        self.rows = 0


def _setup(task: int) -> _Increment:
    return _Increment(task)


def _add_one(resource: _Increment, pdf: pd.DataFrame) -> pd.DataFrame:
    resource.rows += len(pdf)
    value = pdf["vc"].astype("Int64") + 1
    return pd.DataFrame({"seq": pdf["seq"], "value": value})


def _teardown(resource: _Increment) -> None:
    resource.rows = 0


def increment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's level plus one (as BIGINT, so it never overflows), computed
    by a per-row function with setup and teardown once per task."""
    return map_with_lifecycle(
        readings(spark, data_dir).select("seq", "vc"),
        _setup,
        _add_one,
        _teardown,
        "seq bigint, value bigint",
    )


PROJECT_SENSOR_IDS_SQL = "SELECT seq, sensor_id FROM gauge_readings"
FILTER_SENSOR_SQL = f"SELECT * FROM gauge_readings WHERE sensor_id = '{HUB_GAUGE}'"
CONDITIONAL_EXPAND_SQL = f"""
    SELECT seq, 0 AS pos, CAST(vc AS VARCHAR) AS value FROM gauge_readings WHERE sensor_id = '{HUB_GAUGE}'
    UNION ALL
    SELECT seq, 0, CAST(ts AS VARCHAR) FROM gauge_readings WHERE sensor_id = '{SECOND_GAUGE}'
    UNION ALL
    SELECT seq, 1, CAST(vc AS VARCHAR) FROM gauge_readings WHERE sensor_id = '{SECOND_GAUGE}'
"""
ROUTE_SPLIT_SQL = f"""
    SELECT *, CASE WHEN sensor_id = '{HUB_GAUGE}' THEN 'first'
                   WHEN sensor_id = '{SECOND_GAUGE}' THEN 'second' ELSE 'main' END AS route
    FROM gauge_readings
"""
THRESHOLD_ALERT_SQL = "SELECT seq, sensor_id, ts, vc FROM gauge_readings WHERE vc > 10"
UNION_VALUES_SQL = f"""
    SELECT vc AS value FROM gauge_readings
    UNION ALL SELECT n FROM ({VALID_PUMP_LINES_SQL})
    UNION ALL SELECT tick FROM ({VALID_TICKS_SQL})
"""
CO_MAP_ORIGINS_SQL = """
    SELECT 'level' AS origin, seq AS src_id, CAST(vc AS VARCHAR) AS value FROM gauge_readings
    UNION ALL SELECT 'note', note_id, value FROM shift_notes
"""
INCREMENT_VALUES_SQL = "SELECT seq, CAST(vc AS BIGINT) + 1 AS value FROM gauge_readings"
