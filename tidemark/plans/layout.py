"""Layout jobs: where readings and ticks sit across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.partitioning import (
    partition_by_key as by_key,
    partition_even as even,
    partition_modulo,
    partition_random as at_random,
)
from tidemark.plans.common import VALID_TICKS_SQL, readings, ticks

PARTITIONS = 64
SEED = 42


def partition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings laid out so that each gauge's readings share one partition."""
    return by_key(readings(spark, data_dir).select("seq", "sensor_id"), ["sensor_id"], PARTITIONS)


def partition_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings spread at random, repeatably, regardless of gauge."""
    return at_random(readings(spark, data_dir).select("seq", "sensor_id"), PARTITIONS, SEED, ["seq"])


def partition_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings spread round-robin, regardless of gauge."""
    return even(readings(spark, data_dir).select("seq", "sensor_id"), PARTITIONS)


def partition_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid counter tick sent to partition ``tick mod 2``."""
    return partition_modulo(ticks(spark, data_dir).select("line_id", "tick"), "tick", 2)


PARTITION_CUSTOM_SQL = f"""
    SELECT line_id, tick, CAST(((tick % 2) + 2) % 2 AS INTEGER) AS part FROM ({VALID_TICKS_SQL})
"""
