"""Layout jobs keep every row and hold their placement property."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from tidemark.plans import layout

HUB = "rg-hub-0001"


def _source(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "gauge_readings.parquet")).select("seq", "sensor_id")


def _rows_kept(spark, sf001, laid_out):
    got = Counter((r["seq"], r["sensor_id"]) for r in laid_out.select("seq", "sensor_id").collect())
    want = Counter((r["seq"], r["sensor_id"]) for r in _source(spark, sf001).collect())
    assert got == want


def test_by_key_keeps_each_gauge_in_one_partition(spark, sf001):
    df = layout.partition_by_key(spark, sf001)
    _rows_kept(spark, sf001, df)
    parts = df.groupBy("sensor_id").agg(F.countDistinct("part").alias("p"), F.max("part").alias("hi"))
    assert parts.where("p != 1").count() == 0
    assert parts.agg(F.max("hi")).first()[0] < layout.PARTITIONS


def test_random_is_repeatable_and_spreads_the_hot_gauge(spark, sf001):
    first = layout.partition_random(spark, sf001)
    _rows_kept(spark, sf001, first)
    a = {r["seq"]: r["part"] for r in first.collect()}
    b = {r["seq"]: r["part"] for r in layout.partition_random(spark, sf001).collect()}
    assert a == b
    hub_parts = first.where(F.col("sensor_id") == HUB).select("part").distinct().count()
    assert hub_parts > layout.PARTITIONS // 2


def test_even_parts_stay_within_one_row_per_input_split(spark, sf001):
    df = layout.partition_even(spark, sf001)
    _rows_kept(spark, sf001, df)
    rows = _source(spark, sf001).count()
    splits = _source(spark, sf001).rdd.getNumPartitions()
    n = layout.PARTITIONS
    sizes = {r["part"]: r["count"] for r in df.groupBy("part").count().collect()}
    assert set(sizes) <= set(range(n))
    for part in range(n):
        size = sizes.get(part, 0)
        assert math.floor(rows / n) - splits <= size <= math.ceil(rows / n) + splits
    assert df.where(F.col("sensor_id") == HUB).select("part").distinct().count() > n // 2
