"""Joins with hot keys salted give exactly the pairs of a brute-force join."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators.joins import history_join, interval_join, split_keys, window_join

# station 1 is hot on both sides; null keys and repeated rows included
TAGS = [(1, "a"), (1, "b"), (1, "b"), (1, None), (1, "c"), (1, "d"), (1, "e"), (2, "x"), (None, "n"), (3, "y")]
VISITS = [(1, "k1", 3), (1, "k2", None), (1, "k2", None), (2, "k3", 1), (None, "k9", 9), (4, "k4", 2)]


def _brute(left, right, match):
    return Counter(l + r for l in left for r in right if match(l, r))


def test_only_busy_keys_are_parted(spark):
    tags = spark.createDataFrame(TAGS, "station_no bigint, tag string")
    visits = spark.createDataFrame(VISITS, "station_no bigint, crew string, visits int")
    # 7 x 3 pairs of station 1 in cells of about 4; the others have one pair each
    parts = {r["station_no"]: (r["_across"], r["_down"]) for r in split_keys(tags, visits, ["station_no"], 4).collect()}
    assert parts == {1: (4, 2)}


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_pairs_of_a_busy_key_are_spread(spark, hot_side):
    many = spark.range(2000).select(F.lit(1).alias("k"), F.col("id").alias("a"))
    few = spark.range(5).select(F.lit(1).alias("k"), F.col("id").alias("b"))
    left, right = (many, few) if hot_side == "left" else (few, many)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        made = history_join(left, right, ["k"], pairs_per_task=100).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sum(r["count"] for r in made) == 10_000
    assert len(made) >= 12 and max(r["count"] for r in made) <= 2500


def test_rows_are_shuffled_once(spark):
    """The busy keys are known before the rows move, so their join needs no shuffle of its own."""
    left = spark.createDataFrame([("a", 1, 5), (None, 2, 5)], "sensor_id string, l int, lt int")
    right = spark.createDataFrame([("a", 3, 6), ("a", 3, 6), (None, 4, 5)], "sensor_id string, r int, rt int")
    for split in (1, 1_000_000):
        joined = interval_join(left, right, "sensor_id", "lt", "rt", -2, 2, pairs_per_task=split)
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert [tuple(r) for r in joined.collect()] == [("a", 1, 5, 3, 6)] * 2
        assert interval_join(left.limit(0), right, "sensor_id", "lt", "rt", -2, 2, pairs_per_task=split).count() == 0


def test_history_join_with_salting_matches_brute_force(spark):
    tags = spark.createDataFrame(TAGS, "station_no bigint, tag string")
    visits = spark.createDataFrame(VISITS, "station_no bigint, crew string, visits int")
    for split in (1, 2, 1_000_000):
        got = Counter(
            tuple(r) for r in history_join(tags, visits, ["station_no"], pairs_per_task=split)
            .select("station_no", "tag", "crew", "visits").collect()
        )
        want = Counter(
            (l[0], l[1], r[1], r[2]) for l in TAGS for r in VISITS if l[0] is not None and l[0] == r[0]
        )
        assert got == want, split


def test_window_and_interval_joins_with_salting_match_brute_force(spark):
    # gauge "h" is hot inside one window; "q" has a null time
    left = [("h", i, t) for i, t in enumerate([0, 1, 1, 2, 3, 9, 9, 10, 12])] + [("c", 50, 5), ("q", 51, None)]
    right = [("h", 100, 1), ("h", 101, 8), ("h", 102, 10), ("h", 103, 11), ("c", 104, 7), ("q", 105, 3)]
    ldf = spark.createDataFrame(left, "sensor_id string, seq bigint, lt bigint")
    rdf = spark.createDataFrame(right, "sensor_id string, line_id bigint, rt bigint")
    for split in (1, 3, 1_000_000):
        w = window_join(ldf, rdf, "sensor_id", "lt", "rt", 10, pairs_per_task=split)
        got = Counter(tuple(r) for r in w.select("sensor_id", "seq", "lt", "line_id", "rt").collect())
        want = Counter(
            (l[0], l[1], l[2], r[1], r[2]) for l in left for r in right
            if l[0] == r[0] and l[2] is not None and l[2] // 10 == r[2] // 10
        )
        assert got == want, split
        i = interval_join(ldf, rdf, "sensor_id", "lt", "rt", -2, 2, pairs_per_task=split)
        got = Counter(tuple(r) for r in i.select("sensor_id", "seq", "lt", "line_id", "rt").collect())
        want = Counter(
            (l[0], l[1], l[2], r[1], r[2]) for l in left for r in right
            if l[0] == r[0] and l[2] is not None and l[2] - 2 <= r[2] <= l[2] + 2
        )
        assert got == want, split
