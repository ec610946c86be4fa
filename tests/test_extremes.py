"""Values at the edges of the line rules: line ends, extreme integers, odd keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import tokens
from tidemark.operators.joins import interval_join, window_join
from tidemark.operators.lateness import classify, watermark_seconds
from tidemark.operators.scan import prefix_scan
from tidemark.plans.event_windows import parity_windows
from tidemark.sources.lines import gauge_readings_from_lines

LARGEST, SMALLEST = 2**31 - 1, -(2**31)


def lines(spark, values):
    at = dt.datetime(2026, 6, 1)
    rows = [(i, at, "f", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, landed_at timestamp, file_name string, value string")


def test_a_number_ends_where_its_line_ends(spark):
    found = gauge_readings_from_lines(lines(spark, ["g,1,13\r", "g,1,14\n", "g,1\n,2", "g,1,15"])).collect()
    assert [r.vc for r in found] == [15]


def test_strict_mode_fails_a_count(spark):
    with pytest.raises(Exception, match="does not parse"):
        gauge_readings_from_lines(lines(spark, ["g,1,2", "bad"]), strict=True).count()


def test_only_spaces_part_tokens(spark):
    df = spark.createDataFrame([("a \r",), ("a  b ",), ("  ",), ("",)], "v string")
    assert [r[0] for r in df.select(tokens(F.col("v"))).collect()] == [["a", "\r"], ["a", "", "b"], [], [""]]


def test_extreme_times_do_not_overflow(spark, tmp_path):
    rows = [(1, "g", LARGEST), (2, "g", SMALLEST), (3, "g", LARGEST - 1)]
    df = spark.createDataFrame(rows, "n bigint, k string, a int")
    other = df.select("k", F.col("a").alias("b"))
    assert interval_join(df, other, "k", "a", "b", -2, 2).count() == 5
    assert window_join(df, other, "k", "a", "b", 10).count() == 5
    marked = classify(watermark_seconds(df, "a", ["n"], delay_s=3), "a", 10, 2)
    assert [r.lateness_class for r in marked.orderBy("n").collect()][0] == "on_time"
    lines(spark, [str(LARGEST), str(SMALLEST), "5"]).drop("file_name").write.parquet(f"{tmp_path}/tick_lines.parquet")
    assert parity_windows(spark, str(tmp_path)).count() > 0


def test_scans_take_date_keys(spark):
    rows = [(dt.date(2026, 6, 1), 1, 5), (None, 2, 6), (dt.date(2026, 6, 1), 3, 7)]
    df = spark.createDataFrame(rows, "d date, n bigint, v int")
    found = prefix_scan(df, ["d"], ["n"], {"s": ("sum", F.col("v"))}).orderBy("n").collect()
    assert [r.s for r in found] == [5, 6, 12]
