"""The periods in which each gauge reported without a gap, kept up to date as lines stream in.

A late line may start a period, lengthen one or close the gap between two. So each micro-batch
merges its lines with the periods already known for their gauges, and no line is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import merged_periods
from tidemark.sources.lines import GAUGE_LINE, parse_lines
from tidemark.sources.tables import SCHEMAS, read_table_stream
from tidemark.streaming.carried import run_batches
from tidemark.streaming.jobs import StreamPaths
from tidemark.streaming.sinks import BUCKET, merge_batch, read_upserted

PERIODS = "sensor_id string, up_from bigint, up_to bigint, n bigint"


def uptime_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    gap_s: int = 5,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep one row per period; lines more than ``gap_s`` apart in event time part two periods."""
    raw = read_table_stream(spark, source, SCHEMAS["gauge_lines"], max_files_per_trigger)
    lines = parse_lines(raw, GAUGE_LINE).where("_valid")
    instants = lines.select(
        "sensor_id", F.col("ts").alias("up_from"), F.col("ts").alias("up_to"), F.lit(1).cast("bigint").alias("n")
    )

    def merge(rows: DataFrame) -> DataFrame:
        return merged_periods(rows, [BUCKET, "sensor_id"], "up_from", "up_to", gap_s, ["n"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, paths.table("periods"), ["sensor_id"], merge)

    run_batches(instants, paths, on_batch)


def uptime_periods(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_upserted(spark, paths.table("periods"), PERIODS)
