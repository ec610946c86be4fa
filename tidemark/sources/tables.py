"""Readers for the monitoring tables and plain text files.

Every reader takes the folder holding the tables as an argument; nothing names a
fixed location. Parquet reads keep projection and filter pushdown: callers select
columns and filter before anything else, and Catalyst pushes both into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GAUGE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
GAUGE_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
SHIFT_NOTES_SCHEMA = T.StructType(
    [
        T.StructField("note_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

STATION_TAGS_SCHEMA = T.StructType(
    [T.StructField("station_no", T.LongType()), T.StructField("tag", T.StringType())]
)
STATION_VISITS_SCHEMA = T.StructType(
    [
        T.StructField("station_no", T.LongType()),
        T.StructField("crew", T.StringType()),
        T.StructField("visits", T.IntegerType()),
    ]
)

SCHEMAS = {
    "station_tags": STATION_TAGS_SCHEMA,
    "station_visits": STATION_VISITS_SCHEMA,
    "gauge_lines": GAUGE_LINES_SCHEMA,
    "pump_lines": RAW_LINES_SCHEMA,
    "tick_lines": RAW_LINES_SCHEMA,
    "gauge_readings": GAUGE_READINGS_SCHEMA,
    "shift_notes": SHIFT_NOTES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_stream_path(data_dir: str, name: str) -> str:
    """A file-stream path for one table file of ``data_dir``.

    File streams read folders or glob patterns, not single files; the pattern
    ``name[x].parquet`` matches exactly the table's own file.
    """
    return os.path.join(data_dir, f"{name[:-1]}[{name[-1]}].parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


#: Landed files in one micro-batch, unless a job asks for another number.
FILES_PER_TRIGGER = 64


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landing folder (or one parquet file) of a table as a stream.

    File streams need a fixed schema, so one is always given. A backlog is taken in
    micro-batches of ``max_files_per_trigger`` files, so it never has to fit at once.
    """
    files = max_files_per_trigger or FILES_PER_TRIGGER
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one row per line in column ``value``."""
    return spark.read.text(path)


def sequence_source(spark: SparkSession, n: int, prefix: str = "Number") -> DataFrame:
    """A bounded numbered source: ``index`` 0..n-1 with label ``prefix + index``."""
    return spark.range(n).select(
        F.col("id").alias("index"), F.concat(F.lit(prefix), F.col("id")).alias("label")
    )


def rate_source(
    spark: SparkSession, rows_per_second: int = 3, prefix: str = "Number"
) -> DataFrame:
    """An unbounded numbered source emitting ``rows_per_second`` labelled rows."""
    return (
        spark.readStream.format("rate")
        .option("rowsPerSecond", rows_per_second)
        .load()
        .select(
            F.col("value").alias("index"),
            F.col("timestamp"),
            F.concat(F.lit(prefix), F.col("value")).alias("label"),
        )
    )


def rate_micro_batch_source(
    spark: SparkSession, rows_per_batch: int, prefix: str = "Number"
) -> DataFrame:
    """A numbered stream with a fixed number of rows per micro-batch.

    Unlike the wall-clock ``rate`` source, the rows and their timestamps depend
    only on the batch number, so replays and tests are repeatable.
    """
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .load()
        .select(
            F.col("value").alias("index"),
            F.col("timestamp"),
            F.concat(F.lit(prefix), F.col("value")).alias("label"),
        )
    )
