"""Restartable streaming jobs over landed files.

Every job reads a landing folder (or table file) as a file stream with a fixed
schema, keeps its progress and state in a checkpoint folder, and writes through
the idempotent sinks of :mod:`tidemark.streaming.sinks`. Stopping a job at any
point and starting it again with the same checkpoint gives the same final
tables: finished micro-batches are not re-read, an unfinished one is replayed
with the same input and overwrites its own output.

Each run processes everything present in the landing folder and stops (an
``availableNow`` trigger, split into micro-batches by ``max_files_per_trigger``);
running it again later picks up only the files that landed since.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.functions.text import tokens
from tidemark.operators.joins import PAIRS_PER_TASK, split_join
from tidemark.session import ROCKSDB_PROVIDER
from tidemark.sources.lines import GAUGE_LINE, gauge_readings_from_lines, parse_lines
from tidemark.sources.tables import SCHEMAS, read_table_stream
from tidemark.streaming.sinks import BATCH, append_batch, read_appended, read_upserted, upsert_batch


@dataclass(frozen=True)
class StreamPaths:
    """Where a job keeps its checkpoint and writes its tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)


def _run(
    stream: DataFrame,
    paths: StreamPaths,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process everything available now, then stop (progress is checkpointed).

    Keyed state needs the RocksDB state store. A query takes the setting when it
    starts, so the session gets its own back afterwards.
    """
    conf = stream.sparkSession.conf
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(provider)
    conf.set(provider, ROCKSDB_PROVIDER)
    try:
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", paths.checkpoint)
            .foreachBatch(on_batch)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        conf.set(provider, before)


# --- landing gauge lines -----------------------------------------------------


def land_gauge_lines(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
) -> None:
    """Parse landed gauge lines into ``readings`` and ``quarantine`` tables."""
    raw = read_table_stream(spark, source, SCHEMAS["gauge_lines"], max_files_per_trigger)
    parsed = parse_lines(raw, GAUGE_LINE, keep=("line_id", "landed_at", "file_name"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_batch(
                batch.where("_valid").select("line_id", "sensor_id", "ts", "vc", "landed_at"),
                batch_id,
                paths.table("readings"),
            )
            append_batch(
                batch.where("NOT _valid").select("line_id", "file_name", "value"),
                batch_id,
                paths.table("quarantine"),
            )
        finally:
            batch.unpersist()

    _run(parsed, paths, on_batch)


def landed_readings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_appended(
        spark, paths.table("readings"),
        "line_id bigint, sensor_id string, ts bigint, vc int, landed_at timestamp",
    )


def landed_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_appended(
        spark, paths.table("quarantine"), "line_id bigint, file_name string, value string"
    )


# --- word counts ---------------------------------------------------------------


def count_words_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
) -> None:
    """Maintain ``word -> n`` over streamed notes; each batch updates the words it changed."""
    notes = read_table_stream(spark, source, SCHEMAS["shift_notes"], max_files_per_trigger)
    counts = notes.select(F.explode(tokens(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, paths.table("word_counts"), ["word"])

    _run(counts, paths, on_batch, output_mode="update")


def word_counts_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_upserted(spark, paths.table("word_counts"), "word string, n bigint")


# --- per-gauge totals ----------------------------------------------------------


def gauge_totals_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
) -> None:
    """Maintain per-gauge ``(first ts by seq, level sum, count)`` over streamed readings."""
    readings = read_table_stream(spark, source, SCHEMAS["gauge_readings"], max_files_per_trigger)
    totals = (
        readings.where(F.col("vc").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.min(F.struct("seq", "ts")).alias("_first"),
            F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
            F.count(F.lit(1)).alias("n"),
        )
        .select("sensor_id", F.col("_first.ts").alias("ts"), "vc_sum", "n")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, paths.table("gauge_totals"), ["sensor_id"])

    _run(totals, paths, on_batch, output_mode="update")


def gauge_totals_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_upserted(
        spark, paths.table("gauge_totals"), "sensor_id string, ts bigint, vc_sum bigint, n bigint"
    )


# --- newest levels ---------------------------------------------------------------


def latest_levels_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
) -> None:
    """Maintain each gauge's newest line by event time; of equal times the first line stays.

    A late or resent line is never newer than the stored one, so it changes nothing.
    """
    raw = read_table_stream(spark, source, SCHEMAS["gauge_lines"], max_files_per_trigger)
    lines = gauge_readings_from_lines(raw)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        newest = F.struct("ts", -F.col("line_id"))
        upsert_batch(batch, batch_id, paths.table("latest_levels"), ["sensor_id"], newest)

    _run(lines, paths, on_batch)


def latest_levels_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = "line_id bigint, sensor_id string, ts bigint, vc int, landed_at timestamp"
    found = read_upserted(spark, paths.table("latest_levels"), schema)
    return found.select("sensor_id", "ts", "vc", "line_id", "landed_at")


# --- alerts --------------------------------------------------------------------

ALERT_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("line_id", LongType()),
        StructField("sensor_id", StringType()),
        StructField("vc", IntegerType()),
        StructField("previous", IntegerType()),
    ]
)


class LevelAlerts(StatefulProcessor):
    """Per gauge: warn on levels above ``limit`` and alert on jumps of more than
    ``limit`` from the previous level (0 before the first), in ``line_id`` order.

    The previous level is keyed value state, checkpointed with the stream, so a
    restart continues from it. Rows of a micro-batch are sorted by ``line_id``
    before folding, which matches arrival order while line ids rise across
    micro-batches.
    """

    limit = 10

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.previous = handle.getValueState("previous", "vc int")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("line_id", kind="stable")
        start = self.previous.get()[0] if self.previous.exists() else 0
        vc = pdf["vc"].astype("int64")
        prev = vc.shift(1, fill_value=start)
        jumps = pdf[(vc - prev).abs() > self.limit]
        warnings = pdf[vc > self.limit]
        out = pd.concat(
            [
                pd.DataFrame({
                    "kind": "jump", "line_id": jumps["line_id"], "sensor_id": jumps["sensor_id"],
                    "vc": jumps["vc"], "previous": prev[jumps.index].astype("int64"),
                }),
                pd.DataFrame({
                    "kind": "warning", "line_id": warnings["line_id"], "sensor_id": warnings["sensor_id"],
                    "vc": warnings["vc"], "previous": pd.array([None] * len(warnings), dtype="Int64"),
                }),
            ],
            ignore_index=True,
        )
        self.previous.update((int(vc.iloc[-1]),))
        yield out

    def close(self) -> None:
        pass


def alert_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream gauge lines into ``jumps`` and ``warnings`` tables."""
    raw = read_table_stream(spark, source, SCHEMAS["gauge_lines"], max_files_per_trigger)
    parsed = parse_lines(raw, GAUGE_LINE, keep=("line_id",)).where("_valid").select(
        "line_id", "sensor_id", "vc"
    )
    alerts = parsed.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=LevelAlerts(),
        outputStructType=ALERT_SCHEMA,
        outputMode="Append",
        timeMode="None",
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_batch(batch.where("kind = 'jump'"), batch_id, paths.table("jumps"))
            append_batch(batch.where("kind = 'warning'"), batch_id, paths.table("warnings"))
        finally:
            batch.unpersist()

    _run(alerts, paths, on_batch)


def alert_tables(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = "kind string, line_id bigint, sensor_id string, vc int, previous int"
    return read_appended(spark, paths.table("jumps"), schema).unionByName(
        read_appended(spark, paths.table("warnings"), schema)
    )


# --- history join of two streams ------------------------------------------------


def history_join_stream(
    spark: SparkSession,
    tags_source: str,
    visits_source: str,
    paths: StreamPaths,
    salts: int = 1,
    max_files_per_trigger: int | None = None,
) -> None:
    """Pair streamed station tags with streamed crew visits of the same station
    over all history: each pair is written once, in the micro-batch where its
    second row arrives. All rows so far lie in the tables ``tags`` and ``visits``, as
    the join over all history asks.

    The pairs of a busy station are parted over tasks, ``salts`` times as finely as
    :func:`tidemark.operators.joins.split_join` parts them by itself.
    """
    schemas = {"tags": "station_no bigint, tag string", "visits": "station_no bigint, crew string, visits int"}
    tags = read_table_stream(spark, tags_source, SCHEMAS["station_tags"], max_files_per_trigger)
    visits = read_table_stream(spark, visits_source, SCHEMAS["station_visits"], max_files_per_trigger)
    both = tags.withColumn("_side", F.lit("tags")).unionByName(
        visits.withColumn("_side", F.lit("visits")), allowMissingColumns=True
    )

    def paired(left: DataFrame, right: DataFrame) -> DataFrame:
        found = split_join(left, right, ["station_no"], pairs_per_task=max(1, PAIRS_PER_TASK // salts))
        return found.select("station_no", "tag", "crew", "visits")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new, old = {}, {}
        for name, schema in schemas.items():
            columns = [column.split()[0] for column in schema.split(", ")]
            append_batch(batch.where(F.col("_side") == name).select(columns), batch_id, paths.table(name))
            stored = batch.sparkSession.read.schema(f"{schema}, {BATCH} bigint").parquet(paths.table(name))
            new[name] = stored.where(F.col(BATCH) == batch_id).drop(BATCH)
            old[name] = stored.where(F.col(BATCH) < batch_id).drop(BATCH)
        pairs = paired(new["tags"], new["visits"].unionByName(old["visits"]))
        if batch_id:
            pairs = pairs.unionByName(paired(old["tags"], new["visits"]))
        append_batch(pairs, batch_id, paths.table("pairs"))

    _run(both, paths, on_batch)


def history_pairs(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_appended(spark, paths.table("pairs"), "station_no bigint, tag string, crew string, visits int")
