"""Event-time deadlines on streams, with a watermark that moves between hours of arrival.

All readings that arrive in one hour form a batch, whatever micro-batches they come in. An
hour is complete when a later one begins. Then the watermark moves to its latest event time
less a delay, and every pending deadline before it fires once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import CHUNK, add_chunks
from tidemark.sources.tables import SCHEMAS, read_table_stream
from tidemark.streaming.carried import batches_done, highest, keep_values, previous, previous_values, run_batches
from tidemark.streaming.jobs import StreamPaths
from tidemark.streaming.sinks import append_batch, read_appended

PENDING, WATERMARK, FIRED = "pending", "watermark", "fired"
PENDING_SCHEMA = "sensor_id string, deadline_s bigint, hour bigint"
#: The latest event time of complete hours, the hour still open, and its latest event time.
WATERMARK_SCHEMA = "max_ts bigint, hour bigint, hour_max bigint"
FIRED_SCHEMA = "sensor_id string, deadline timestamp, fired_after timestamp"
HOUR_S = 3600


def _fired_in(timers: DataFrame, complete: list[tuple[int, int]]) -> DataFrame:
    """Add ``fired_hour``: the hour after which each timer fires, null if it is still pending.

    ``complete`` lists hours with the watermark after each, in order. A timer fires after
    the first hour whose watermark is past it, but not before the hour that set it.
    """
    steps: list[tuple[int, int]] = []
    for hour, watermark in complete:
        if not steps or watermark > steps[-1][1]:
            steps.append((hour, watermark))
    if not steps:
        return timers.withColumn("fired_hour", F.lit(None).cast("bigint"))
    placed = add_chunks(timers, "deadline_s", splits=[-math.inf, *(float(w) for _, w in steps), math.inf])
    # behind the last watermark there is no hour
    passed = F.get(F.array(*[F.lit(hour).cast("bigint") for hour, _ in steps]), F.col(CHUNK))
    fired = F.when(passed.isNotNull(), F.greatest(passed, "hour"))
    return placed.withColumn("fired_hour", F.when(fired <= F.lit(complete[-1][0]), fired)).drop(CHUNK)


def _firings(timers: DataFrame) -> DataFrame:
    at: Column = F.timestamp_seconds(F.col("fired_hour") * HOUR_S)
    return timers.select("sensor_id", F.timestamp_seconds("deadline_s").alias("deadline"), at.alias("fired_after")).distinct()


def event_deadlines_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    after_s: int = 5,
    delay_s: int = 3,
    max_files_per_trigger: int | None = None,
) -> None:
    """Set a timer ``after_s`` after each streamed reading's event time, and write when it fires.

    Setting a pending timer again changes nothing; one set again after it fired fires again.
    """
    readings = read_table_stream(spark, source, SCHEMAS["gauge_readings"], max_files_per_trigger)
    hour = F.floor(F.unix_seconds("arrived_at") / HOUR_S)
    timed = readings.where(F.col("ts").isNotNull()).select("sensor_id", "ts", hour.alias("hour"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        before = previous_values(spark, paths, WATERMARK, batch_id, WATERMARK_SCHEMA)
        # one row per hour, so as many as the time span has, however many readings come
        latest = {r["hour"]: r["ts"] for r in batch.groupBy("hour").agg(F.max("ts").alias("ts")).collect()}
        if before["hour"] is not None:
            latest[before["hour"]] = highest(latest.get(before["hour"]), before["hour_max"])
        after, complete = dict(before), []
        for hour in sorted(latest):
            if after["hour"] is not None and hour > after["hour"]:
                after["max_ts"] = highest(after["max_ts"], after["hour_max"])
                complete.append((after["hour"], after["max_ts"] - delay_s))
            after.update(hour=hour, hour_max=latest[hour])

        timers = batch.select("sensor_id", (F.col("ts") + F.lit(after_s)).alias("deadline_s"), "hour").distinct()
        timers = timers.unionByName(previous(spark, paths, PENDING, batch_id, PENDING_SCHEMA))
        timers = _fired_in(timers, complete).persist()
        try:
            append_batch(_firings(timers.where("fired_hour IS NOT NULL")), batch_id, paths.table(FIRED))
            pending = timers.where("fired_hour IS NULL").drop("fired_hour").distinct()
            append_batch(pending, batch_id, paths.table(PENDING))
        finally:
            timers.unpersist()
        keep_values(spark, after, WATERMARK_SCHEMA, batch_id, paths.table(WATERMARK))

    run_batches(timed, paths, on_batch)


def event_deadlines(spark: SparkSession, paths: StreamPaths, ended: bool = False, delay_s: int = 3) -> DataFrame:
    """The firings so far. With ``ended`` the feed counts as over: the open hour is complete,
    and timers still pending after it fire without one."""
    fired = read_appended(spark, paths.table(FIRED), FIRED_SCHEMA)
    if not ended:
        return fired
    done = batches_done(spark, paths, WATERMARK, WATERMARK_SCHEMA)
    last = previous_values(spark, paths, WATERMARK, done, WATERMARK_SCHEMA)
    timers = previous(spark, paths, PENDING, done, PENDING_SCHEMA)
    complete = [] if last["hour"] is None else [(last["hour"], highest(last["max_ts"], last["hour_max"]) - delay_s)]
    return fired.unionByName(_firings(_fired_in(timers, complete)))
