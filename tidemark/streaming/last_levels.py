"""Pump lines with the water level last known for their gauge, from two streams.

Either stream may be read ahead of the other, so rows wait until both have reached their
landing time. A pump line then takes the newest level by event time among those that had
landed; a late or resent gauge line never hides a newer one. If its gauge has sent none, the
pump line stays open until the first one lands. Between micro-batches only the waiting rows,
the open pump lines and one level for each gauge are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import MAX, prefix_scan
from tidemark.sources.lines import GAUGE_LINE, PUMP_LINE, LineRule, parse_lines
from tidemark.sources.tables import SCHEMAS, read_table_stream
from tidemark.streaming.carried import batches_done, highest, keep_values, previous, previous_values, run_batches
from tidemark.streaming.jobs import StreamPaths
from tidemark.streaming.sinks import append_batch, read_appended

OUTPUT, WAITING, KNOWN, LANDED = "output", "waiting", "known", "landed"
LEVEL, PUMP = 0, 1
#: Gauge lines (``amount`` is the level) and pump lines (strokes) in one table.
ROWS = "side int, line_id bigint, sensor_id string, ts bigint, amount int, landed_us bigint"
LANDED_SCHEMA = "levels bigint, pumps bigint"
PUMP_LEVELS = "line_id bigint, sensor_id string, ts int, n int, level_ts bigint, level int"
#: Of rows that land together, levels come first.
ARRIVAL = ["landed_us", "side", "line_id"]


def _known_levels(rows: DataFrame) -> DataFrame:
    """The pump lines with ``level_ts`` and ``level``, null if no level of their gauge landed before."""
    newest = F.struct("ts", (-F.col("line_id")).alias("first"), "amount")
    known = prefix_scan(rows, ["sensor_id"], ARRIVAL, {"_known": (MAX, F.when(F.col("side") == LEVEL, newest))})
    return known.where(F.col("side") == PUMP).select(
        *rows.columns, F.col("_known.ts").alias("level_ts"), F.col("_known.amount").alias("level")
    )


def _with_levels(pumps: DataFrame, rows: DataFrame) -> DataFrame:
    """Pump lines of :func:`_known_levels`; those without a level get their gauge's first one in ``rows``."""
    levels = rows.where(F.col("side") == LEVEL).withColumnRenamed("sensor_id", "_gauge")
    first = levels.groupBy("_gauge").agg(F.min(F.struct(*ARRIVAL, "ts", "amount")).alias("_first"))
    waited = pumps.where("level IS NULL").join(first, F.col("sensor_id").eqNullSafe(F.col("_gauge")), "left")
    found = [F.col("_first.ts").alias("level_ts"), F.col("_first.amount").alias("level")]
    own = [pumps[c] for c in pumps.columns if c not in ("level_ts", "level")]
    return pumps.where("level IS NOT NULL").unionByName(waited.select(*own, *found))


def _newest_levels(rows: DataFrame) -> DataFrame:
    """One row for each gauge: its newest level by event time, of equals the first line."""
    levels = rows.where(F.col("side") == LEVEL)
    newest = F.max_by(F.struct(*rows.columns), F.struct("ts", -F.col("line_id"))).alias("row")
    return levels.groupBy("sensor_id").agg(newest).select("row.*")


def _result(pumps: DataFrame) -> DataFrame:
    return pumps.select("line_id", "sensor_id", F.col("ts").cast("int"), F.col("amount").alias("n"), "level_ts", "level")


def pump_levels_stream(
    spark: SparkSession,
    gauge_source: str,
    pump_source: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
) -> None:
    """Write each streamed pump line once, as soon as a level of its gauge is known."""

    def feed(source: str, table: str, rule: LineRule, side: int, amount: str) -> DataFrame:
        raw = read_table_stream(spark, source, SCHEMAS[table], max_files_per_trigger)
        valid = parse_lines(raw, rule, keep=("line_id", "landed_at")).where("_valid")
        return valid.select(
            F.lit(side).alias("side"), "line_id", "sensor_id", F.col("ts").cast("bigint"),
            F.col(amount).alias("amount"), F.unix_micros("landed_at").alias("landed_us"),
        )

    # a level of -1 is a sensor error
    levels = feed(gauge_source, "gauge_lines", GAUGE_LINE, LEVEL, "vc").where("amount <> -1")
    pumps = feed(pump_source, "pump_lines", PUMP_LINE, PUMP, "n")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        before = previous_values(spark, paths, LANDED, batch_id, LANDED_SCHEMA)
        latest = batch.agg(*[F.max(F.when(F.col("side") == side, F.col("landed_us"))) for side in (LEVEL, PUMP)]).first()
        landed = {name: highest(before[name], at) for name, at in zip(("levels", "pumps"), latest)}
        rows = batch.unionByName(previous(spark, paths, WAITING, batch_id, ROWS))
        reached = None if None in landed.values() else min(landed.values())
        # a row of the slower stream may still land at the very time that it has reached
        is_ready = F.lit(False) if reached is None else F.col("landed_us") < F.lit(reached)
        ready = rows.where(is_ready).unionByName(previous(spark, paths, KNOWN, batch_id, ROWS))
        judged = _known_levels(ready).persist()
        try:
            found = _with_levels(judged, ready)
            append_batch(_result(found.where("level IS NOT NULL")), batch_id, paths.table(OUTPUT))
            still_open = found.where("level IS NULL").select(rows.columns)
            append_batch(_newest_levels(ready).unionByName(still_open), batch_id, paths.table(KNOWN))
        finally:
            judged.unpersist()
        append_batch(rows.where(~is_ready), batch_id, paths.table(WAITING))
        keep_values(spark, landed, LANDED_SCHEMA, batch_id, paths.table(LANDED))

    run_batches(levels.unionByName(pumps), paths, on_batch)


def pump_levels(spark: SparkSession, paths: StreamPaths, ended: bool = False) -> DataFrame:
    """The pump lines written so far. With ``ended`` both feeds count as over: rows that waited for
    the slower one are judged too, and pump lines whose gauge never sent a level have none."""
    written = read_appended(spark, paths.table(OUTPUT), PUMP_LEVELS)
    if not ended:
        return written
    done = batches_done(spark, paths, LANDED, LANDED_SCHEMA)
    waiting, known = (previous(spark, paths, name, done, ROWS) for name in (WAITING, KNOWN))
    rows = waiting.unionByName(known)
    return written.unionByName(_result(_with_levels(_known_levels(rows), rows)))
