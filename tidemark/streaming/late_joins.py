"""Interval join of two line feeds on streams, with the late rows of each side set aside.

Both feeds count as one, merged by landing time. One stream may be read ahead of the other,
so rows wait until both streams have reached their landing time. Then each row is judged by
the joint watermark it meets: the lower of both sides' latest earlier event times less a
delay. Rows that aren't late stay until the watermark rules out a partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import interval_join
from tidemark.operators.scan import MAX, prefix_scan
from tidemark.sources.lines import GAUGE_KEY_TIME, PUMP_LINE, parse_lines
from tidemark.sources.tables import SCHEMAS, read_table_stream
from tidemark.streaming.carried import batches_done, highest, keep_values, previous, previous_values, run_batches
from tidemark.streaming.jobs import StreamPaths
from tidemark.streaming.sinks import append_batch, read_appended

WAITING, OPEN, MAXIMA = "waiting", "open_rows", "maxima"
OUTPUTS = ("matches", "left_late", "right_late")
ROWS = "side int, line_id bigint, sensor_id string, ts int, n int, landed_us bigint"
MAXIMA_SCHEMA = "left_ts int, right_ts int, left_landed bigint, right_landed bigint"
PAIRS = (
    "kind string, sensor_id string, left_line_id bigint, left_ts int, right_line_id bigint, right_ts int, n int"
)


def _side(rows: DataFrame, side: int) -> DataFrame:
    """The rows of the left (0) or right (1) feed, with columns of that side's names."""
    name = ("left", "right")[side]
    columns = ["sensor_id", F.col("line_id").alias(f"{name}_line_id"), F.col("ts").alias(f"{name}_ts")]
    return rows.where(F.col("side") == side).select(*columns, *(["n"] if side else []))


class _Step:
    """What the rows that are ready give: pairs, late rows, rows that stay open and new maxima."""

    def __init__(self, ready: DataFrame, earlier: DataFrame, before: dict, delay_s: int, within_s: int):
        ts = F.col("ts")
        latest = {f"_{side}": (MAX, F.when(F.col("side") == side, ts)) for side in (0, 1)}
        scanned = prefix_scan(ready, [], ["landed_us", "side", "line_id"], latest, exclusive=True)
        left = F.greatest("_0", F.lit(before["left_ts"]).cast("int"))
        right = F.greatest("_1", F.lit(before["right_ts"]).cast("int"))
        met = F.when(left.isNotNull() & right.isNotNull(), F.least(left, right).cast("bigint") - F.lit(delay_s))
        late = F.coalesce(ts < met, F.lit(False))
        self.judged = scanned.select(*ready.columns, late.alias("late")).persist()
        self.on_time = self.judged.where("NOT late").drop("late")
        self.earlier = earlier

        highs = self.judged.agg(*[F.max(F.when(F.col("side") == side, ts)) for side in (0, 1)]).first()
        self.maxima = {"left_ts": highest(before["left_ts"], highs[0]), "right_ts": highest(before["right_ts"], highs[1])}
        self.delay_s, self.within_s = delay_s, within_s

    def matches(self) -> DataFrame:
        """Pairs with a row of this step: new ones among each other, and with earlier ones."""
        new, old = self.on_time, self.earlier
        pairs = [(_side(new, 0), _side(new.unionByName(old), 1)), (_side(old, 0), _side(new, 1))]
        joined = [
            interval_join(a, b, "sensor_id", "left_ts", "right_ts", -self.within_s, self.within_s) for a, b in pairs
        ]
        return joined[0].unionByName(joined[1]).withColumn("kind", F.lit("match"))

    def late_rows(self, side: int) -> DataFrame:
        rows = _side(self.judged.where("late"), side).withColumn("kind", F.lit(OUTPUTS[1 + side]))
        missing = [c for c in PAIRS.split(", ") if c.split()[0] not in rows.columns]
        return rows.withColumns({c.split()[0]: F.lit(None).cast(c.split()[1]) for c in missing})

    def outputs(self) -> list[DataFrame]:
        names = [c.split()[0] for c in PAIRS.split(", ")]
        return [rows.select(names) for rows in (self.matches(), self.late_rows(0), self.late_rows(1))]

    def still_open(self) -> DataFrame:
        """Rows that a later row, which is no older than the watermark, may still match."""
        rows = self.on_time.unionByName(self.earlier)
        left, right = self.maxima["left_ts"], self.maxima["right_ts"]
        if left is None or right is None:
            return rows
        return rows.where(F.col("ts").cast("bigint") + F.lit(self.within_s) >= F.lit(min(left, right) - self.delay_s))


def late_interval_join_stream(
    spark: SparkSession,
    gauge_source: str,
    pump_source: str,
    paths: StreamPaths,
    within_s: int = 2,
    delay_s: int = 3,
    max_files_per_trigger: int | None = None,
) -> None:
    """Pair streamed gauge and pump lines of one gauge at most ``within_s`` apart in event time.

    Matches and each side's late rows are written to tables of their own.
    """

    def feed(source: str, table: str, rule, side: int):
        raw = read_table_stream(spark, source, SCHEMAS[table], max_files_per_trigger)
        valid = parse_lines(raw, rule, keep=("line_id", "landed_at")).where("_valid")
        n = F.col("n") if side else F.lit(None).cast("int").alias("n")
        landed = F.unix_micros("landed_at").alias("landed_us")
        return valid.select(F.lit(side).alias("side"), "line_id", "sensor_id", "ts", n, landed)

    both = feed(gauge_source, "gauge_lines", GAUGE_KEY_TIME, 0).unionByName(feed(pump_source, "pump_lines", PUMP_LINE, 1))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        before = previous_values(spark, paths, MAXIMA, batch_id, MAXIMA_SCHEMA)
        landed = batch.agg(*[F.max(F.when(F.col("side") == side, F.col("landed_us"))) for side in (0, 1)]).first()
        after = {"left_landed": highest(before["left_landed"], landed[0]), "right_landed": highest(before["right_landed"], landed[1])}
        rows = batch.unionByName(previous(spark, paths, WAITING, batch_id, ROWS))
        reached = None if None in after.values() else min(after.values())
        # a row of the slower stream may still land at the very time that it has reached
        is_ready = F.lit(False) if reached is None else F.col("landed_us") < F.lit(reached)
        step = _Step(rows.where(is_ready), previous(spark, paths, OPEN, batch_id, ROWS), before, delay_s, within_s)
        try:
            for name, output in zip(OUTPUTS, step.outputs()):
                append_batch(output, batch_id, paths.table(name))
            append_batch(step.still_open(), batch_id, paths.table(OPEN))
        finally:
            step.judged.unpersist()
        append_batch(rows.where(~is_ready), batch_id, paths.table(WAITING))
        keep_values(spark, after | step.maxima, MAXIMA_SCHEMA, batch_id, paths.table(MAXIMA))

    run_batches(both, paths, on_batch)


def late_interval_pairs(
    spark: SparkSession, paths: StreamPaths, ended: bool = False, within_s: int = 2, delay_s: int = 3
) -> DataFrame:
    """Matches and late rows so far, told apart by ``kind``. With ``ended`` both feeds count
    as over, and the rows that waited for the slower one are joined too."""
    written = [read_appended(spark, paths.table(name), PAIRS) for name in OUTPUTS]
    if ended:
        done = batches_done(spark, paths, MAXIMA, MAXIMA_SCHEMA)
        state = [previous(spark, paths, name, done, ROWS) for name in (WAITING, OPEN)]
        before = previous_values(spark, paths, MAXIMA, done, MAXIMA_SCHEMA)
        written += _Step(*state, before, delay_s, within_s).outputs()
    result = written[0]
    for more in written[1:]:
        result = result.unionByName(more)
    return result
