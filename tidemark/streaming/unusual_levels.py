"""How unusual each streamed level is: its rank in its gauge's history, and single spikes.

Readings with a sensor error (level -1) are skipped as if absent. Both jobs keep their state
per gauge between micro-batches: counts of its levels, and the last few levels.
"""

from __future__ import annotations

from statistics import median

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.timers import KeyedLogic
from tidemark.streaming.jobs import StreamPaths
from tidemark.streaming.per_gauge import run_per_gauge
from tidemark.streaming.timers import timed_output

PERCENTILES = "seq bigint, sensor_id string, vc int, n_before bigint, n_lower bigint, percentile double"
SPIKES = "seq bigint, sensor_id string, ts bigint, vc int, smooth double, spike boolean"

#: A null level meets this condition neither.
MEASURED = "vc <> -1"


#: Levels are 32-bit numbers; this makes them count from 1.
LOWEST, HIGHEST = 1 + (1 << 31), 1 << 32


class LevelRanks:
    """Counts of levels that tell how many are lower than a given one, in logarithmic time.

    Entry ``i`` of the tree holds the counts of the levels from ``i - (i & -i)`` up to ``i``.
    Only entries with a count are there, so the tree grows with the levels that occur.
    """

    def __init__(self, tree: dict[int, int]):
        self.tree = tree

    def add(self, level: int) -> None:
        i = level + LOWEST
        while i <= HIGHEST:
            self.tree[i] = self.tree.get(i, 0) + 1
            i += i & -i

    def lower(self, level: int) -> int:
        i, total = level + LOWEST - 1, 0
        while i:
            total += self.tree.get(i, 0)
            i -= i & -i
        return total


class LevelPercentiles(KeyedLogic):
    """Ranks each level among all that its gauge has reported before."""

    def row(self, key, row, clock, state, timers):
        ranks, before = LevelRanks(state.setdefault("ranks", {})), state.get("n", 0)
        lower = ranks.lower(row.vc)
        yield (row.seq, *key, row.vc, before, lower, 100 * lower / before if before else None)
        ranks.add(row.vc)
        state["n"] = before + 1


class LevelSpikes(KeyedLogic):
    """Smooths levels by the median of the last ``size``, and flags those more than ``limit`` off."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit

    def row(self, key, row, clock, state, timers):
        recent = state["recent"] = [*state.get("recent", ()), row.vc][-self.size :]
        smooth = float(median(recent))
        yield (row.seq, *key, row.ts, row.vc, smooth, abs(row.vc - smooth) > self.limit)


def level_percentiles_stream(
    spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> None:
    """Write each reading with its level's percentile in the gauge's earlier readings."""
    run_per_gauge(spark, source, paths, LevelPercentiles(), PERCENTILES, max_files_per_trigger, MEASURED)


def level_percentiles(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return timed_output(spark, paths, PERCENTILES)


def level_spikes_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    size: int = 5,
    limit: int = 10,
    max_files_per_trigger: int | None = None,
) -> None:
    """Write each reading with its smoothed level and whether it is a spike."""
    run_per_gauge(spark, source, paths, LevelSpikes(size, limit), SPIKES, max_files_per_trigger, MEASURED)


def level_spikes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return timed_output(spark, paths, SPIKES)
