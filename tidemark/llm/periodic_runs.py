"""Stretches of words that repeat themselves, such as a line pasted over and over.

A run is a stretch with a period ``q``: words ``q`` apart are equal all along it, and
it holds at least two periods. Squares (a stretch followed by itself) are caught while
words are appended. Each completed block of 2, 4, 8, ... words is a catcher for periods
of two to four times its length: it waits for its own words to come again at that
distance. Every appended word so advances two catchers of each length. Where a block
comes again, the equal stretch around it is measured, which merges neighbouring squares
into one run.

A batch of documents is appended as one sequence, with a mark of its own after each
document. No mark equals another word, so no run goes over the end of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import small_batches
from tidemark.llm.hashing import Words, mix

#: The shortest catcher for periods that are compared by blocks. Shorter periods are compared word by word.
FIRST_BLOCK = 4

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _equal_stretches(words: np.ndarray, period: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the longest stretches with this period."""
    unequal = np.flatnonzero(words[period:] != words[:-period])
    edges = np.concatenate([[-1], unequal, [max(0, len(words) - period)]])
    long = np.flatnonzero(np.diff(edges) > max(shortest - period, period))
    return edges[long] + 1, edges[long + 1] + period


def _caught(hashes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks that come again two to four lengths later: first start, distance, blocks in a row.

    ``hashes[i]`` is the hash of the ``block`` words from ``i``. Blocks next to each
    other that come again at one distance belong to one equal stretch.
    """
    starts, distances = [], []
    at = np.arange(len(hashes))
    for back in (2, 3):
        catcher = (at // block - back) * block
        low = back * block
        hit = np.flatnonzero(hashes[catcher[low:]] == hashes[low:]) + low
        starts.append(catcher[hit])
        distances.append(hit - catcher[hit])
    start, distance = np.concatenate(starts), np.concatenate(distances)
    order = np.lexsort((start, distance))
    start, distance = start[order], distance[order]
    follows = (np.diff(start) == block) & (np.diff(distance) == 0)
    first = np.flatnonzero(np.concatenate([[True], ~follows])) if len(start) else np.empty(0, np.int64)
    return start[first], distance[first], np.diff(np.append(first, len(start)))


def find_runs(words: np.ndarray, longest: int, shortest: int = 12) -> np.ndarray:
    """All runs of at least ``shortest`` words: rows of start, stop and smallest period.

    ``words`` has a number for each word; ``longest`` is the length of the longest
    document in it. ``shortest`` is 12 or more.
    """
    if shortest < 3 * FIRST_BLOCK:
        raise ValueError(f"shortest must be at least {3 * FIRST_BLOCK}")
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(2 * FIRST_BLOCK, len(words))):
        for start, stop in zip(*(edges.tolist() for edges in _equal_stretches(words, period, shortest))):
            # a stretch found before has a smaller period, of which this one is a multiple
            found.setdefault((start, stop), period)
    hashes, width, block = words, 1, FIRST_BLOCK
    while 4 * block <= longest:
        while width < block:
            hashes = mix(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:])
            width *= 2
        starts, distances, blocks = _caught(hashes, block)
        # an equal stretch is less than a block longer than its caught blocks on either side
        open_ = (blocks + 2) * block > distances
        for (low, high), period in found.items():
            if high - low >= 3 * block:
                inside = (starts >= low) & (starts + distances + block <= high)
                open_ &= ~(inside & (distances % period == 0))
        for start, period, n in zip(starts[open_].tolist(), distances[open_].tolist(), blocks[open_].tolist()):
            low = max(0, start - block)
            high = min(len(words) - period, start + (n + 1) * block)
            unequal = np.flatnonzero(words[low:high] != words[low + period : high + period]) + low
            at = int(np.searchsorted(unequal, start))
            first = int(unequal[at - 1]) + 1 if at else low
            stop = int(unequal[at]) if at < len(unequal) else high
            if stop - first >= period:
                found.setdefault((first, stop + period), period)
        block *= 2
    runs = np.array([(start, stop, period) for (start, stop), period in found.items()], np.int64)
    return runs.reshape(-1, 3)


def _collapse(texts: pa.Array, shortest: int) -> Iterator[tuple[list[dict], bytes, int, int]]:
    """For each text its runs, its kept words, and how many words it had and lost."""
    words = Words(texts)
    bounds = words.bounds
    counts = np.diff(bounds)
    # a mark after each document: small numbers, which no word's hash equals
    marked = np.insert(words.hashes, bounds[1:], np.arange(len(counts), dtype=np.uint64))
    runs = find_runs(marked, int(counts.max(initial=0)), shortest)
    first = bounds[:-1] + np.arange(len(counts))
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], np.append(first, len(marked)))
    data = words.data.tobytes()
    for i, n in enumerate(counts.tolist()):
        # split() parts bytes at the same six characters as the words
        kept = data[words.offsets[i] : words.offsets[i + 1]].split()
        own = runs[cuts[i] : cuts[i + 1]] - [first[i], first[i], 0]
        if len(own):
            keep = np.ones(n, bool)
            for start, stop, period in own.tolist():
                keep[start + period : stop] = False
            kept = [kept[k] for k in np.flatnonzero(keep)]
        spans = [{"start": a, "length": b - a, "period": q} for a, b, q in own.tolist()]
        yield spans, b" ".join(kept), n, n - len(kept)


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Find the runs of each text, and drop all of a run but its first period.

    Words are the stretches between spaces, tabs and line ends, compared unchanged. A
    run has at least ``shortest`` words and two periods, and no neighbouring word extends
    it. Its period is the smallest one it has. Runs may overlap.

    Returns one row per input row: ``doc_id``, ``runs`` (each with ``start`` counted in
    words from 0, ``length`` and ``period``, by start, then period), ``n_words``,
    ``n_removed`` and ``text``, the kept words joined by one space.

    A null or blank text has no runs and an empty ``text``. Rows are judged one by one,
    so repeated rows and null ids don't matter. A text of any length is searched whole.
    An empty table gives no rows; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = list(_collapse(batch.column("text"), shortest))
            runs, texts, counts, removed = zip(*rows) if rows else ([], [], [], [])
            span = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(runs, pa.list_(span)),
                    pa.array(counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "runs", "n_words", "n_removed", "text"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id long, runs {RUNS}, n_words long, n_removed long, text string")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """The number of runs of each text, its longest run, and digests of its runs and kept words.

    Of runs of equal length the first is the longest; a text without runs has nulls.
    ``exponent_milli`` is how often the period fits into the run, in thousandths.
    """
    found = collapse_runs(docs)
    # the sort puts the greatest length first, then the smallest start and period
    ranked = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("n")))
    best = F.array_min(ranked)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start"),
        F.col("best.n").alias("length"),
        F.col("best.period"),
        F.floor(F.col("best.n") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
