"""Find every window of W consecutive items that stands in more than one place.

The items are words or bytes, as 64-bit codes. Shuffling every window would cost
many times the text, so the search narrows down in exact rounds.

1. Each window points at its anchor: the k items inside it with the smallest hash
   (the rightmost, if equal). Equal windows point at equal anchors. The consecutive
   windows with one anchor form a run, and blocks exchange one entry for each run:
   the anchor's hash and the run's own hash. An anchor that stands once has no
   repeated window. An anchor whose runs are all alike settles them all at once.
2. Where one anchor has unlike runs, as at the ends of a repeated passage, one of each
   kind stays open; its equals are settled. Long runs are parted by each window's
   distance to the anchor, and the parts are settled in the same way. The windows
   still open are exchanged one by one.

Values travel with the keys: the smallest document id, or the number of places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import blocks as B
from tidemark.llm.hashing import RollingHash, mix
from tidemark.operators.scan import cut_lineage

#: Items hashed at a time, which bounds a task's memory for texts of any length.
SLICE = 1 << 17

#: Answers for runs that stay open, and for those that also stand elsewhere unchanged.
OPEN = np.int64(-(1 << 63))
OPEN_TWIN = OPEN + 1


class Runs:
    """The runs of one slice of items.

    ``starts`` and ``stops`` bound the window starts of each run, counted from the
    slice's first item. ``places`` is 2 where a run is known to stand elsewhere, else 1.
    """

    def __init__(self, starts, stops, anchors, where, places, rolling: RollingHash | None, window: int):
        self.starts, self.stops, self.anchors = starts, stops, anchors
        self.where, self.places = where, places
        if not len(starts):
            self.keys = np.empty(0, np.uint64)
            return
        whole = rolling.runs(starts, stops + (window - 1))
        shape = (where - starts) * (1 << 20) + (stops - starts)
        self.keys = mix(whole ^ mix(shape.astype(np.uint64)))

    @classmethod
    def of(cls, codes: np.ndarray, room: np.ndarray, window: int, k: int) -> Runs:
        """``room``: for each item, the items from it to the end of its document."""
        n = len(codes) - window + 1
        none = np.empty(0, np.int64)
        if n <= 0:
            return cls(none, none, none.view(np.uint64), none, none, None, window)
        rolling = RollingHash(codes)
        grams = rolling.every(k)
        low = np.uint64((1 << 22) - 1)
        best = (grams & ~low) | (low - np.arange(len(grams), dtype=np.uint64))
        width, reach = window - k + 1, 1
        while reach * 2 <= width:
            best = np.minimum(best[:-reach], best[reach:])
            reach *= 2
        if width > reach:
            best = np.minimum(best[: reach - width], best[width - reach :])
        best[room[:n] < window] = 0
        edge = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1], [True]]))
        starts, stops = edge[:-1], edge[1:]
        real = best[starts] > 0
        starts, stops = starts[real], stops[real]
        where = (low - (best[starts] & low)).astype(np.int64)
        places = np.ones(len(starts), np.int64)
        return cls(starts, stops, mix(grams[where] + np.uint64(1)), where, places, rolling, window)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The run and the start of each window in the chosen runs."""
        runs = np.flatnonzero(chosen)
        sizes = (self.stops - self.starts)[runs]
        first = np.repeat(self.starts[runs] - (np.cumsum(sizes) - sizes), sizes)
        return np.repeat(runs, sizes), first + np.arange(len(first))

    def parted(self, chosen: np.ndarray, step: int, codes: np.ndarray, window: int) -> Runs:
        """The chosen runs, cut where the distance to the anchor passes a multiple of ``step``."""
        run, start = self.windows(chosen)
        part = (self.where[run] - start) // step
        new = (run[1:] != run[:-1]) | (part[1:] != part[:-1])
        edge = np.flatnonzero(np.concatenate([[True], new]))
        run, starts = run[edge], start[edge]
        stops = np.append(start[edge[1:] - 1], start[-1]) + 1
        anchors = mix(self.anchors[run] ^ mix((part[edge] + step).astype(np.uint64)))
        return Runs(starts, stops, anchors, self.where[run], self.places[run], RollingHash(codes), window)


class Sequences:
    """The items of a block's documents, cut into slices that overlap by a window."""

    def __init__(self, items: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray):
        self.items, self.bounds, self.doc_ids = items, bounds, doc_ids

    def codes(self, low: int, high: int) -> np.ndarray:
        """A 64-bit code for each item."""
        return self.items[low:high]

    def slices(self, window: int, k: int, size: int) -> list[tuple[int, Runs]]:
        """The runs of each slice, with the slice's first item."""
        n = len(self.items)
        found = []
        for low in range(0, n, size):
            high = min(n, low + size + window - 1)
            at = np.arange(low, high)
            inside = slice(*np.searchsorted(self.bounds, [low, high], "right"))
            ends = np.append(self.bounds[inside], n)
            room = np.repeat(ends, np.diff(np.concatenate([[low], np.minimum(ends, high)]))) - at
            found.append((low, Runs.of(self.codes(low, high), room, window, k)))
        return found

    def owner(self, at: np.ndarray) -> np.ndarray:
        """The id of the document that holds each position."""
        return self.doc_ids[np.searchsorted(self.bounds, at, "right") - 1]


def _firsts(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each group of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))


def _per_run(pairs: np.ndarray, vals: np.ndarray, how: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (anchor, run) pairs in order, with combined values."""
    if not len(pairs):
        return pairs, vals
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs, vals = pairs[order], vals[order]
    new = (pairs[1:] != pairs[:-1]).any(axis=1)
    first = np.flatnonzero(np.concatenate([[True], new]))
    return pairs[first], how.reduceat(vals, first)


def _override(keys, vals, known, totals) -> np.ndarray:
    """``vals``, replaced where the answers know the key."""
    if not len(known) or not len(keys):
        return vals
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, totals[at], vals)


class _Search:
    """What each task does; ``how`` is ``np.minimum`` of document ids or ``np.add`` of places."""

    def __init__(self, sequences_of, window: int, k: int, how: np.ufunc, steps: tuple[int, ...]):
        self.sequences_of, self.window, self.how, self.steps = sequences_of, window, how, steps
        self.cut = (window, k, SLICE)

    def values(self, seq: Sequences, at: np.ndarray, places: np.ndarray) -> np.ndarray:
        return seq.owner(at) if self.how is np.minimum else places

    def repeated(self, total: np.ndarray, own: np.ndarray) -> np.ndarray:
        return total < own if self.how is np.minimum else total > 1

    def pairs(self, seq: Sequences, slices: list) -> tuple[np.ndarray, np.ndarray]:
        pairs, vals = [np.empty((0, 2), np.uint64)], [np.empty(0, np.int64)]
        for low, r in slices:
            p, v = _per_run(
                np.column_stack([r.anchors, r.keys]), self.values(seq, low + r.starts, r.places), self.how
            )
            pairs.append(p)
            vals.append(v)
        return _per_run(np.concatenate(pairs), np.concatenate(vals), self.how)

    def settle_runs(self, pairs, vals, owner):
        """Answer all runs of anchors that more than one block, or more than one run, has."""
        order = np.lexsort((vals, pairs[:, 1], pairs[:, 0]))
        pairs, vals, owner = pairs[order], vals[order], owner[order]
        anchors, runs = _firsts(pairs[:, 0]), np.flatnonzero(
            np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(axis=1)])
        )
        size = np.diff(np.append(anchors, len(pairs)))
        kinds = np.diff(np.append(np.searchsorted(runs, anchors), len(runs)))
        total = np.repeat(self.how.reduceat(vals, runs), np.diff(np.append(runs, len(pairs))))
        leads = np.zeros(len(pairs), bool)
        leads[runs] = True
        if self.how is np.minimum:
            leads = total == vals
            still_open = np.full(len(pairs), OPEN)
        else:
            still_open = np.where(total > 1, OPEN_TWIN, OPEN)
        result = np.where(leads & np.repeat(kinds > 1, size), still_open, total)
        send = np.repeat(size > 1, size)
        return pairs[send, 1], result[send], owner[send]

    def settle_windows(self, keys, vals, owner):
        """Answer the windows whose value changes by what other blocks have."""
        order = np.argsort(keys)
        keys, vals, owner = keys[order], vals[order], owner[order]
        first = _firsts(keys)
        total = np.repeat(self.how.reduceat(vals, first), np.diff(np.append(first, len(keys))))
        send = total != vals
        return keys[send], total[send], owner[send]

    def settled(self, seq: Sequences, slices: list, known, totals) -> list[np.ndarray]:
        """For each slice, its runs' values over the corpus, or that they are open."""
        pairs, vals = self.pairs(seq, slices)
        order = np.argsort(pairs[:, 1])
        keys = pairs[order, 1]
        vals = _override(keys, vals[order], known, totals)
        found = []
        for _, r in slices:
            total = vals[np.searchsorted(keys, r.keys)] if len(r.keys) else np.empty(0, np.int64)
            r.places = np.where(total == OPEN_TWIN, 2, r.places)
            found.append(total)
        return found

    def parted(self, seq: Sequences, slices: list, totals: list[np.ndarray], step: int) -> list:
        """The open runs of each slice, in parts."""
        found = []
        for (low, r), total in zip(slices, totals):
            is_open = total <= OPEN_TWIN
            if is_open.any():
                codes = seq.codes(low, low + int(r.stops[is_open].max()) + self.window - 1)
                found.append((low, r.parted(is_open, step, codes, self.window)))
        return found

    def windows(self, seq: Sequences, slices: list, totals: list[np.ndarray]):
        """The start, hash and own value of each window that is still open, slice by slice."""
        for (low, r), total in zip(slices, totals):
            is_open = total <= OPEN_TWIN
            if is_open.any():
                run, start = r.windows(is_open)
                rolling = RollingHash(seq.codes(low, low + int(start[-1]) + self.window))
                keys = rolling.runs(start, start + self.window)
                yield low + start, keys, self.values(seq, low + start, r.places[run])

    def ask_runs(self, row: dict):
        """The runs of a block, or after earlier answers the parts of those still open."""
        seq = self.sequences_of(B.unpack(row["docs"]))
        slices = seq.slices(*self.cut)
        for step in self.steps[: row["round"]]:
            totals = self.settled(seq, slices, *B.read_answers(row["answers"]))
            slices = self.parted(seq, slices, totals, step)
        return self.pairs(seq, slices)

    def ask_windows(self, row: dict):
        seq = self.sequences_of(B.unpack(row["docs"]))
        answers = B.read_answers(row["answers"])
        slices = seq.slices(*self.cut)
        totals = self.settled(seq, slices, *answers)
        for step in self.steps:
            slices = self.parted(seq, slices, totals, step)
            totals = self.settled(seq, slices, *answers)
        keys, vals = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for _, found, own in self.windows(seq, slices, totals):
            own, val = B.combine(found, own, self.how)
            keys.append(own)
            vals.append(val)
        return B.combine(np.concatenate(keys), np.concatenate(vals), self.how)

    def covered(self, seq: Sequences, answers) -> np.ndarray:
        """A mark for each item that a repeated window covers."""
        known = B.read_answers(answers)
        n = len(seq.items)
        begins = np.zeros(n, bool)
        slices = seq.slices(*self.cut)
        for step in (*self.steps, None):
            totals = self.settled(seq, slices, *known)
            for (low, r), total in zip(slices, totals):
                own = self.values(seq, low + r.starts, r.places)
                hit = (total == OPEN_TWIN) | (total > OPEN_TWIN) & self.repeated(total, own)
                for i, j in zip((low + r.starts[hit]).tolist(), (low + r.stops[hit]).tolist()):
                    begins[i:j] = True
            if step:
                slices = self.parted(seq, slices, totals, step)
        found = list(self.windows(seq, slices, totals))
        if found:
            start, key, own = (np.concatenate(x) for x in zip(*found))
            home, vals = B.combine(key, own, self.how)
            vals = _override(home, vals, *known)
            begins[start[self.repeated(vals[np.searchsorted(home, key)], own)]] = True
        # an item is covered if a repeated window began less than a window before it
        covered = np.empty(n, bool)
        last = -self.window
        for low in range(0, n, SLICE):
            at = np.arange(low, min(n, low + SLICE))
            begun = np.maximum.accumulate(np.where(begins[low : low + SLICE], at, last))
            covered[low : low + SLICE] = at - begun < self.window
            last = int(begun[-1])
        return covered


def mark_repeats(
    packed: B.Blocks,
    sequences_of: Callable[[pa.Table], Sequences],
    window: int,
    k: int,
    how: np.ufunc,
    finish: Callable[[pa.Table, Sequences, np.ndarray], pa.RecordBatch],
    schema: str,
    steps: tuple[int, ...] = (),
) -> DataFrame:
    """Mark the items covered by repeated windows, and return ``finish``'s rows.

    With ``how=np.minimum`` a window counts as repeated where it also starts in a
    document with a smaller id; with ``np.add``, where it starts anywhere else.
    ``finish`` gets a block's documents, their items, and a mark for each item.
    ``steps``: the sizes of the parts that open runs are cut into, round by round.
    """
    search = _Search(sequences_of, window, k, how, steps)
    rows = packed.rows.withColumn("answers", F.lit(None))
    answers = None
    for done in range(len(steps) + 1):
        asked = B.ask(rows.withColumn("round", F.lit(done)), packed.buckets, search.ask_runs)
        settled = cut_lineage(B.answer(asked, search.settle_runs, width=2), "runs")
        answers = answers.unionByName(settled) if answers else settled
        rows = B.with_answers(packed.rows, answers)
    asked = B.ask(rows, packed.buckets, search.ask_windows)
    answers = answers.unionByName(B.answer(asked, search.settle_windows))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in B.block_rows(batches):
            table = B.unpack(row["docs"])
            seq = sequences_of(table)
            yield finish(table, seq, search.covered(seq, row["answers"]))

    return B.with_answers(packed.rows, answers).mapInArrow(mark, schema)
