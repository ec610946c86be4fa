"""Blocks of documents that exchange hashed keys with the whole corpus.

Several text operators need, for each document, facts about the whole corpus: how
often a word occurs, or whether a passage stands anywhere else. Sending every
occurrence through a shuffle and back costs many times the text. Here documents
are packed into blocks of a few megabytes. A block asks about each *distinct* key
once, so a key that stands in a third of all documents costs one entry per block
and never gathers in one task.

``pack`` writes the blocks; ``ask`` runs a function over each block and deals its
keys to buckets; ``answer`` combines each key's values over all blocks and sends
the results back; ``with_answers`` puts them beside the block again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import cut_lineage

#: Bytes of text in one block. A longer document is a block of its own.
BLOCK_BYTES = 4 << 20
#: How hard blocks are compressed: they are written once and shuffled up to twice.
LEVEL = 5
#: Blocks whose keys one bucket takes; a bucket is combined in one task's memory.
BLOCKS_PER_BUCKET = 4

ASKED = "bucket long, block long, keys binary, vals binary"
ANSWERED = "block long, keys binary, vals binary"


@dataclass(frozen=True)
class Blocks:
    """Packed documents: ``rows`` has ``block long, docs binary``."""

    rows: DataFrame
    buckets: int


def _to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=LEVEL))
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(docs: bytes) -> pa.Table:
    """The documents of a block, with the columns they were packed with."""
    return pa.ipc.open_stream(docs).read_all()


def pack(docs: DataFrame, text: str = "text", block_bytes: int | None = None) -> Blocks:
    """Pack all rows of ``docs`` into blocks and write them to the shared folder.

    Every row is kept, with its nulls and repeats. The written table fixes which
    document is in which block, so later steps agree even if a task runs again.
    """
    limit = block_bytes or BLOCK_BYTES

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []
        size = made = 0

        def block() -> pa.RecordBatch:
            blob = _to_bytes(pa.Table.from_batches(held))
            return pa.RecordBatch.from_arrays(
                [pa.array([part + made], pa.int64()), pa.array([blob], pa.binary())],
                ["block", "docs"],
            )

        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
            ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
            start, before = 0, 0
            while start < batch.num_rows:
                stop = int(np.searchsorted(ends, before + limit - size)) + 1
                stop = min(stop, batch.num_rows)
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1]) - before
                start, before = stop, int(ends[stop - 1])
                if size >= limit:
                    yield block()
                    held, size, made = [], 0, made + 1
        if held:
            yield block()

    rows = cut_lineage(docs.mapInArrow(pack_partition, "block long, docs binary"), "blocks")
    return Blocks(rows, max(1, -(-rows.count() // BLOCKS_PER_BUCKET)))


def combine(
    keys: np.ndarray, vals: np.ndarray, how: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their values combined by ``np.add`` or ``np.minimum``."""
    if not len(keys):
        return keys, vals
    order = np.argsort(keys)
    keys, vals = keys[order], vals[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], how.reduceat(vals, first)


def deal(
    block: int, keys: np.ndarray, vals: np.ndarray, buckets: int
) -> Iterator[tuple[int, int, bytes, bytes]]:
    """One row for each bucket that gets keys of this block; ``keys`` are well mixed."""
    bucket = ((keys[:, 0] if keys.ndim > 1 else keys) >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for b in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[b] : cuts[b + 1]]
        yield int(b), block, keys[own].tobytes(), vals[own].tobytes()


def record_batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    arrays = [pa.array(list(c), t) for c, t in zip(columns, types)]
    return pa.RecordBatch.from_arrays(arrays, names)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """The same rows, a few hundred at a time, so that what is made of them stays small."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of a blocks table one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def ask(
    blocks: DataFrame,
    buckets: int,
    keys_of: Callable[[dict], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Rows ``ASKED``: the keys and values that ``keys_of`` finds in each block row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in block_rows(batches):
            keys, vals = keys_of(row)
            yield record_batch(
                list(deal(row["block"], keys, vals, buckets)),
                [pa.int64(), pa.int64(), pa.binary(), pa.binary()],
                ["bucket", "block", "keys", "vals"],
            )

    return blocks.mapInArrow(run, ASKED)


def answer(
    asked: DataFrame,
    resolve: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    width: int = 1,
) -> DataFrame:
    """Rows ``ANSWERED`` for each block, from all keys of a bucket at once.

    ``resolve(keys, vals, owner)`` gets the keys of all blocks with the index of the
    block each came from, and returns keys, values and owners to send back. What it
    sends to owner -1 gets the block number -1, for sums over the whole corpus.
    ``width`` is the number of unsigned 64-bit words in a key.
    """

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("block").to_numpy()
        keys = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
        vals = [np.frombuffer(v.as_py(), np.int64) for v in table.column("vals")]
        owner = np.repeat(np.arange(len(ids)), [len(v) for v in vals])
        flat = np.concatenate(keys)
        keys, vals, owner = resolve(
            flat.reshape(-1, width) if width > 1 else flat, np.concatenate(vals), owner
        )
        order = np.argsort(owner, kind="stable")
        to, cuts = np.unique(owner[order], return_index=True)
        rows = []
        for b, own in zip(to.tolist(), np.split(order, cuts[1:])):
            rows.append((int(ids[b]) if b >= 0 else -1, keys[own].tobytes(), vals[own].tobytes()))
        batch = record_batch(rows, [pa.int64(), pa.binary(), pa.binary()], ["block", "keys", "vals"])
        return pa.Table.from_batches([batch])

    return asked.groupBy("bucket").applyInArrow(run, ANSWERED)


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block with ``answers``, the list of (keys, vals) sent back to it, or null."""
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("keys", "vals")).alias("answers"))
    return blocks.join(gathered, "block", "left")


def read_answers(answers: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """The keys and values of an ``answers`` list, sorted by key."""
    if not answers:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys = np.concatenate([np.frombuffer(a["keys"], np.uint64) for a in answers])
    vals = np.concatenate([np.frombuffer(a["vals"], np.int64) for a in answers])
    order = np.argsort(keys)
    return keys[order], vals[order]
