"""Remove passages of words that an earlier document already has.

Each document is factored against the reference index of all documents with a
smaller id. The index is dealt to buckets by hash, and every bucket answers for its
part. A factor is a stretch of words that the index holds; one of at least
``window`` words is a duplicate span. A passage may go on where one source ends and
another begins, so the windows across factor boundaries are looked up one by one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import pack
from tidemark.llm.hashing import Words
from tidemark.llm.repeats import Sequences, mark_repeats

SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
#: Words in an anchor. Fewer make fewer anchors; more make chance repeats rarer.
ANCHOR_WORDS = 4


class _WordSequences(Sequences):
    def __init__(self, table: pa.Table):
        self.words = Words(table.column("text"))
        ids = table.column("doc_id").combine_chunks().fill_null(np.iinfo(np.int64).max)
        super().__init__(self.words.hashes, self.words.bounds, ids.to_numpy())


def remove_repeated_passages(docs: DataFrame, window: int = 13, keep_text: bool = True) -> DataFrame:
    """Drop each word in a ``window``-word run that also starts in a smaller ``doc_id``.

    Words are the stretches between spaces, tabs and line ends, compared unchanged.
    Runs never cross documents, and are judged on the input, not on what is left.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_text`` (the kept words joined by one space; null without ``keep_text``)
    and ``kept_sha256`` of that text.

    A null text has no words. A null ``doc_id`` counts as larger than any other.
    Rows with the same ``doc_id`` don't remove each other's words. An empty table
    gives no rows; other columns are ignored.
    """

    def finish(table: pa.Table, seq: _WordSequences, covered: np.ndarray) -> pa.RecordBatch:
        words = seq.words
        data = words.data.tobytes()
        before = np.concatenate([[0], np.cumsum(covered)])
        removed = before[words.bounds[1:]] - before[words.bounds[:-1]]
        texts = []
        # each stretch of kept words is cut out whole; split() parts at the same six characters
        for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            edges = np.flatnonzero(np.diff(covered[low:high], prepend=True, append=True)) + low
            first, last = words.starts[edges[::2]].tolist(), words.stops[edges[1::2] - 1].tolist()
            texts.append(b" ".join([w for i, j in zip(first, last) for w in data[i:j].split()]))
        return pa.RecordBatch.from_arrays(
            [
                table.column("doc_id").combine_chunks(),
                pa.array(np.diff(words.bounds), pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(texts if keep_text else [None] * len(texts), pa.binary()).cast(pa.string()),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    k = min(ANCHOR_WORDS, window)
    return mark_repeats(pack(rows), _WordSequences, window, k, np.minimum, finish, SCHEMA)


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """Each document's words without the passages that earlier documents have."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs, keep_text=False).drop("kept_text")
