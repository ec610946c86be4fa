"""Remove byte strings that stand in more than one place of the corpus.

Positions that begin with the same bytes form an interval of the corpus's sorted
suffixes. Blocks of documents are merged by refining these intervals: first by the
bytes of an anchor, then by its surroundings, at last by all ``length`` bytes. An
interval with one position left drops out of the later rounds, so only repeated
text is looked at closely. Which interval sorts first never matters, so they are
named by hashes and no suffix is sorted.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import pack
from tidemark.llm.hashing import BYTE_CODES, text_bytes
from tidemark.llm.repeats import Sequences, mark_repeats

SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text string, kept_sha256 string"
)
#: Bytes in an anchor.
ANCHOR_BYTES = 24

#: Strings in a part of an interval, about the root of those that share an anchor.
PART = 12


class _ByteSequences(Sequences):
    def __init__(self, table: pa.Table):
        self.data, offsets = text_bytes(table.column("text"))
        ids = table.column("doc_id").combine_chunks().fill_null(np.iinfo(np.int64).max)
        super().__init__(self.data, offsets, ids.to_numpy())

    def codes(self, low: int, high: int) -> np.ndarray:
        return BYTE_CODES[self.data[low:high]]


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 200,
    keep_text: bool = True,
    carry: str | None = None,
    keep_first: bool = False,
) -> DataFrame:
    """Drop each byte inside a ``length``-byte string that also starts anywhere else.

    Texts are compared as UTF-8 bytes. Strings never cross documents, may overlap
    themselves, and are judged on the input, not on what is left. All places of a
    repeated string lose it. With ``keep_first``, the document with the smallest ``doc_id``
    keeps it, as often as it has it there; a null ``doc_id`` then counts as the largest,
    and documents with the same one don't remove each other's text.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed stretches), ``kept_text`` (without characters that a cut
    split; null without ``keep_text``) and ``kept_sha256`` of the remaining bytes. The
    column ``carry``, if given, comes along unchanged.

    A null text counts as empty; repeated rows remove each other's text; an empty
    table gives no rows; other columns are ignored.
    """

    def finish(table: pa.Table, seq: _ByteSequences, covered: np.ndarray) -> pa.RecordBatch:
        removed, spans, kept = [], [], []
        for low, high in zip(seq.bounds[:-1].tolist(), seq.bounds[1:].tolist()):
            gone = covered[low:high]
            removed.append(np.count_nonzero(gone))
            spans.append(np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum()))
            kept.append(seq.data[low:high][~gone].tobytes())
        texts = [t.decode("utf-8", "ignore") if keep_text else None for t in kept]
        batch = pa.RecordBatch.from_arrays(
            [
                table.column("doc_id").combine_chunks(),
                pa.array(np.diff(seq.bounds), pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()),
                pa.array(texts, pa.string()),
                pa.array([hashlib.sha256(t).hexdigest() for t in kept], pa.string()),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text", "kept_sha256"],
        )
        return batch.append_column(carry, table.column(carry).combine_chunks()) if carry else batch

    others = [carry] if carry else []
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *others)
    schema = SCHEMA + "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    k = min(ANCHOR_BYTES, length)
    how = np.minimum if keep_first else np.add
    return mark_repeats(pack(rows), _ByteSequences, length, k, how, finish, schema, steps=(PART,))


def repeated_strings(spark, data_dir: str) -> DataFrame:
    """Each document's bytes without the long strings that stand anywhere else."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_strings(docs, keep_text=False).drop("kept_text")
