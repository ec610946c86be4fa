"""Exact duplicates: documents whose normalised texts are the same bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import text_bytes

SIGNED = "doc_id long, digest binary, text_sha256 string, text binary"

#: A-Z to a-z; every other byte stays, so other letters keep their case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def md5(data: bytes) -> bytes:
    return hashlib.md5(data, usedforsecurity=False).digest()


def squeezed(data: bytes) -> bytes:
    """Compressed bytes: equal for equal texts only, and a third of the size to compare."""
    return pa.compress(data, "zstd", asbytes=True)


def _sign(docs: DataFrame, digest: Callable[[bytes], bytes], with_text: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            whole = LOWER[data].tobytes()
            texts = [whole[i:j] for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([digest(t) for t in texts], pa.binary()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                    pa.array([squeezed(t) if with_text else None for t in texts], pa.binary()),
                ],
                ["doc_id", "digest", "text_sha256", "text"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, SIGNED)


def exact_duplicates(
    docs: DataFrame, keep: str = "smallest", digest: Callable[[bytes], bytes] = md5
) -> DataFrame:
    """For each document, the row that stays for its text.

    Texts are equal when they are the same bytes after lower-casing A-Z only. They
    are grouped by a 128-bit ``digest``, and inside a group by the bytes themselves,
    so two texts with one digest are never taken for copies. Copies are counted
    before the shuffle: a text that a third of all rows share costs one row a task.

    Returns ``doc_id``, ``keep_id`` (the ``smallest`` or ``largest`` id of the
    group), ``group_size``, ``kept`` and ``text_sha256``, one row per input row.

    A null text counts as empty. A null ``doc_id`` stays only where its group has no
    other. Rows that repeat both the kept id and its text are all marked as kept. An
    empty table gives no rows; other columns are ignored.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    groups = (
        _sign(docs, digest, with_text=True)
        .groupBy("digest", "text_sha256", "text")
        .agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .drop("text")
    )
    return (
        _sign(docs, digest, with_text=False)
        .drop("text")
        .join(groups, ["digest", "text_sha256"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def latest_of_copies(spark, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest id."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), keep="largest")


#: The same result, in DuckDB's dialect.
LATEST_OF_COPIES_SQL = """
WITH lowered AS (
  SELECT doc_id, translate(coalesce(text, ''),
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM lowered WINDOW same AS (PARTITION BY body)
"""
