"""Restart-safe sinks for ``foreachBatch``.

Structured Streaming replays a micro-batch after a failure with the same input
(its offsets are in the checkpoint). Each sink below writes a batch to a folder
named by the batch id and overwrites it, so a replay rewrites the same files and
nothing is lost or duplicated.

* :func:`append_batch`: one folder per batch; readers see the union.
* :func:`upsert_batch`: a table with one row per key, updated in place, and
  :func:`merge_batch`: a table whose stored and new rows are merged by a rule. Rows lie in
  buckets by key. A batch rewrites the buckets it touches under its own id and then
  writes a list of which version of each bucket is current. Readers follow the newest
  list, so they see a batch wholly or not at all.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch_id"
BUCKET = "bucket"
NEW = "_new"


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH}={batch_id}"))


def read_appended(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches written by :func:`append_batch` (without the batch column)."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} bigint")
    return reader.parquet(path).drop(BATCH)


def upsert_batch(
    batch: DataFrame, batch_id: int, path: str, keys: list[str], newest: Column | None = None, buckets: int = 64
) -> None:
    """Put the rows of ``batch`` into the table at ``path``, one row per key.

    Of a key's rows the one with the largest ``newest`` stays; without it, the batch's
    row replaces the stored one, and a batch has one row per key.
    """
    order = newest if newest is not None else F.col(NEW)
    values = F.struct(*[F.col(c) for c in batch.columns if c not in keys])

    def newest_rows(rows: DataFrame) -> DataFrame:
        best = rows.groupBy(BUCKET, *keys).agg(F.max_by(values, order).alias("_row"))
        return best.select(BUCKET, *keys, "_row.*")

    merge_batch(batch, batch_id, path, keys, newest_rows, buckets)


def merge_batch(
    batch: DataFrame,
    batch_id: int,
    path: str,
    keys: list[str],
    merge: Callable[[DataFrame], DataFrame],
    buckets: int = 64,
) -> None:
    """Replace the rows that share a bucket with rows of ``batch`` by what ``merge`` makes of both.

    Rows with equal ``keys`` share a bucket. ``merge`` gets the stored and the new rows with two
    more columns, ``bucket`` and ``_new`` (1 for rows of the batch), and keeps ``bucket``. A batch
    is run again under the same id after a failure, and then starts from the same older versions.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    batch = batch.withColumn(BUCKET, bucket).persist()
    try:
        _merge(batch, batch_id, path, merge)
    finally:
        batch.unpersist()


def _merge(batch: DataFrame, batch_id: int, path: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    spark = batch.sparkSession
    touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]  # one row for each bucket
    current = _current(spark, path, batch_id)
    rows = batch.withColumn(NEW, F.lit(1))
    if current:
        stored = _read_buckets(spark, path, {b: v for b, v in current.items() if b in touched}, batch.schema)
        rows = rows.unionByName(stored.withColumn(NEW, F.lit(0)))
    merged = merge(rows).select(batch.columns)
    merged.write.mode("overwrite").partitionBy(BUCKET).parquet(os.path.join(path, "rows", f"{BATCH}={batch_id}"))
    versions = current | dict.fromkeys(touched, batch_id)
    listed = spark.createDataFrame(list(versions.items()), "bucket int, version bigint")
    append_batch(listed.coalesce(1), batch_id, os.path.join(path, "current"))


def read_upserted(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table kept by :func:`upsert_batch`, with the columns of ``schema``."""
    whole = spark.createDataFrame([], f"{schema}, {BUCKET} int").schema
    return _read_buckets(spark, path, _current(spark, path), whole).drop(BUCKET)


def _current(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """The current version of each bucket, by the newest list or the newest before a batch."""
    if before == 0:
        return {}
    lists = spark.read.schema(f"bucket int, version bigint, {BATCH} bigint").parquet(os.path.join(path, "current"))
    if before is not None:
        lists = lists.where(F.col(BATCH) < before)
    last = lists.agg(F.max(BATCH)).first()[0]
    return {r["bucket"]: r["version"] for r in lists.where(F.col(BATCH) == last).collect()} if last is not None else {}


def _read_buckets(spark: SparkSession, path: str, versions: dict[int, int], schema: StructType) -> DataFrame:
    folders = [os.path.join(path, "rows", f"{BATCH}={v}", f"{BUCKET}={b}") for b, v in versions.items()]
    if not folders:
        return spark.createDataFrame([], schema)
    base = os.path.join(path, "rows")
    return spark.read.schema(schema).option("basePath", base).parquet(*folders).select(schema.names)
