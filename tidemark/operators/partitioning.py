"""Data layout: by key, at random (repeatably), round-robin, or by a custom id.

These change where rows sit, never the rows. Each function returns the laid-out
DataFrame with a ``part`` column holding the partition id, so the placement can
be checked and written out with ``partitionBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.spark_partition_id())


def partition_by_key(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Hash-partition so that equal keys share one partition."""
    return _with_part(df.repartition(n, *keys))


def partition_random(df: DataFrame, n: int, seed: int, by: Sequence[str]) -> DataFrame:
    """Spread rows at random but repeatably: the partition is a seeded hash of
    ``by`` (a unique row id), so retries and reruns place every row the same way,
    independent of the key."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in by], F.lit(seed)), F.lit(n)).cast("int")
    return partition_by_id(df, bucket, n)


def partition_even(df: DataFrame, n: int) -> DataFrame:
    """Round-robin: every partition gets the same number of rows, within one row
    per input split."""
    return _with_part(df.repartition(n))


def partition_by_id(df: DataFrame, part: Column, n: int) -> DataFrame:
    """Send each row to the partition ``part`` evaluates to (``0 <= part < n``)."""
    return _with_part(df.repartitionById(n, part))


def partition_modulo(df: DataFrame, value_col: str, n: int) -> DataFrame:
    """Send each row to ``value mod n`` (non-negative remainder)."""
    return partition_by_id(df, F.pmod(F.col(value_col), F.lit(n)).cast("int"), n)
