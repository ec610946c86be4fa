"""Numbering the rows of a group without bringing the group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group numbered in one task, about.
ROWS_PER_CHUNK = 10_000


def with_rank(df: DataFrame, keys: list[str], rows: int, name: str = "rank") -> DataFrame:
    """Add a gapless number from 0 within each group of ``keys``, which have no nulls.

    ``rows`` is the number of rows. They are dealt to chunks by hash; each chunk is
    numbered alone, behind the rows that earlier chunks have of the same group.
    """
    chunks = max(1, rows // ROWS_PER_CHUNK)
    cut = df.withColumn("_hash", F.xxhash64(*df.columns))
    cut = cut.withColumn("_chunk", F.pmod("_hash", F.lit(chunks)))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    inside = Window.partitionBy(*keys, "_chunk").orderBy("_hash")
    ranked = cut.withColumn("_inside", F.row_number().over(inside) - 1)
    ranked = ranked.join(sizes.select(*keys, "_chunk", before), [*keys, "_chunk"])
    return ranked.select(*df.columns, (F.col("_before") + F.col("_inside")).alias(name))
