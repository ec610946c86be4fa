"""Stateless row operators: projection, filtering, expansion, routing, unions.

They are single projections or filters, so Catalyst pushes them into the scan and
keeps them inside whole-stage code generation, and they run unchanged on batch and
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import tokens


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Map every row to the given columns; duplicates stay."""
    return df.select(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose ``col`` equals ``value`` exactly (case and spaces count)."""
    return df.where(F.col(col) == F.lit(value))


def conditional_expand(
    df: DataFrame,
    key: str,
    cases: dict[str, Sequence[str]],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Expand each row into zero or more text values depending on its key.

    ``cases`` maps a key value to the columns to emit, in order; rows with any
    other key give nothing. Values become decimal text; a null field stays a row
    with a null value. Output: ``carry`` columns, ``pos``, ``value``.
    """
    arr = None
    for k, cols in cases.items():
        values = F.array(*[F.col(c).cast("string") for c in cols])
        arr = F.when(F.col(key) == F.lit(k), values) if arr is None else arr.when(
            F.col(key) == F.lit(k), values
        )
    expanded = df.where(F.col(key).isin(list(cases))).select(
        *carry, F.posexplode(arr).alias("pos", "value")
    )
    return expanded.withColumn("pos", F.col("pos").cast("int"))


def route_column(key: str, routes: dict[str, str], default: str = "main") -> Column:
    """Exclusive routing, first match wins: ``routes`` maps key value to route."""
    expr = None
    for value, name in routes.items():
        cond = F.col(key) == F.lit(value)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def route_split(
    df: DataFrame, key: str, routes: dict[str, str], default: str = "main"
) -> DataFrame:
    """Tag every row with exactly one route."""
    return df.withColumn("route", route_column(key, routes, default))


def main_and_warnings(df: DataFrame, value_col: str, limit: int) -> DataFrame:
    """Every row with ``output`` ``main``, and those whose ``value_col`` is strictly
    above ``limit`` (null never is) once more with ``warning``."""
    outputs = F.when(F.col(value_col) > F.lit(limit), F.array(F.lit("main"), F.lit("warning")))
    return df.withColumn("output", F.explode(F.coalesce(outputs, F.array(F.lit("main")))))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """N-way union by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def co_map(
    left: DataFrame,
    right: DataFrame,
    left_origin: str,
    right_origin: str,
    left_cols: dict[str, Column],
    right_cols: dict[str, Column],
) -> DataFrame:
    """Map two differently typed inputs to one schema, marking each row's origin."""
    a = left.select(F.lit(left_origin).alias("origin"), *[c.alias(n) for n, c in left_cols.items()])
    b = right.select(F.lit(right_origin).alias("origin"), *[c.alias(n) for n, c in right_cols.items()])
    return a.unionByName(b)


def tokenize(df: DataFrame, text_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """One row per token (``pos`` from 0, ``word``) of each text line."""
    return df.select(*carry, F.posexplode(tokens(F.col(text_col))).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """Occurrences of each distinct token over all lines (map-side combined)."""
    words = df.select(F.explode(tokens(F.col(text_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
