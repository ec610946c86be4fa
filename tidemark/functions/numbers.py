"""Strict integer parsing.

A numeric field is valid only when it is an optional sign followed by ASCII digits
0-9 and nothing else: no spaces, no decimal point, no letters. Spark's own cast
trims blanks and accepts ``"1.0"`` in places, so the shape is checked with a
pattern first and the range with ``try_cast`` (null when the value does not fit).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``\z`` is the very end; ``$`` would also match before a final line end.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """``text`` as BIGINT when it is a well-formed integer that fits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """``text`` as INT when it is a well-formed integer that fits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def java_mod(value: Column, n: int) -> Column:
    """Remainder with the sign of the dividend, so ``-3 % 2`` is ``-1``."""
    return value % F.lit(n)


def floor_mod(value: Column, n: int) -> Column:
    """Non-negative remainder, so ``-3`` modulo 2 is ``1``."""
    return F.pmod(value, F.lit(n))
