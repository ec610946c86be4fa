"""Column-level helpers: line splitting, strict numbers, time columns."""

from tidemark.functions.numbers import (
    floor_mod,
    java_mod,
    strict_int,
    strict_long,
)
from tidemark.functions.text import field, split_fields, tokens
from tidemark.functions.timecols import (
    event_time,
    interval,
    micros,
    tumbling_start,
    tumbling_start_seconds,
)

__all__ = [
    "event_time",
    "field",
    "floor_mod",
    "interval",
    "java_mod",
    "micros",
    "split_fields",
    "strict_int",
    "strict_long",
    "tokens",
    "tumbling_start",
    "tumbling_start_seconds",
]
