"""Event-time and processing-time columns and epoch-aligned window bounds.

Event times in the feeds are whole epoch seconds; they become TIMESTAMP columns
(``timestamp_seconds``) so that Spark's ``window``, ``session_window`` and
``withWatermark`` can use them. Window bounds are computed with integer arithmetic
on seconds where a row must know its own window without grouping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(ts_seconds: Column) -> Column:
    """Epoch seconds to a UTC timestamp."""
    return F.timestamp_seconds(ts_seconds)


def tumbling_start_seconds(ts_seconds: Column, size_s: int) -> Column:
    """Start (epoch seconds) of the epoch-aligned ``size_s`` window holding ``ts``.

    BIGINT, so bounds next to the smallest and largest INT fit as well.
    """
    seconds = ts_seconds.cast("bigint")
    return seconds - F.pmod(seconds, F.lit(size_s))


def tumbling_start(ts_seconds: Column, size_s: int) -> Column:
    return F.timestamp_seconds(tumbling_start_seconds(ts_seconds, size_s))


def utc_day(ts_seconds: Column) -> Column:
    """The UTC date of ``ts``, whatever the session's time zone; null beyond the calendar."""
    days = tumbling_start_seconds(ts_seconds, 86_400) / F.lit(86_400)
    return F.date_from_unix_date(days.try_cast("int"))


def micros(ts: Column) -> Column:
    """A timestamp as epoch microseconds (BIGINT)."""
    return F.unix_micros(ts)


def interval(seconds: float) -> str:
    """A Spark duration string for ``seconds``."""
    if float(seconds).is_integer():
        return f"{int(seconds)} seconds"
    return f"{int(round(seconds * 1_000_000))} microseconds"
