"""Typed parsing of landed text lines, with a quarantine for lines that do not parse.

A line rule names the typed fields to take from a comma-separated line. Splitting
follows :func:`tidemark.functions.split_fields` (trailing empty fields dropped), a
line is valid when it has at least ``min_fields`` fields and every numeric field is
a strict integer that fits its type, and nothing is trimmed. Extra fields are
ignored. Parsing is one projection, so it stays inside whole-stage code generation
and is applied identically to batch and streaming DataFrames.

``strict=True`` fails the job on the first rejected line (``raise_error``);
otherwise rejected lines are kept for the quarantine output.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import strict_int, strict_long
from tidemark.functions.text import field, split_fields

VALID = "_valid"


@dataclass(frozen=True)
class LineRule:
    """How to read one kind of delimited line.

    ``fields`` lists ``(name, position, kind)`` with 1-based positions and kinds
    ``string``, ``int`` or ``long``. ``whole`` rules parse the entire value as one
    field instead of splitting it.
    """

    fields: tuple[tuple[str, int, str], ...]
    min_fields: int
    sep: str = ","
    whole: bool = False


#: ``sensor_id,ts,vc``: gauge readings; ts fits BIGINT, vc fits INT.
GAUGE_LINE = LineRule(
    fields=(("sensor_id", 1, "string"), ("ts", 2, "long"), ("vc", 3, "int")),
    min_fields=3,
)
#: ``sensor_id,ts,n``: pump strokes; ts and n both fit INT.
PUMP_LINE = LineRule(
    fields=(("sensor_id", 1, "string"), ("ts", 2, "int"), ("n", 3, "int")),
    min_fields=3,
)
#: ``sensor_id,ts``: the keyed-time part of a gauge line, ts fitting INT.
GAUGE_KEY_TIME = LineRule(
    fields=(("sensor_id", 1, "string"), ("ts", 2, "int")),
    min_fields=2,
)
#: one integer that is also its own event time in epoch seconds.
TICK_LINE = LineRule(fields=(("tick", 1, "int"),), min_fields=1, whole=True)


def _typed(text: Column, kind: str) -> Column:
    if kind == "int":
        return strict_int(text)
    if kind == "long":
        return strict_long(text)
    return text


def parse_lines(
    df: DataFrame,
    rule: LineRule,
    value_col: str = "value",
    keep: tuple[str, ...] = (),
    strict: bool = False,
) -> DataFrame:
    """Add the rule's typed fields and a ``_valid`` flag to every line.

    Typed fields are null on invalid lines. ``keep`` lists input columns to carry.
    """
    value = F.col(value_col)
    last = max(pos for _, pos, _ in rule.fields)
    kinds = {pos: kind for _, pos, kind in rule.fields}
    if rule.whole:
        parts = F.array(value)
        n_fields = F.lit(1)
    elif kinds.get(rule.min_fields, "string") != "string" and last <= rule.min_fields:
        # The last required field is a number, which is never empty when valid,
        # so no required field can be a dropped trailing one: splitting at the
        # first separators only gives the same fields, without scanning or
        # splitting the rest of a (possibly very long) line.
        parts = F.split(value, re.escape(rule.sep), last + 1)
        n_fields = F.size(parts)
    else:
        parts = split_fields(value, rule.sep)
        n_fields = F.size(parts)
    typed = []
    checks = [value.isNotNull(), n_fields >= F.lit(rule.min_fields)]
    for name, pos, kind in rule.fields:
        raw = field(parts, pos)
        col = _typed(raw, kind)
        if kind != "string":
            checks.append(col.isNotNull())
        typed.append((name, col))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    ok = F.coalesce(ok, F.lit(False))
    if strict:
        message = F.concat(F.lit("line does not parse: "), F.coalesce(value, F.lit("<null>")))
        ok = F.when(ok, F.lit(True)).otherwise(F.raise_error(message))
    return df.select(
        *[F.col(c) for c in keep if c != value_col],
        value.alias(value_col),
        *[F.when(ok, col).alias(name) for name, col in typed],
        ok.alias(VALID),
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col(VALID)).drop(VALID)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col(VALID)).drop(VALID)


def gauge_readings_from_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid gauge lines as ``line_id, sensor_id, ts, vc, landed_at``."""
    parsed = parse_lines(lines, GAUGE_LINE, keep=("line_id", "landed_at"), strict=strict)
    return valid_lines(parsed).select("line_id", "sensor_id", "ts", "vc", "landed_at")


def gauge_rejects_from_lines(lines: DataFrame) -> DataFrame:
    """Gauge lines that break the gauge line rule, unchanged."""
    parsed = parse_lines(lines, GAUGE_LINE, keep=("line_id", "file_name"))
    return rejected_lines(parsed).select("line_id", "file_name", "value")


def pump_strokes_from_lines(lines: DataFrame) -> DataFrame:
    """Valid pump lines as ``line_id, sensor_id, ts, n, landed_at``."""
    parsed = parse_lines(lines, PUMP_LINE, keep=("line_id", "landed_at"))
    return valid_lines(parsed).select("line_id", "sensor_id", "ts", "n", "landed_at")


def pump_rejects_from_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines, PUMP_LINE, keep=("line_id",))
    return rejected_lines(parsed).select("line_id", "value")


def ticks_from_lines(lines: DataFrame) -> DataFrame:
    """Valid counter lines as ``line_id, tick, landed_at``."""
    parsed = parse_lines(lines, TICK_LINE, keep=("line_id", "landed_at"))
    return valid_lines(parsed).select("line_id", "tick", "landed_at")


def tick_rejects_from_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines, TICK_LINE, keep=("line_id",))
    return rejected_lines(parsed).select("line_id", "value")


def gauge_key_times_from_lines(lines: DataFrame) -> DataFrame:
    """Gauge lines read only as ``(sensor_id, ts)`` with ts fitting INT."""
    parsed = parse_lines(lines, GAUGE_KEY_TIME, keep=("line_id", "landed_at"))
    return valid_lines(parsed).select("line_id", "sensor_id", "ts", "landed_at")
