"""Sources: table readers, text and rate streams, and typed line parsing."""

from tidemark.sources.lines import (
    GAUGE_KEY_TIME,
    GAUGE_LINE,
    PUMP_LINE,
    TICK_LINE,
    LineRule,
    gauge_key_times_from_lines,
    gauge_readings_from_lines,
    gauge_rejects_from_lines,
    parse_lines,
    pump_rejects_from_lines,
    pump_strokes_from_lines,
    rejected_lines,
    tick_rejects_from_lines,
    ticks_from_lines,
    valid_lines,
)
from tidemark.sources.tables import (
    SCHEMAS,
    rate_micro_batch_source,
    rate_source,
    read_table,
    read_table_stream,
    sequence_source,
    table_path,
    text_scan,
)

__all__ = [
    "GAUGE_KEY_TIME",
    "GAUGE_LINE",
    "PUMP_LINE",
    "SCHEMAS",
    "TICK_LINE",
    "LineRule",
    "gauge_key_times_from_lines",
    "gauge_readings_from_lines",
    "gauge_rejects_from_lines",
    "parse_lines",
    "pump_rejects_from_lines",
    "pump_strokes_from_lines",
    "rate_micro_batch_source",
    "rate_source",
    "read_table",
    "read_table_stream",
    "rejected_lines",
    "sequence_source",
    "table_path",
    "text_scan",
    "tick_rejects_from_lines",
    "ticks_from_lines",
    "valid_lines",
]
