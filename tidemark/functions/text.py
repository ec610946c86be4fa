"""String helpers with the splitting rule the line formats use.

Lines are split at every occurrence of a one-character separator and *trailing*
empty fields are dropped, while leading and inner empty fields stay. An empty line
yields one empty field and a line made only of separators yields none. Spark's
``split`` keeps trailing empties, so the trailing separators are stripped first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(value: Column, sep: str) -> Column:
    """Split ``value`` at every ``sep`` and drop trailing empty fields.

    ``""`` gives ``[""]``; a value made only of separators gives ``[]``.
    """
    esc = re.escape(sep)
    stripped = F.rtrim(value, F.lit(sep))
    return (
        F.when(value == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def tokens(value: Column) -> Column:
    """Tokens of a text line: split at every ASCII space (U+0020) only.

    Tabs, ideographic spaces and punctuation stay inside tokens; case is kept.
    """
    return split_fields(value, " ")


def field(fields: Column, index: int) -> Column:
    """The 1-based ``index``-th field, or null when the line is shorter."""
    return F.get(fields, index - 1)
