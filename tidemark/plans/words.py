"""Word counts over the crew's shift notes.

Tokens are the fields of a line split at every ASCII space with trailing empty
tokens dropped; case, punctuation and other white space stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.rolling import word_positions_running
from tidemark.operators.transforms import tokenize
from tidemark.operators.transforms import word_count as count_words
from tidemark.plans.common import notes


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all notes."""
    return count_words(notes(spark, data_dir).select("value"), "value")


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token in note order, how often its word has occurred so far."""
    toks = tokenize(notes(spark, data_dir).select("note_id", "value"), "value", carry=["note_id"])
    return word_positions_running(toks, ["note_id", "pos"]).select("note_id", "pos", "word", "n")


# DuckDB's string_split behaves like the line rule once trailing spaces are
# stripped; a line of only spaces has no tokens and an empty line one empty token.
_TOKENS_SQL = """
    SELECT note_id, CAST(t.pos - 1 AS INTEGER) AS pos, t.word
    FROM (SELECT note_id,
                 CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(value, ' '), ' ') END AS toks
          FROM shift_notes),
    LATERAL (SELECT unnest(toks) AS word, generate_subscripts(toks, 1) AS pos) t
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({_TOKENS_SQL}) GROUP BY word"

WORD_COUNT_RUNNING_SQL = f"""
    SELECT note_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY note_id, pos) AS n
    FROM ({_TOKENS_SQL})
"""
