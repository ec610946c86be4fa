"""Quality rules: junk inside a text, and lines that a host repeats on its pages.

Everything here is built-in column functions, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = r"\x20\x09-\x0D"
#: Consecutive words that count as repeated when they stand twice in a text.
WINDOW = 8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{WHITE}]+"), "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many of a text's words stand in 8-word windows that it has twice or more.

    Windows are hashed and sorted with their places; equal neighbours are repeats.
    Most texts have none, which the number of distinct hashes tells at once.
    """

    def windows(hashes: Column) -> Column:
        count = F.size(hashes) - (WINDOW - 1)
        places = F.when(count > 0, F.sequence(F.lit(1), count))
        return F.transform(places, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    def neighbours(ordered: Column) -> Column:
        rest = F.size(ordered) - 1
        return F.zip_with(
            F.slice(ordered, F.lit(1), rest),
            F.slice(ordered, F.lit(2), rest),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
        )

    def covered(found: Column) -> Column:
        pairs = F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        equal = F.filter(_let(F.sort_array(pairs), neighbours), lambda x: x.isNotNull())
        return F.aggregate(
            F.sort_array(F.array_distinct(F.flatten(equal))),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda s, i: F.struct(
                (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")
            ),
            lambda s: s["n"],
        )

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.coalesce(_let(_let(hashes, windows), count), F.lit(0)).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols and repeats inside each text.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in 8-word windows that stand twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{WHITE}]"))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    measured = docs.withColumn("counts", _let(_words(text), of_words))
    return measured.withColumns(
        {
            "n_words": F.col("counts.n_words"),
            "word_chars": F.col("counts.word_chars"),
            "n_symbols": (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long"),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": F.col("counts.n_repeat_words"),
        }
    ).drop("counts")


def host_line_loss(docs: DataFrame, limit: float, least: int) -> DataFrame:
    """The share of each text's characters in lines that its host repeats.

    A line is one of the host's own if more than ``limit`` of the host's distinct
    texts have it, and at least ``least`` of them. Lines are compared without case and
    outer space. Copies of a text say nothing about a line, so they count as one text
    on both sides.

    ``doc_key`` holds the hash of the text as ``h``.

    Returns ``doc_key, lost``; documents without such lines are left out.
    """
    split = F.transform(
        F.split(F.lower("text"), "\n"), lambda x: F.regexp_replace(x, f"^[{WHITE}]+|[{WHITE}]+$", "")
    )
    hashed = F.transform(split, lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("size")))
    rows = docs.select("doc_key", "host", F.filter(hashed, lambda x: x["size"] > 0).alias("found"))
    lines = rows.select("doc_key", "host", F.explode("found").alias("found")).select(
        "doc_key", "host", "found.line", "found.size"
    )
    copies_as_one = F.col("doc_key.h").alias("page")
    pages = lines.select("host", "line", copies_as_one).distinct()
    seen = pages.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    hosts = docs.select("host", copies_as_one).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("all"))
    common = seen.filter(F.col("documents") >= least).join(hosts, "host")
    common = common.filter(F.col("documents") > limit * F.col("all")).select(
        "host", "line", F.lit(True).alias("common")
    )
    return (
        lines.join(common, ["host", "line"], "left")
        .groupBy("doc_key")
        .agg(
            (F.sum(F.when(F.col("common"), F.col("size")).otherwise(0)) / F.sum("size")).alias("lost")
        )
        .filter("lost > 0")
    )


def quality_rules(
    docs: DataFrame,
    host: str = "source",
    line_limit: float = 0.05,
    line_least: int = 5,
    most_lost: float = 0.5,
) -> DataFrame:
    """Judge each document by its own text and by its host's repeated lines.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated 8-word
    windows. A document is also rejected if more than ``most_lost`` of its characters
    stand in lines that its host repeats (see ``host_line_loss``).

    Returns ``doc_id``, the columns of ``text_measures``, ``base_failed``,
    ``lost_share`` and ``kept``, one row per input row.

    A null text has no words and fails. Rows with a null host are one host. Repeated
    rows get the same verdict. An empty table gives no rows; other columns are ignored.
    """
    text = F.col("text").cast("string")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
    ).withColumn("doc_key", F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text", "host").alias("h")))
    lost = host_line_loss(rows.filter("text IS NOT NULL"), line_limit, line_least)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        text_measures(rows)
        .drop("text", "host")
        .withColumn("base_failed", failed)
        .join(lost, "doc_key", "left")
        .withColumn("lost_share", F.coalesce("lost", F.lit(0.0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= most_lost))
        .drop("doc_key", "lost")
    )


def document_quality(spark, data_dir: str) -> DataFrame:
    """Which documents are fit for training, by junk and by their hosts' repeated lines."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
