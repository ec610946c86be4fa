"""Spelling variants: words that are one edit away from a more frequent word.

A word is marked with an end sign and turned around: every rotation of ``word$`` is
written down. Where a letter was replaced, inserted or left out, the rotation that
starts behind it puts the edited letter last, so that all variants agree on everything
before it. Sorted rotations with one beginning form a group, which holds at most one
word for each letter of the alphabet and the word without that letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import cut_lineage

#: Latin letters with their accents, in code-point order.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What a rotation is: the whole word, a word without its edited letter, or one where
#: the letter before it is the same, so that leaving out either gives one word.
WHOLE, EDITED, TWIN = 0, 1, 2


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of letters occurs, with A-Z lower-cased."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))).alias("run"))
    spelled = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return spelled.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """``beginning, kind, word, n``: rotations up to the edited letter, and whole ones."""
    word, size = F.col("word"), F.length("word")

    def turned(behind: Column, before: Column) -> Column:
        return F.concat(word.substr(behind + 1, size), F.lit("$"), word.substr(F.lit(1), before))

    def edited(i: Column) -> Column:
        twin = (i > 0) & (word.substr(i, F.lit(1)) == word.substr(i + 1, F.lit(1)))
        return F.struct(turned(i + 1, i).alias("beginning"), F.when(twin, TWIN).otherwise(EDITED).alias("kind"))

    def whole(i: Column) -> Column:
        return F.struct(turned(i, i).alias("beginning"), F.lit(WHOLE).alias("kind"))

    every = F.concat(
        F.transform(F.sequence(F.lit(0), size - 1), edited), F.transform(F.sequence(F.lit(0), size), whole)
    )
    return words.select("word", "n", F.explode(every).alias("r")).select("r.beginning", "r.kind", "word", "n")


def _neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best``: how many words are one edit away, and the most frequent of them."""
    member = F.struct((-F.col("n")).alias("minus"), "word", "kind")
    # a beginning is shared by one word per letter at most, so the list is short
    groups = _rotations(words).groupBy("beginning").agg(F.array_sort(F.collect_list(member)).alias("members"))
    groups = groups.filter(F.size("members") > 1)

    def others(m: Column) -> Column:
        def near(o: Column) -> Column:
            twice = (F.least(o["kind"], m["kind"]) == WHOLE) & (F.greatest(o["kind"], m["kind"]) == TWIN)
            return (o["word"] != m["word"]) & ~twice

        return F.struct(m["word"].alias("word"), F.filter("members", near).alias("near"))

    met = groups.select(F.explode(F.transform("members", others)).alias("m")).select("m.word", "m.near")
    best = F.col("near")[0]
    found = met.filter(F.size("near") > 0).select(
        "word", F.size("near").alias("size"), F.struct(best["minus"].alias("minus"), best["word"].alias("word")).alias("best")
    )
    return found.groupBy("word").agg(F.sum("size").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that each chain of forms leads to.

    A form is at least twice as frequent as its word, so there are no circles. Every
    round doubles the length of chain that a word has followed.
    """
    chains = cut_lineage(forms.select("word", F.col("form").alias("root")), "chains")
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(chains.join(ahead, "root", "left").select("word", "root", "next"), "chains")
        chains = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next IS NOT NULL").isEmpty():
            return chains


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Group words with the more frequent word that they are probably a variant of.

    Words are runs of Latin letters of at least ``min_length`` letters that occur at
    least ``min_count`` times in all texts; only A-Z are lower-cased. Two words are near
    if one letter was inserted, left out or replaced.

    Returns one row per word: ``word``, ``form`` (the most frequent near word, of equal
    ones the smallest, if it is at least twice as frequent; else null), ``root`` (where
    following the forms ends, the word itself without a form), ``n``, ``n_near`` and
    ``form_n``, the form's count.

    Null and empty texts have no words. Repeated rows count each. An empty table gives
    no rows; other columns are ignored.
    """
    words = count_words(docs).filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    words = cut_lineage(words, "words")
    variant = -F.col("best.minus") >= 2 * F.col("n")
    near = words.join(_neighbours(words), "word", "left").select(
        "word",
        F.when(variant, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(variant, -F.col("best.minus")).alias("form_n"),
    )
    near = cut_lineage(near, "near")
    roots = _roots(near.filter("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
