"""The whole way from raw documents to training sequences.

Each stage reads what the one before it kept. ``run`` writes every stage's result to
the shared folder, so a lost executor repeats one stage's task at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.copies import exact_duplicates
from tidemark.llm.near_copies import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.selection import importance_sample, target_documents
from tidemark.llm.suffixes import remove_repeated_strings
from tidemark.operators.scan import cut_lineage


#: A column for row keys, by a name that documents don't have.
KEY = "_pipeline_row_key"


def _row_key() -> Column:
    """Tells rows apart whose ids are null or repeated; only equal rows share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts, with the row key as their id."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _keep(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents with one of the keys, which are small beside the texts."""
    chosen = keys.select(F.col("row_key").alias(KEY)).distinct()
    return docs.withColumn(KEY, _row_key()).join(chosen, KEY, "left_semi").drop(KEY)


def _one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Exactly one row of each group: one with the smallest id, or without an id if none has any.

    ``groups`` has ``row_key`` and ``group`` for each row.
    """
    ids = docs.select(_row_key().alias("row_key"), "doc_id").distinct()
    rows = groups.groupBy("row_key", "group").agg(F.count(F.lit(1)).alias("n")).join(ids, "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "n")).alias("first")
    chosen = cut_lineage(rows.groupBy("group").agg(first).select("first.row_key", "first.n"), "chosen")
    # only rows that occur more than once are brought together
    repeated = _keep(docs, chosen.filter("n > 1")).dropDuplicates(["doc_id", "text"])
    return _keep(docs, chosen.filter("n = 1")).unionByName(repeated).select(docs.columns)


def choose_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents like those labelled as good."""
    targets = docs.select("doc_id", _row_key().alias("row_key"))
    targets = targets.join(target_documents(spark, sf_dir), "doc_id", "left_semi")
    targets = cut_lineage(targets.select(F.col("row_key").alias("doc_id")), "targets")
    kept = importance_sample(_by_key(docs), targets).filter("kept")
    return _keep(docs, kept.withColumnRenamed("doc_id", "row_key")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    found = exact_duplicates(_by_key(docs))
    return _one_of_each(docs, found.select(F.col("doc_id").alias("row_key"), F.col("text_sha256").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    found = near_duplicates(_by_key(docs))
    return _one_of_each(docs, found.select(F.col("doc_id").alias("row_key"), F.col("class_id").alias("group")))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long strings that a row before them has too.

    So one document keeps a passage that many share. Each text stands in one row only, as
    the stages before leave it.
    """
    # the other columns go along with the text, so that no text has to be joined again
    names = [c for c in docs.columns if c != "text"]
    # rows are numbered, as ids may be null or repeated; the operator writes the numbers before it uses them
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct(*names).alias("row"))
    cut = remove_repeated_strings(rows, carry="row", keep_first=True).select(F.col("kept_text").alias("text"), "row.*")
    columns = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return cut.withColumns(columns).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents, in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", choose_quality),
    ("copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
