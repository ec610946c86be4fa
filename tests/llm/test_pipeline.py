"""The classifier and the whole pipeline over small built corpora."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tidemark.llm.selection import _largest, importance_sample

COMMON = [f"word{i}" for i in range(400)]


def text(rng, n, words=COMMON):
    return " ".join(rng.choices(words, k=n))


def test_largest_by_counting(spark):
    rng = random.Random(1)
    values = [rng.gauss(0, 1) for _ in range(3000)] + [0.5] * 50 + [1e9, -1e9]
    df = spark.createDataFrame([(v,) for v in values], "draw double")
    for k in (1, 2, 700, len(values)):
        kept = sorted(r.draw for r in _largest(df, k).filter("kept").collect())
        assert kept == sorted(values)[-k:]


def test_held_out_junk_is_not_drawn(spark):
    rng = random.Random(2)
    junk = [f"JUNK{i}!!" for i in range(40)]
    rows = [(i, text(rng, 120)) for i in range(300)] + [(1000 + i, text(rng, 120, junk)) for i in range(60)]
    rows += [(2000, None), (2001, ""), (None, text(rng, 50)), (5, rows[5][1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int")
    labelled = spark.createDataFrame([(i,) for i in range(0, 300, 2)], "doc_id long")
    found = importance_sample(df, labelled).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept} == set(range(1000, 1060))
    assert all(r.kept for r in importance_sample(df, labelled.limit(0)).collect())
    assert importance_sample(df.limit(0), labelled).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, text(rng, 200), "en", "a", 0) for i in range(60)]
    passage = text(rng, 80)
    rows += [(100 + i, f"{text(rng, 150)} {passage} {text(rng, 150)}", "en", "a", 0) for i in range(2)]
    rows += [(200 + i, rows[3][1], "en", None, 0) for i in range(5)]
    rows += [(300, rows[4][1] + " word1", None, "a", 0), (400, None, None, None, None), (401, "", "en", "a", 0)]
    # as much junk as it takes to tell it from chance
    rows += [(500 + i, text(rng, 200, ["!!#", "$$ $", "XX"]), "en", "a", 0) for i in range(60)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 60, 2)] + [(500, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {*range(60), 100, 101}
    assert ids[0] == clean | {200, 201, 202, 203, 204, 300, 400, 401}
    assert ids[1] == clean | {300, 400}
    assert ids[2] == ids[3] == clean | {400}
    # one document keeps the passage whole
    left = [r.text or "" for r in docs.collect()]
    assert sum(passage in t for t in left) == sum(passage[20:60] in t for t in left) == 1
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == ids[3]


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, text(rng, 200)) for i in range(40)] + [(None, text(rng, 200)), (None, text(rng, 200)), (7, text(rng, 200))]
    repeated = [rows[3], rows[3], rows[40], (90, rows[5][1]), (None, rows[6][1])]
    spark.createDataFrame(rows + repeated, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 40, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, str(tmp_path)), name)
    assert sorted(map(str, docs.collect())) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in rows)


def test_columns_may_have_any_name(spark):
    """A column that sounds like the pipeline's own keeps its values through the stages."""
    long = " ".join(f"shared{i}" for i in range(60))
    rows = [(i, f"{long} own text number {i} " + " ".join(f"w{i}x{k}" for k in range(80)), i * 10, f"n{i}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int, kept_text string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeats):
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "row_key", "kept_text"]
        assert {(r.doc_id, r.row_key, r.kept_text) for r in docs.collect()} == {(i, i * 10, f"n{i}") for i in range(6)}
    left = docs.collect()
    assert sum(long in r.text for r in left) == sum("shared7" in r.text for r in left) == 1
    assert all(f"w{r.doc_id}x7" in r.text for r in left)
    assert corpus_pipeline.cut_repeats(spark, docs.limit(0), "").count() == 0
