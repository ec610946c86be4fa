"""Numbered sources: every index once, from 0, with its label."""

from __future__ import annotations

import os

from tidemark.plans import streams
from tidemark.sources.tables import sequence_source


def test_rate_source_emits_contiguous_labelled_indexes(spark, data_root):
    out = streams.rate_source(spark, os.path.join(data_root, "sf0.001")).collect()
    indexes = sorted(r["index"] for r in out)
    assert len(indexes) >= 3
    assert indexes == list(range(len(indexes)))
    assert all(r["label"] == f"Number{r['index']}" for r in out)
    assert all(r["timestamp"] is not None for r in out)


def test_sequence_source_is_bounded_and_labelled(spark):
    rows = sequence_source(spark, 10).collect()
    assert [(r["index"], r["label"]) for r in rows] == [(i, f"Number{i}") for i in range(10)]
