"""Exact duplicates: built rows, forced digest collisions, and reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from tidemark.llm.copies import LATEST_OF_COPIES_SQL, exact_duplicates

ROWS = [(1, "Abc"), (5, "aBC"), (3, "abd"), (4, None), (9, ""), (None, "abc"), (None, "solo"), (7, "É"), (8, "é")]


@pytest.mark.parametrize("digest", [None, lambda data: b"%16d" % len(data)])
def test_copies(spark, digest):
    df = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, digest string")
    options = {"digest": digest} if digest else {}
    found = exact_duplicates(df, **options).collect()
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found), key=repr)
    expected = [
        (1, 1, 3, True), (5, 1, 3, False), (None, 1, 3, False), (3, 3, 1, True), (4, 4, 2, True),
        (9, 4, 2, False), (None, None, 1, True), (7, 7, 1, True), (8, 8, 1, True),
    ]
    assert got == sorted(expected, key=repr)
    assert exact_duplicates(df.limit(0)).count() == 0


def test_against_sql(spark):
    rows = ROWS + [(i, f"Text {i % 7}") for i in range(20, 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    with duckdb.connect() as db:
        db.register("documents", df.toArrow())
        expected = db.execute(LATEST_OF_COPIES_SQL).fetchall()
    found = [tuple(r) for r in exact_duplicates(df, keep="largest").collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
