"""Shards of built corpora: even, gapless, and with few links cut."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from tidemark.llm import ranks
from tidemark.llm.sharding import balanced_shards


@pytest.mark.parametrize("hot", [0, 150])
def test_shards(spark, monkeypatch, hot):
    monkeypatch.setattr(ranks, "ROWS_PER_CHUNK", 100)
    rows = [(i, f"text {i}") for i in range(200)] + [(1000 + i, f"é copy {i % 30}") for i in range(120)]
    rows += [(2000 + i, "hot") for i in range(hot)] + [(3000, None), (3001, ""), (None, "no id"), (5, "text 5")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int")
    found = balanced_shards(df).collect()
    data = lambda t: (t or "").encode()
    expected = Counter((i, len(data(t)) + 1, zlib.crc32(data(t))) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected

    shards, groups = defaultdict(list), defaultdict(Counter)
    for r in found:
        shards[r.shard].append(r.slot)
        groups[r.text_crc32][r.shard] += 1
    assert sorted(shards) == list(range(8))
    counts = [len(s) for s in shards.values()]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    small = [c for c in groups.values() if 1 < sum(c.values()) < 20]
    assert sum(len(c) == 1 for c in small) >= 0.8 * len(small)
    if hot:
        assert max(groups[zlib.crc32(b"hot")].values()) >= 0.8 * min(counts)


def test_tiny_tables(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    assert Counter(r.shard for r in balanced_shards(df).collect()) == {0: 1, 1: 1, 2: 1}
    assert balanced_shards(df.limit(0)).count() == 0


def test_copies_stay_together_where_nearly_all_rows_have_one(spark):
    rows = [(i, f"pair {i // 2}") for i in range(3000)] + [(5000 + i, "hot") for i in range(1500)]
    rows += [(9000 + i, f"alone {i}") for i in range(20)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    counts = Counter(r.shard for r in found)
    assert len(found) == len(rows) and max(counts.values()) - min(counts.values()) <= 1
    shard = {r.doc_id: r.shard for r in found}
    assert sum(shard[i] != shard[i + 1] for i in range(0, 3000, 2)) <= 30
    assert len({shard[5000 + i] for i in range(1500)}) == 3
