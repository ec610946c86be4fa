"""Near duplicates against all pairs of small built texts; components against a plain search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tidemark.llm.components import components
from tidemark.llm.near_copies import near_duplicates, sample, shingle_weights, shingles, slot


def similarity(a: tuple, b: tuple, weights: np.ndarray) -> float:
    """The weighted Jaccard similarity of two texts' shingles and counts."""
    counts = [dict(zip(s.tolist(), n.tolist())) for s, n in (a, b)]
    least = most = 0.0
    for shingle in counts[0].keys() | counts[1].keys():
        n = [own.get(shingle, 0) for own in counts]
        weight = float(weights[int(slot(np.uint64(shingle)))])
        least, most = least + weight * min(n), most + weight * max(n)
    return least / most if most else 1.0


def classes(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (200, 150), (150, 200)]
    links += [(1000 + rng.randrange(300), 1000 + rng.randrange(300)) for _ in range(220)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert found == classes(linked, [x for x in links if x[0] != x[1]])


def test_draws_agree_as_often_as_texts_are_alike():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 1 << 64, 900, np.uint64)
    a, b = hashes[:700], hashes[200:]
    weight = {h: w for h, w in zip(hashes.tolist(), rng.uniform(1, 4, 900))}
    wa = np.array([weight[h] for h in a.tolist()])
    wb = np.array([weight[h] for h in b.tolist()])
    agreed = expected = 0
    for shift in range(40):
        mask = np.uint64(shift * 0x9E3779B97F4A7C15 % (1 << 64))
        agreed += (sample(a ^ mask, wa) == sample(b ^ mask, wb)).mean() / 40
    shared = wa[200:].sum()
    expected = shared / (wa.sum() + wb.sum() - shared)
    assert abs(agreed - expected) < 0.05


def test_classes_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(300)]
    rows = [(1, None), (2, ""), (3, " "), (4, "two words"), (5, "Two words"), (None, "two words"), (6, "x " * 9000)]
    for group in range(25):
        base = rng.choices(vocabulary, k=rng.randint(60, 400))
        for copy in range(rng.randint(1, 6)):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, len(base) // 8])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((100 + group * 10 + copy, " ".join(text)))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    weights = shingle_weights(df)
    named = [(i, t) for i, t in rows if i is not None]
    made = dict(zip([i for i, _ in named], shingles(pa.array([t for _, t in named], pa.string()))))
    text = dict(named)
    links = [
        (a, b)
        for a in made
        for b in made
        if a < b
        and ((text[a] or "") == (text[b] or "") or len(made[a][0]) and similarity(made[a], made[b], weights) >= 0.8)
    ]
    found = near_duplicates(df).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found if r.doc_id is not None} == classes(made, links)
    assert near_duplicates(df.limit(0)).count() == 0


def test_copies_of_copies(spark):
    rng = random.Random(6)
    rows = []
    for group in range(80):
        words = [f"w{rng.randrange(10**6)}" for _ in range(260)]
        # the second is like the first and the third, which are unlike each other
        for copy, start in enumerate((0, 9, 25)):
            rows.append((10 * group + copy, " ".join(words[start : start + 200])))
        # more copies of the first, so that it leads
        rows += [(10 * group + 5 + i, f"{rows[-3][1]} end{i}") for i in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    weights = shingle_weights(df)
    made = dict(zip([i for i, _ in rows], shingles(pa.array([t for _, t in rows], pa.string()))))
    alike = {(a, b): similarity(made[a], made[b], weights) for a in made for b in made if a < b and a // 10 == b // 10}
    assert all(alike[g, g + 1] >= 0.8 and alike[g + 1, g + 2] >= 0.8 > alike[g, g + 2] for g in range(0, 800, 10))
    found = {r.doc_id: r.class_id for r in near_duplicates(df).collect()}
    assert found == {i: i // 10 * 10 for i in made}
