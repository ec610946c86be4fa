"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm import homes
from tidemark.llm.signature_trees import linked_sets, similar_documents


def shingles(text: str | None, size: int = 4) -> frozenset:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = (text or "").translate(lower).encode().split()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def groups(nodes: list, linked) -> dict:
    """The smallest index that links reach from each index."""
    root = list(range(len(nodes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(nodes)):
        for j in range(i):
            if linked(nodes[i], nodes[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in range(len(nodes))}


def alike(a: frozenset, b: frozenset, percent: int = 85) -> bool:
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def made_up_texts(seed: int, families: int, copies: int) -> list[str | None]:
    """Families of random texts with a few changed words, so that many pairs are near the limit."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n", "One two", "one TWO", "one two three four", "One two three four"]
    passage = [f"p{i}" for i in range(25)]
    for family in range(families):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([6, 30, 120, 400]))]
        for _ in range(rng.randrange(1, copies)):
            own = list(words)
            for _ in range(rng.randrange(1 + len(words) // 40)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(9)}"
            if rng.random() < 0.3:
                own += passage
            texts.append(" ".join(own))
            if rng.random() < 0.4:  # copies of copies
                words = own
    return texts


@pytest.mark.parametrize("part_rows", [500, 7])
def test_groups_match_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(homes, "PART_ROWS", part_rows)
    texts = made_up_texts(part_rows, 40, 25)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs.repartition(3)).collect()}
    sets = [shingles(t) for t in texts]
    want = groups(sets, alike)
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_trees_lose_no_link():
    rng = np.random.default_rng(5)
    for percent in (50, 85, 100):
        base = np.unique(rng.integers(0, 1 << 64, 300, np.uint64))
        sets = []
        for _ in range(150):
            own = base[rng.random(len(base)) < rng.choice([0.2, 0.8, 0.9, 0.95, 1])]
            sets.append(np.unique(np.append(own, rng.integers(0, 1 << 64, rng.integers(1, 20), np.uint64))))
        plain = [frozenset(s.tolist()) for s in sets]
        want = groups(plain, lambda a, b: alike(a, b, percent))
        links = set(linked_sets(sets, len(sets), percent))
        assert groups(list(range(150)), lambda a, b: (a, b) in links or (b, a) in links) == want
        across = {(i, j) for i, j in linked_sets(sets, 20, percent)}
        assert all(alike(plain[i], plain[j], percent) and i < 20 <= j for i, j in across)
        found = groups(list(range(150)), lambda a, b: (a, b) in across or (b, a) in across)
        assert all(found[i] == found[j] for i in range(20) for j in range(20, 150) if alike(plain[i], plain[j], percent))


def test_repeated_and_missing_ids(spark):
    text = "the same ten words stand in more than one row"
    rows = [(5, text), (5, text), (None, text), (5, "other words under an id that is used before"), (None, "alone"), (2, text)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(5, 7, 2), (5, 7, 2), (None, 7, 2), (5, 6, 5), (None, 1, None), (2, 7, 2)], key=str
    )


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
