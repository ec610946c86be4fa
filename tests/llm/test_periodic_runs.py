"""Runs of repeated words against a plain search of every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    """Every longest stretch with a period, by its smallest period: start, stop, period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start >= max(period, shortest - period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((a, b, q) for (a, b), q in found.items())


def made_up_words(rng: random.Random) -> list[int]:
    """Random words from small alphabets, with repeated and changed stretches."""
    words: list[int] = []
    while len(words) < rng.choice([5, 40, 300, 900]):
        part = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 5, 9, 30, 80]))]
        part = part * rng.choice([1, 1, 2, 3, 7])
        words += part[: len(part) - rng.randrange(len(part))]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = rng.randrange(60)
    return words


@pytest.mark.parametrize("seed", range(60))
def test_runs_match_a_plain_search(seed):
    words = made_up_words(random.Random(seed))
    codes = np.random.default_rng(1).integers(1 << 32, 1 << 64, 60, np.uint64)[words]
    got = sorted(map(tuple, find_runs(codes, len(words)).tolist()))
    assert got == plain_runs(words)


def test_runs_that_repeat_and_overlap():
    one_word = np.full(5000, 7, np.uint64)
    assert find_runs(one_word, 5000).tolist() == [[0, 5000, 1]]


def test_texts_are_collapsed(spark):
    line = "one two three four "
    rows = [
        (1, "start " + line * 4 + "end", 0),
        (2, None, 0),
        (3, " \n\t ", 0),
        (None, "a b c  d\x0be", 0),
        (5, "x " * 11, 0),
        (6, "x " * 12, 0),
        (6, "x " * 12, 0),
        (7, "y " * 12, 0),  # a run must not go on into the next text
        (8, "y " * 6, 0),
    ]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, n_words int").coalesce(1)).collect()
    assert [(r.doc_id, [tuple(s) for s in r.runs], r.n_words, r.n_removed, r.text) for r in got] == [
        (1, [(1, 16, 4)], 18, 12, "start one two three four end"),
        (2, [], 0, 0, ""),
        (3, [], 0, 0, ""),
        (None, [], 4, 0, "a b c d e"),
        (5, [], 11, 0, " ".join("x" * 11)),
        (6, [(0, 12, 1)], 12, 11, "x"),
        (6, [(0, 12, 1)], 12, 11, "x"),
        (7, [(0, 12, 1)], 12, 11, "y"),
        (8, [], 6, 0, " ".join("y" * 6)),
    ]


def test_random_texts_in_one_batch(spark):
    texts = [[f"w{w}" for w in made_up_words(random.Random(seed))] for seed in range(100, 140)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in collapse_runs(docs.coalesce(1)).collect():
        words = texts[row.doc_id]
        runs = plain_runs(words)
        assert [(s.start, s.start + s.length, s.period) for s in row.runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        dropped = {i for start, stop, period in runs for i in range(start + period, stop)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
