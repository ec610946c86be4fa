"""Repeated passages and strings against plain searches over small built texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tidemark.llm import blocks, repeats
from tidemark.llm.substrings import remove_repeated_passages
from tidemark.llm.suffixes import remove_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(seed: int) -> list[tuple]:
    """Made-up texts with shared passages, copies, periodic runs and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(30)] + ["é", "ab c", "."]
    passage = [rng.choice(words) for _ in range(40)]
    out: list[tuple] = [(900, None), (901, ""), (902, " \n\t"), (None, " ".join(passage)), (7, "a " * 70)]
    for i in range(60):
        own = [rng.choice(words) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.5:
            low = rng.randint(0, 25)
            at = rng.randint(0, len(own))
            own[at:at] = passage[low : low + rng.randint(3, 30)]
        out.append((rng.randint(0, 400), rng.choice([" ", "\n", "  "]).join(own)))
    out += out[10:14] + [(5000, out[20][1]), (5001, "x" * 500), (5002, "zx" * 90)]
    rng.shuffle(out)
    return out


def plain_passages(docs, window):
    largest = float("inf")
    first = {}
    split = [(i, WORD.findall(t or "")) for i, t in docs]
    for i, words in split:
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            first[key] = min(first.get(key, largest), largest if i is None else i)
    for i, words in split:
        gone = set()
        for s in range(len(words) - window + 1):
            if first[tuple(words[s : s + window])] < (largest if i is None else i):
                gone.update(range(s, s + window))
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        yield i, len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()


def plain_strings(docs, length, keep_first=False):
    largest = float("inf")
    places, first = {}, {}
    data = [(i, (t or "").encode()) for i, t in docs]
    for i, text in data:
        for s in range(len(text) - length + 1):
            own = text[s : s + length]
            places[own] = places.get(own, 0) + 1
            first[own] = min(first.get(own, largest), largest if i is None else i)
    for i, text in data:
        gone = [False] * len(text)
        for s in range(len(text) - length + 1):
            own = text[s : s + length]
            if first[own] < (largest if i is None else i) if keep_first else places[own] > 1:
                gone[s : s + length] = [True] * length
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield i, len(text), sum(gone), spans, kept.decode("utf-8", "ignore"), hashlib.sha256(kept).hexdigest()


def ordered(found):
    return sorted((tuple(r) for r in found), key=repr)


@pytest.fixture(params=["whole", "cut"])
def small_blocks(request, monkeypatch):
    """Once in a few large blocks, once in many small ones whose texts are cut in slices."""
    if request.param == "cut":
        monkeypatch.setattr(blocks, "BLOCK_BYTES", 500)
        monkeypatch.setattr(repeats, "SLICE", 50)


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_a_plain_search(spark, small_blocks, seed):
    docs = rows(seed)
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, n_words string")
    assert ordered(remove_repeated_passages(df, 13).collect()) == ordered(plain_passages(docs, 13))


@pytest.mark.parametrize("seed", [1, 2])
def test_strings_match_a_plain_search(spark, small_blocks, seed):
    docs = rows(seed)
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, block int")
    assert ordered(remove_repeated_strings(df, 40).collect()) == ordered(plain_strings(docs, 40))
    found = remove_repeated_strings(df, 40, keep_first=True).collect()
    assert ordered(found) == ordered(plain_strings(docs, 40, keep_first=True))


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).count() == 0
    assert remove_repeated_strings(df).count() == 0
