"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tidemark.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts: list[str | None], min_length: int = 5, min_count: int = 3) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def made_up_texts(seed: int) -> list[str | None]:
    """Words from a few letters, so that many are one edit apart, some with accents and capitals."""
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 8))) for _ in range(40)]
    words = []
    for _ in range(1500):
        word = stems[min(int(rng.expovariate(0.15)), 39)]
        at = rng.randrange(len(word))
        change = rng.random()
        if change < 0.2:
            word = word[:at] + rng.choice("abé÷") + word[at + rng.randrange(2) :]
        elif change < 0.3:
            word = word[:at] + word[at + 1 :]
        words.append(word.upper() if change > 0.95 else word)
    return [None, "", " 12 $ ", *(" ".join(words[i : i + 90]) for i in range(0, 1500, 90))]


def test_variants_match_all_pairs(spark):
    for seed in range(3):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
        got = [tuple(r) for r in spelling_variants(docs).collect()]
        assert len(got) == len(set(got)) > 50
        assert set(got) == plain_variants(texts)


def test_long_chains_and_ties(spark):
    words = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "zzzzz": 4, "zzzzy": 8, "zzzzx": 8}
    text = " ".join(w for w, n in words.items() for _ in range(n))
    got = {r.word: (r.form, r.root) for r in spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert got["aaaaa"] == ("aaaab", "abbbb")
    assert got["zzzzz"] == ("zzzzx", "zzzzx")
    assert got["zzzzx"] == (None, "zzzzx")


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
