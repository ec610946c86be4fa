"""Language-model scores: exact base figures, proper probabilities, held-out gain."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tidemark.llm import scoring
from tidemark.llm.hashing import Words
from tidemark.llm.scoring import Letters, Pairs, Speller, mixed, score_documents, spelled, stretched
from tidemark.operators.scan import BATCH_BYTES, cut_lineage

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(rng, n):
    tongues = [(["ka", "lo", "mi", "ren", "tu", "sha"], ["the", "of", "and", "in"]), (["ber", "ung", "ei"], ["der", "und"])]
    for i in range(n):
        parts, common = tongues[i % 3 == 0]
        words = [
            rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices(parts, k=rng.randint(1, 4)))
            for _ in range(rng.randint(1, 150))
        ]
        yield i, " ".join(words).capitalize(), i % 5 == 1


def test_scores(spark):
    rows = list(corpus(random.Random(1), 400))
    rows += [(900, None, False), (901, "", True), (902, " É É ", None), (None, "the", False), (5, rows[5][1], False)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, held_out boolean, score string")
    tokens = [[w.translate({i: i + 32 for i in range(65, 91)}) for w in WORD.findall(t or "")] + [None] for _, t, _ in rows]
    counts = Counter(w for (_, _, held), own in zip(rows, tokens) if held is False for w in own)
    n, v = sum(counts.values()), len(counts)
    expected = Counter()
    for (i, _, held), own in zip(rows, tokens):
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        expected[i, held is not False, len(own), sum(counts[w] > 0 for w in own), n, round(base, 6)] += 1
    found = score_documents(df).collect()
    assert Counter((*r[:5], round(r.base_score, 6)) for r in found) == expected
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score < 0 and r.bits_per_byte > 0 for r in found)


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")
    (row,) = score_documents(df).collect()
    assert row.train_tokens == 0 and row.n_known == 0 and row.score < 0
    assert score_documents(df.limit(0)).count() == 0


def test_spelling_probabilities_sum_to_one():
    data = np.frombuffer(b"abcabba" * 50, np.uint8)
    speller = Speller()
    starts = np.arange(0, 340, 3)
    speller.read(data, starts, starts + 1 + starts % 2)
    # all 256 first letters, the closing space among them
    letters = Letters(np.arange(256, dtype=np.uint8), np.arange(256), np.arange(1, 257))
    odds = stretched(speller.counts)
    first = np.zeros(len(letters.letters))
    for bit, slots, gate in letters.bits():
        _, p = mixed(odds, speller.weights, slots, gate)
        first += np.log(np.where(bit == 1, p, 1 - p))
    assert abs(np.exp(first[letters.groups[0]]).sum() - 1) < 1e-4
    words = [bytes(w) for k in range(3) for w in itertools.product(b"ab", repeat=k)]
    joined = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    scores = spelled(Letters(joined, ends - [len(w) for w in words], ends), odds, speller.weights)
    assert (10.0**scores).sum() < 1


def test_whole_texts_teach_what_follows_a_word(spark):
    texts = ["red fox blue owl " * 40, "blue owl red fox " * 40, None, ""]
    speller = Speller()
    speller.read_texts(Words(pa.array(texts)))
    speller.settle()
    # every place of every word counts: both halves of each letter, and of each text's end
    assert speller.counts.sum(axis=1).tolist() == [2 * (2 * 17 * 40 + 4)] * len(speller.counts)
    pairs = Pairs(Words(pa.array(["red fox", "red owl"])))
    chance = spelled(pairs.letters(np.arange(len(pairs.hashes))), speller.odds, speller.weights)[pairs.index]
    assert chance[1] > chance[4] + 1  # fox after red, owl after red


def test_word_no_double_can_tell_the_probability_of(spark):
    rows = [(1, "a b a b", False), (2, "a " + "xyzq" * 500, True)]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    assert all(math.isfinite(r.score) for r in found)


def test_texts_are_scored_a_stretch_at_a_time(monkeypatch):
    monkeypatch.setattr(scoring, "SCORED_BYTES", 10)
    texts = ["four", None, "", "seven 7", "much longer than a stretch", "x", "y"]
    table = pa.table({"text": texts})
    parts = [part.column("text").to_pylist() for part in scoring.stretches_of_texts(table)]
    assert sum(parts, []) == texts
    assert len(parts) > 2 and all(sum(len(t or "") for t in part[1:]) < 10 for part in parts)
    assert list(scoring.stretches_of_texts(table.slice(0, 0))) == []


def test_large_rows_go_to_python_a_few_at_a_time(spark):
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    rows = spark.range(40, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    before = spark.conf.get(BATCH_BYTES)
    sizes = [r.n for r in cut_lineage(rows.mapInArrow(count, "n long"), batch_bytes=1 << 20).collect()]
    assert sum(sizes) == 40 and max(sizes) < 20
    assert spark.conf.get(BATCH_BYTES) == before
