"""Sequence packing: plans over random lengths, and exact round trips of built texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import ranks
from tidemark.llm.packing import ByteEncoder, pack_documents, plan_sequences, squeeze, unsqueeze

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("seed", range(8))
def test_plans_are_gapless_and_tight(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 2048])
    lengths = Counter(min(capacity, int(rng.lognormvariate(3, 1.5)) + 1) for _ in range(5000))
    filled = defaultdict(list)
    seen = Counter()
    for size, first, last, sequence, offset, each in plan_sequences(lengths, capacity):
        assert first == seen[size]
        seen[size] = last
        for i in range(last - first):
            filled[sequence + i // each].append((offset + i % each * size, size))
    assert seen == lengths
    for pieces in filled.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= capacity
    total = sum(size * n for size, n in lengths.items())
    half = sum(n for size, n in lengths.items() if 2 * size > capacity)
    assert len(filled) <= 1.02 * max(-(-total // capacity), half) + 1


@pytest.mark.parametrize("ids", [[], [0], [65_535, 7], [65_536, 7], [2**31 - 1] * 9])
def test_squeezed_ids_come_back(ids):
    assert unsqueeze(squeeze(np.array(ids, "<u4").tobytes()), len(ids)).tolist() == ids


def test_no_pieces():
    assert plan_sequences({}, 100) == []


@pytest.mark.skipif(not os.path.isfile(PATH), reason="TOKENIZER_DIR has no vocabulary")
def test_documents_come_back_from_their_sequences(spark, monkeypatch):
    monkeypatch.setattr(ranks, "ROWS_PER_CHUNK", 20)
    library = Tokenizer.from_file(PATH)
    rng = random.Random(1)
    texts = [None, "", "  two  spaces \n\n", "it's<|endoftext|> over", "Հ՘ \x1c\x85x", "naïve 日本 🎉"]
    texts += [" ".join(rng.choices(["the", "of", "Wörter", "x1", "!"], k=rng.randint(0, 90))) for _ in range(60)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(5000, "copy", 0)] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, length int")
    found = pack_documents(df, PATH, capacity=40).collect()

    sequences, pieces = defaultdict(dict), defaultdict(list)
    for r in found:
        assert r.offset not in sequences[r.sequence_id]
        sequences[r.sequence_id][r.offset] = r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
        pieces[r.doc_id].append(r)
    for places in sequences.values():
        ends = [at + size for at, size in sorted(places.items())]
        assert [0, *ends[:-1]] == sorted(places) and ends[-1] <= 40
    for doc_id, text, _ in rows[:-3]:
        expected = library.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == expected
        assert [r.length for r in own[1:]] == [40] * (len(own) - 1)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    assert len(pieces[5000]) == 3
    assert pack_documents(df.limit(0), PATH).count() == 0


@pytest.mark.skipif(not os.path.isfile(PATH), reason="TOKENIZER_DIR has no vocabulary")
def test_all_characters_split_as_in_the_library():
    with open(PATH, encoding="utf-8") as file:
        encoder = ByteEncoder(file.read())
    for low in range(0, 0x20000, 64):
        if not 0xD800 <= low < 0xE000:
            text = "  a".join(map(chr, range(low, low + 64)))
            assert encoder.encode(text) == encoder.whole(text)
