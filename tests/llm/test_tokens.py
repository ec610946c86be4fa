"""The encoder against the tokenizers library, on built and on random texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tidemark.llm.tokens import WordEncoder, encode_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="TOKENIZER_DIR has no vocabulary")

TEXTS = [
    "",
    " \t\n",
    "It's the 21st; they'll say WE'RE done!!! aaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "ΑΣ Σ İstanbul ǅ ﬁ é Å \x1c\x85 　x",
    "a<|endoftext|>b <|startoftext|><|endoftext|>",
    "日本語のテキスト 🎉🎉 ‍﻿ ñandú",
    "abababababab" * 50,
    "\x00\x01 _ __ ___",
]


def test_every_text_is_encoded_and_decoded_as_the_library_does():
    library = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    rng = random.Random(4)
    letters = "aaabcdeinnorsttt' .1\néñ😀ß"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(500)]
    texts += ["".join(rng.choices("ainthe", k=rng.randint(1, 60))) for _ in range(2000)]
    # one text for each stretch of code points, to compare how characters are split
    texts += [" a".join(map(chr, range(i, i + 64))) for i in range(0, 0xD800, 64)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == expected, text[:80]
        assert encoder.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_documents(spark):
    library = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame(
        [(1, "Some words"), (2, None), (None, "words"), (1, "Some words")], "doc_id long, text string"
    )
    found = encode_documents(docs.selectExpr("*", "'x' AS ids"), PATH).collect()
    assert len(found) == 4
    for row in found:
        text = {1: "Some words", 2: "", None: "words"}[row.doc_id]
        assert row.ids == library.encode(text, add_special_tokens=False).ids
    assert encode_documents(docs.limit(0), PATH).count() == 0
