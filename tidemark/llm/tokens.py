"""Byte-pair encoding by dynamic programming, and the way back to text.

The usual way merges pairs again and again. Here the last token of every prefix of a
word is found from left to right instead. An automaton lists the vocabulary entries
that end at a position. Of these, exactly one can follow the last token of the prefix
before it: the one where encoding both together gives just those two. The tokens are
then read off backwards.
"""

from __future__ import annotations

import json
import math
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.blocks import small_batches

WORD_END = "</w>"
#: Words remembered by one task; the memory is emptied when it is full.
REMEMBERED = 500_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves, the others for the code points
    from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


#: Characters outside these old ranges may be letters in one Unicode version and not yet
#: in another, so texts with them are split by the tokenizers library itself.
UNSETTLED = regex.compile(
    "[^\\u0000-\\u052f\\u1e00-\\u206f\\u3000-\\u30ff\\u4e00-\\u9fa5\\uac00-\\ud7a3\\U0001f300-\\U0001f64f]"
)


class WordEncoder:
    """Encodes texts as a word-level BPE vocabulary file of the tokenizers library says.

    It supports files with an end-of-word suffix that lower-case the text and split it
    by one pattern.
    """

    def __init__(self, spec: str):
        told = json.loads(spec)
        self.library = Tokenizer.from_str(spec)
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.vocab: dict[str, int] = told["model"]["vocab"]
        self.names = {i: t for t, i in chain(self.vocab.items(), self.special.items())}
        split = next(
            p["pattern"]["Regex"] for p in told["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"
        )
        self.split = regex.compile(split)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()
        self.words: dict[str, tuple[int, ...]] = {}
        self.fits: dict[tuple[int, int], bool] = {}

        # how each token came about: its two parts and when they were merged
        self.merged: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(told["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = self.vocab[left], self.vocab[right]
            self.merged[a, b] = rank
            parts[self.vocab[left + right]] = (a, b, rank)
        self.right_edge = {t: self._edge(t, parts, 1) for t in self.vocab.values()}
        self.left_edge = {t: self._edge(t, parts, 0) for t in self.vocab.values()}

        self.matches = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            # the end of a word is one more letter, which no text has
            shape = token[: -len(WORD_END)] + "\n" if token.endswith(WORD_END) else token
            self.matches.add_word(shape, (i, len(shape)))
        self.matches.make_automaton()

    @staticmethod
    def _edge(token: int, parts: dict, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of ``token``, each with the merge that ended it."""
        edge = [(token, math.inf)]
        while token in parts:
            rank = parts[token][2]
            token = parts[token][side]
            edge.append((token, rank))
        return edge[::-1]

    def follows(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` and ``b`` together are encoded as just a, b."""
        known = self.fits.get((a, b))
        if known is None:
            known = self.fits[a, b] = self._follows(self.right_edge[a], self.left_edge[b])
        return known

    def _follows(self, left: list, right: list) -> bool:
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            rank = self.merged.get((x, y))
            # of equal merges the leftmost comes first
            if rank is not None and rank < x_ends and rank <= y_ends:
                return False
            if x_ends == y_ends == math.inf:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def word(self, word: str) -> tuple[int, ...]:
        """The ids of one word."""
        return self.spell("".join([self.letters[b] for b in word.encode()]))

    def spell(self, letters: str) -> tuple[int, ...]:
        """The ids of one word, given as the letters of its bytes."""
        text = letters + "\n"
        last: list[int | None] = [None] * (len(text) + 1)
        size = [0] * (len(text) + 1)
        for end, (token, length) in self.matches.iter(text):
            end += 1
            start = end - length
            if last[end] is None and (
                start == 0 or (last[start] is not None and self.follows(last[start], token))
            ):
                last[end], size[end] = token, length
        ids = []
        at = len(text)
        while at:
            ids.append(last[at])
            at -= size[at]
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.cut.split(text):
            if part in self.special:
                ids.append(self.special[part])
                continue
            if UNSETTLED.search(part):
                part = self.library.normalizer.normalize_str(part)
                for letters, _ in self.library.pre_tokenizer.pre_tokenize_str(part):
                    ids.extend(self.spell(letters))
                continue
            # lower() has a rule of its own for a sigma that ends a word
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words = self.split.findall(part)
            known = self.words
            for w in words:
                if w not in known:
                    if len(known) >= REMEMBERED:
                        known.clear()
                        self.fits.clear()
                        known.update((x, self.word(x)) for x in set(words))
                    known[w] = self.word(w)
            ids.extend(chain.from_iterable(map(known.__getitem__, words)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids``, joined by spaces, as a file without a decoder asks for."""
        return " ".join(map(self.names.__getitem__, ids))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The token ids of every whole text, and the text decoded from them.

    ``vocabulary`` is the path of a vocabulary file, read once and sent to the tasks.
    Each task remembers the words it has encoded.

    Returns ``doc_id``, ``ids`` and ``decoded``, one row per input row. A null text
    counts as empty and has no ids; other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(spec)
        for part in small_batches(batches):
            ids = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(map(encoder.decode, ids), pa.string()),
                ],
                ["doc_id", "ids", "decoded"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def token_digests(spark, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
