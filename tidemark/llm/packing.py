"""Pack tokenised documents into training sequences of one length.

Which document goes where depends only on lengths, and there are at most
``capacity`` different ones. So the plan is made from a count of pieces for each
length, whose size never grows with the corpus, and Spark deals the pieces to the
planned places by their rank among pieces of the same length.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tidemark.llm.blocks import small_batches
from tidemark.llm.ranks import with_rank
from tidemark.llm.tokens import UNSETTLED, byte_letters
from tidemark.operators.scan import cut_lineage

#: The split pattern of this family of byte-level vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Ids are written once and shuffled once before they reach their sequence.
CODEC = pa.Codec("zstd", compression_level=3)

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


class ByteEncoder:
    """Token ids of texts as little-endian bytes, for a byte-level vocabulary file.

    The ids are those of the tokenizers library. The file's own encoder is slow, so it
    only gets texts with special tokens or with characters that Unicode versions class
    differently; a faster one built from the same vocabulary encodes the others.
    """

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        added = self.library.get_added_tokens_decoder().values()
        self.special = regex.compile("|".join(regex.escape(t.content) for t in added) or r"(?!)")
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocab = json.loads(spec)["model"]["vocab"]
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocab.items()}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if UNSETTLED.search(text) or self.special.search(text):
            return self.whole(text)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


def squeeze(ids: bytes) -> bytes:
    """Ids as they travel: a byte for the width of each id (2 where all fit, else 4), then compressed."""
    numbers = np.frombuffer(ids, "<u4")
    width = 2 if numbers.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + CODEC.compress(numbers.astype(f"<u{width}").tobytes(), asbytes=True)


def unsqueeze(squeezed: bytes, length: int) -> np.ndarray:
    """The ``length`` ids that :func:`squeeze` packed."""
    width = squeezed[0]
    return np.frombuffer(CODEC.decompress(squeezed[1:], width * length), f"<u{width}").astype(np.int32)


def cut_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Token pieces of at most ``capacity`` ids, each document closed by ``end_id``.

    A longer document is cut into full pieces behind a first one that may be shorter.
    Returns ``doc_id, piece, start, length, ids_crc32, ids``. The ids are compressed, as
    they are written and shuffled before they reach their sequence.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(spec)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                ids = encoder.encode(text or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (low, high) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[4 * low : 4 * high]
                    kept = squeeze(own) if with_ids else None
                    rows.append((doc_id, piece, low, high - low, zlib.crc32(own), kept))
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, PIECE_SCHEMA)


def _spell_out(pieces: DataFrame) -> DataFrame:
    """The same pieces with their ids as numbers."""
    at = pieces.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            packed = zip(batch.column("ids").to_pylist(), batch.column("length").to_pylist())
            ids = [unsqueeze(own, n) for own, n in packed]
            yield batch.set_column(at, "ids", pa.array(ids, pa.list_(pa.int32())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(run, schema.replace("`ids` binary", "`ids` array<int>"))


class _Bins:
    """Bins of equal content are one entry: contents, and how many such bins there are."""

    def __init__(self):
        self.gaps: list[int] = []
        self.by_gap: dict[int, list[tuple[tuple, int]]] = defaultdict(list)

    def add(self, gap: int, content: tuple, bins: int) -> None:
        if bins:
            if not self.by_gap[gap]:
                insort(self.gaps, gap)
            self.by_gap[gap].append((content, bins))

    def take(self, least: int) -> tuple[int, tuple, int] | None:
        """The entry with the smallest gap of at least ``least``."""
        at = bisect_left(self.gaps, least)
        if at == len(self.gaps):
            return None
        gap = self.gaps[at]
        content, bins = self.by_gap[gap].pop()
        if not self.by_gap[gap]:
            self.gaps.pop(at)
        return gap, content, bins


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces of each length go, from the number of pieces of each length.

    Pieces above a third of the capacity fit at most twice in a sequence: the largest
    left takes the largest partner that still fits. Each shorter length, in falling
    order, then fills the smallest gap that can hold it.

    Returns ``(length, first, last, sequence, offset, each)``: pieces ranked from
    ``first`` to before ``last`` go to consecutive sequences from ``sequence`` on,
    ``each`` in a row, from ``offset``.
    """
    left = {size: n for size, n in counts.items() if n}
    bins = _Bins()
    large = sorted(size for size in left if 3 * size > capacity)
    while large:
        size = large[-1]
        at = bisect_left(large, capacity - size + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner == size:
            pairs = left[size] // 2
            bins.add(capacity - 2 * size, ((size, 2),), pairs)
            bins.add(capacity - size, ((size, 1),), left[size] % 2)
            left[size] = 0
        elif partner is None:
            bins.add(capacity - size, ((size, 1),), left[size])
            left[size] = 0
        else:
            pairs = min(left[size], left[partner])
            bins.add(capacity - size - partner, ((size, 1), (partner, 1)), pairs)
            left[size] -= pairs
            left[partner] -= pairs
        large = [s for s in large if left[s]]

    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        n = left[size]
        while n:
            gap, content, same = bins.take(size) or (capacity, (), math.inf)
            each = gap // size
            full = min(same, n // each)
            bins.add(gap - each * size, (*content, (size, each)), full)
            n -= full * each
            rest = n if full < same else 0
            if rest and rest < each:
                bins.add(gap - rest * size, (*content, (size, rest)), 1)
                full, n = full + 1, 0
            if same != math.inf:
                bins.add(gap, content, same - full)

    places = []
    used: dict[int, int] = defaultdict(int)
    sequence = 0
    for gap in sorted(bins.by_gap):
        for content, same in bins.by_gap[gap]:
            offset = 0
            for size, each in content:
                places.append((size, used[size], used[size] + each * same, sequence, offset, each))
                used[size] += each * same
                offset += each * size
            sequence += same
    return places


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Put all documents into as few sequences of at most ``capacity`` tokens as it can.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), ``ids`` (null without ``with_ids``), ``sequence_id`` and
    ``offset``, its place there. Every sequence is filled without gaps from 0.

    A null text counts as empty and gives one piece with just the end token. Repeated
    rows are packed as often as they occur. An empty table gives no rows; other
    columns are ignored.
    """
    pieces = cut_lineage(cut_documents(docs, vocabulary, capacity, end_id, with_ids), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = T.StructType(
        [T.StructField(n, T.LongType()) for n in ("length", "first", "last", "sequence", "at", "each")]
    )
    # at most a few places for each of ``capacity`` lengths, for any corpus
    places = F.broadcast(pieces.sparkSession.createDataFrame(plan_sequences(counts, capacity), schema))
    ranked = with_rank(pieces, ["length"], sum(counts.values())).alias("p")
    here = (F.col("p.length") == places["length"]) & F.col("rank").between(places["first"], places["last"] - 1)
    within = F.col("rank") - F.col("first")
    placed = ranked.join(places, here).select(
        "doc_id",
        "piece",
        "start",
        F.col("p.length").alias("length"),
        "ids_crc32",
        "ids",
        (F.col("sequence") + F.floor(within / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + within % F.col("each") * F.col("p.length")).cast("long").alias("offset"),
    )
    return _spell_out(placed) if with_ids else placed.withColumn("ids", F.lit(None).cast("array<int>"))


def training_sequences(spark, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, vocabulary, with_ids=False).drop("ids")
