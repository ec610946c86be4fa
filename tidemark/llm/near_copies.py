"""Near duplicates: documents that share most of their weighted word shingles.

A shingle is five consecutive words. It weighs its count in the document times a
factor that falls with the number of documents that have it. Improved consistent
weighted sampling draws shingles so that two documents draw the same one with a
probability equal to their weighted Jaccard similarity. Documents that agree on a
whole band of draws are compared by their texts (:mod:`tidemark.llm.homes`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import small_batches
from tidemark.llm.components import components
from tidemark.llm.hashing import RollingHash, Words, mix
from tidemark.llm.homes import Groups, compare_homes, find_homes
from tidemark.operators.scan import cut_lineage

SHINGLE_WORDS = 5
#: Draws in a band and bands in a sketch. At similarity 0.8, two pairs in 1000 agree on no band.
ROWS, BANDS = 4, 12
#: Document counts are kept by a hash of the shingle. Chance companions in a slot raise
#: all counts alike, in proportion to the corpus.
SLOTS = 1 << 16

_RANDOM = np.random.Generator(np.random.PCG64(7))
SEEDS = _RANDOM.integers(0, 1 << 32, (ROWS * BANDS, 1), np.uint32) | np.uint32(1)
#: Gamma(2, 1) draws, looked up by hash bits.
RATE = _RANDOM.gamma(2, 1, 1 << 12).astype(np.float32)
PER_RATE = 1 / RATE
LOG_GAMMA = np.log(_RANDOM.gamma(2, 1, 1 << 12)).astype(np.float32)
#: Shingles sampled at a time, so that the arrays stay in the processor's cache.
STRETCH = 1 << 10


def shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hashes of its distinct shingles, in order, and their counts.

    A text with fewer than five words is one shingle; one without words has none.
    """
    words = Words(texts, lower=True)
    rolling = RollingHash(words.hashes)
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if high - low >= SHINGLE_WORDS:
            found = rolling.every(SHINGLE_WORDS, low, high - SHINGLE_WORDS + 1)
        else:
            found = rolling.runs(np.array([low]), np.array([high]))[: high - low]
        yield np.unique(found, return_counts=True)


def slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)) % np.uint64(SLOTS)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """A weight from 1 to 2 for each slot: 2 for a shingle of one document, 1 if all have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(SLOTS, np.int64), 0
        for batch in small_batches(batches):
            n += batch.num_rows
            found = [slot(own) for own, _ in shingles(batch.column("text"))]
            if found:
                counts += np.bincount(np.concatenate(found).astype(np.int64), minlength=SLOTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.arange(SLOTS), -1)), pa.array(np.append(counts, n))], ["slot", "n"]
        )

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = rows.toArrow()  # one row for each slot, whatever the corpus
    counts = np.zeros(SLOTS + 1)
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    total = max(2.0, counts[-1])
    return (1 + np.log(total / np.clip(counts[:-1], 1, total)) / np.log(total)).astype(np.float32)


def sample(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One draw for each seed: a hash of the drawn shingle and its weight level."""
    least = np.full(len(SEEDS), np.inf, np.float32)
    drawn = np.zeros(len(SEEDS), np.uint64)
    seeds = np.arange(len(SEEDS))
    logs = np.log(weights).astype(np.float32)
    for low in range(0, len(found), STRETCH):
        part = found[low : low + STRETCH]
        h = (part >> np.uint64(32)).astype(np.uint32) * SEEDS
        h ^= h >> np.uint32(15)
        h += part.astype(np.uint32)
        h *= np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(13)
        at = h >> np.uint32(20)
        rate = RATE.take(at)
        shift = (h & np.uint32(0x3FF)).astype(np.float32)
        shift *= np.float32(1 / 1024)
        level = np.floor(logs[low : low + STRETCH] * PER_RATE.take(at) + shift)
        # the logarithm of each shingle's order value; the smallest is drawn
        value = LOG_GAMMA.take((h * np.uint32(0x85EBCA6B)) >> np.uint32(20))
        value -= rate * (level - shift + 1)
        best = value.argmin(axis=1)
        found_least = value[seeds, best]
        better = found_least < least
        least = np.where(better, found_least, least)
        here = mix(part[best] ^ level[seeds, best].astype(np.int64).view(np.uint64))
        drawn = np.where(better, here, drawn)
    return drawn


def _sketch(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, digest, bands``: a digest of the words and a key for each band."""
    tags = np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(40)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            digests, bands = [], []
            for text, (found, counts) in zip(batch.column("text").to_pylist(), shingles(batch.column("text"))):
                digests.append(hashlib.md5((text or "").encode(), usedforsecurity=False).digest())
                if not len(found):
                    bands.append([])
                    continue
                drawn = sample(found, weights[slot(found)] * counts).reshape(BANDS, ROWS)
                keys = tags
                for row in drawn.T:
                    keys = mix(keys ^ row)
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "digest", "bands"],
            )

    return docs.mapInArrow(run, "doc_id long, digest binary, bands array<long>")


def similar_texts(texts: list[str], n: int, weights: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that join all texts with a weighted Jaccard similarity of ``threshold`` or more.

    The first ``n`` are compared with the others, or with each other if there are none.
    """
    found = list(shingles(pa.array(texts, pa.string())))
    sizes = np.array([len(own) for own, _ in found])
    weighed = np.concatenate([weights[slot(own)] * counts for own, counts in found])
    _, names = np.unique(np.concatenate([own for own, _ in found]), return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    totals = np.add.reduceat(weighed, starts)
    groups = Groups(len(texts))
    own_weights = np.zeros(names.max() + 1, weighed.dtype)
    for i in range(n):
        if groups.count == 1:
            break
        # one text against all others at once: the lesser weight of each of their shingles
        own = slice(starts[i], ends[i])
        own_weights[names[own]] = weighed[own]
        first = n if n < len(texts) else i + 1
        if first < len(texts):
            rest = slice(starts[first], None)
            shared = np.add.reduceat(np.minimum(own_weights[names[rest]], weighed[rest]), starts[first:] - starts[first])
            alike = shared >= threshold * (totals[i] + totals[first:] - shared)
            for j in np.flatnonzero(alike).tolist():
                groups.join(i, first + j)
        own_weights[names[own]] = 0
    return groups.links


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of each document: those that near-duplicate links join, directly or not.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` of the class),
    ``class_size`` (rows) and ``kept`` (whether the row is the class's smallest).

    Equal texts are one node from the start, so a text that a third of all rows share costs
    no comparisons. All nodes that agree on a band are compared; the comparisons stay in
    their tasks, which return only the links that join their nodes.

    A null or blank text is like other equal texts only. Rows with a null ``doc_id``
    are classes of their own, with a null ``class_id``. Rows that repeat an id are
    one class if their texts are alike or not. An empty table gives no rows; other
    columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    weights = shingle_weights(rows)
    named = rows.filter("doc_id IS NOT NULL")
    sketches = cut_lineage(_sketch(named, weights), "sketches")
    nodes = sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = cut_lineage(sketches.select("doc_id", "digest").join(nodes, "digest").drop("digest"), "nodes")

    own = nodes.filter("doc_id = node").select("doc_id").distinct()
    keys = sketches.join(own, "doc_id", "left_semi").select(
        F.col("doc_id").alias("doc"), F.explode("bands").alias("key")
    )
    placed, pairs = find_homes(keys.distinct())
    # a blank text may share its id with another one
    texts = named.filter(F.col("text").rlike("[^ \\t-\\r]")).select(F.col("doc_id").alias("doc"), F.col("text").alias("body"))
    # always a shuffle: the documents with company grow with the corpus, so they are never broadcast
    members = cut_lineage(texts.join(placed.hint("shuffle_hash"), "doc"), "homes")
    links = compare_homes(members, pairs, lambda texts, n: similar_texts(texts, n, weights, threshold))
    found = components(links)
    classes = nodes.join(found, "node", "left").select("doc_id", F.coalesce("component", "node").alias("class_id"))
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    nameless = rows.filter("doc_id IS NULL").select(
        "doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(1).cast("long").alias("class_size")
    )
    return (
        classes.join(sizes, "class_id")
        .select("doc_id", "class_id", "class_size")
        .unionByName(nameless)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )


def near_copy_classes(spark, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
