"""Documents that share nearly all their word shingles, found with signature trees.

Two documents link when the Jaccard similarity of their shingle sets reaches a limit.
No such pair is missed:

1. Shingles are put in one order for all documents, the rarest first. Two sets that are
   alike enough share a shingle among the first few of each. Most documents have only
   shingles of their own there, and are done.
2. The others gather by those first shingles (:mod:`tidemark.llm.homes`).
3. Two homes are compared by their signature trees. A node holds the bitmaps of its
   documents' shingles, combined by OR, and the range of their set sizes. Going down
   both trees at once, a pair of nodes is left out when even the largest possible overlap
   is too small. Sets are compared one by one only where single documents are left.

Equal sets are one node from the start. The result names the groups that links form, so
documents that are already joined are not compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import blocks as B
from tidemark.llm.components import components
from tidemark.llm.hashing import RollingHash, Words
from tidemark.llm.homes import Groups, compare_homes, find_homes
from tidemark.operators.scan import cut_lineage

#: Shingles with smaller hashes come first in the order, and only they are counted.
COUNTED = np.uint64(1 << 63)
#: Children of a tree node, and pairs of nodes tested at a time.
FAN_OUT, PAIRS = 8, 1 << 13

SETS = "doc_id long, digest binary, n_shingles long, firsts array<long>, hashes binary"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of ``size`` words."""
    words = Words(texts, lower=True)
    rolling = RollingHash(words.hashes)
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if high - low >= size:
            yield np.unique(rolling.every(size, low, high - size + 1))
        else:
            yield rolling.runs(np.array([low]), np.array([high]))[: high - low]


def _count_shared(keys: np.ndarray, vals: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tell each block which of its shingles several documents have, and how many."""
    order = np.argsort(keys)
    keys, vals, owner = keys[order], vals[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    total = np.repeat(np.add.reduceat(vals, first), np.diff(np.append(first, len(keys))))
    shared = total > 1
    return keys[shared], total[shared], owner[shared]


def first_shingles(found: np.ndarray, shared: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a set that a set alike enough may share first.

    A set of ``n`` that shares ``percent`` of a union shares all but ``n - percent * n`` of
    its own. So it shares one of the first ``n - percent * n + 1`` in any common order.
    Those that no other document has are left out.
    """
    need = (100 - percent) * len(found) // 100 + 1
    half = int(np.searchsorted(found, COUNTED))
    at = np.minimum(np.searchsorted(shared, found[:half]), max(0, len(shared) - 1))
    common = np.flatnonzero(shared[at] == found[:half]) if len(shared) else np.empty(0, np.int64)
    need -= half - len(common)
    if need <= 0:
        return found[:0]
    order = np.argsort(counts[at[common]], kind="stable")
    return np.concatenate([found[common[order]], found[half:]])[:need]


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``SETS``: each document's set by digest, and its first shingles if others have them.

    ``hashes`` is the whole set, for documents with such first shingles only.
    """
    packed = B.pack(docs)

    def distinct(row: dict) -> tuple[np.ndarray, np.ndarray]:
        found = [s[: np.searchsorted(s, COUNTED)] for s in shingle_sets(B.unpack(row["docs"]).column("text"), size)]
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        return keys, counts.astype(np.int64)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in B.block_rows(batches):
            table = B.unpack(row["docs"])
            shared, counts = B.read_answers(row["answers"])
            digests, sizes, firsts, hashes = [], [], [], []
            for found in shingle_sets(table.column("text"), size):
                first = first_shingles(found, shared, counts, percent)
                digests.append(hashlib.md5(found.tobytes(), usedforsecurity=False).digest())
                sizes.append(len(found))
                firsts.append(first.view(np.int64))
                hashes.append(found.tobytes() if len(first) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    table.column("doc_id").combine_chunks(),
                    pa.array(digests, pa.binary()),
                    pa.array(sizes, pa.int64()),
                    pa.array(firsts, pa.list_(pa.int64())),
                    pa.array(hashes, pa.binary()),
                ],
                ["doc_id", "digest", "n_shingles", "firsts", "hashes"],
            )

    answers = B.answer(B.ask(packed.rows, packed.buckets, distinct), _count_shared)
    return cut_lineage(B.with_answers(packed.rows, answers).mapInArrow(order, SETS), "sets")


class SignatureTree:
    """Sets in order of size, under nodes with combined bitmaps and size ranges.

    ``levels`` go from single sets to the top. Each has the nodes' bitmaps, smallest and
    largest set sizes, and the most shingles that share a bit with another of their set.
    """

    def __init__(self, sets: list[np.ndarray], bits: int):
        self.order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        sizes = np.array([len(sets[i]) for i in self.order], np.int64)
        maps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, i in enumerate(self.order):
            at = sets[i] & np.uint64(bits - 1)
            np.bitwise_or.at(maps[row], (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
        hidden = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(maps) > FAN_OUT:
            first = np.arange(0, len(maps), FAN_OUT)
            maps = np.bitwise_or.reduceat(maps, first)
            _, low, high, hidden = self.levels[-1]
            self.levels.append(
                (maps, np.minimum.reduceat(low, first), np.maximum.reduceat(high, first), np.maximum.reduceat(hidden, first))
            )


def _may_link(a: tuple, b: tuple, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether any set under node ``i`` may be alike enough to one under node ``j``."""
    (maps_a, low_a, high_a, hidden_a), (maps_b, low_b, high_b, hidden_b) = a, b
    sized = (100 * high_a[i] >= percent * low_b[j]) & (100 * high_b[j] >= percent * low_a[i])
    keep = np.flatnonzero(sized)
    for low in range(0, len(keep), PAIRS):
        at = keep[low : low + PAIRS]
        p, q = i[at], j[at]
        overlap = np.bitwise_count(maps_a[p] & maps_b[q]).sum(axis=1, dtype=np.int64)
        overlap += np.minimum(hidden_a[p], hidden_b[q])
        sized[at] = (100 + percent) * overlap >= percent * (low_a[p] + low_b[q])
    return sized


def candidate_pairs(a: SignatureTree, b: SignatureTree, percent: int) -> Iterator[tuple[int, int]]:
    """Go down both trees at once; yield the pairs of sets whose bitmaps allow a link."""
    height = max(len(a.levels), len(b.levels)) - 1
    top_a, top_b = (t.levels[min(height, len(t.levels) - 1)] for t in (a, b))
    i, j = (x.ravel() for x in np.meshgrid(np.arange(len(top_a[0])), np.arange(len(top_b[0])), indexing="ij"))
    for level in range(height, -1, -1):
        level_a, level_b = (t.levels[min(level, len(t.levels) - 1)] for t in (a, b))
        if a is b:
            ordered = i <= j if level else i < j
            i, j = i[ordered], j[ordered]
        linked = _may_link(level_a, level_b, i, j, percent)
        i, j = i[linked], j[linked]
        if level:
            # the lower of two trees waits at its top until the other has come down to it
            for side, tree in ((0, a), (1, b)):
                if level < len(tree.levels):
                    n = len(tree.levels[level - 1][0])
                    near, far = (i, j) if side == 0 else (j, i)
                    near = (near[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                    far = np.repeat(far, FAN_OUT)[near < n]
                    near = near[near < n]
                    i, j = (near, far) if side == 0 else (far, near)
    yield from zip((a.order[k] for k in i.tolist()), (b.order[k] for k in j.tolist()))


def linked_sets(sets: list[np.ndarray], n: int, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which are alike enough.

    The first ``n`` are compared with the others, or with each other if there are none. A
    pair that other links join already isn't compared.
    """
    bits = 1 << max(10, (2 * max(map(len, sets))).bit_length())
    first = SignatureTree(sets[:n], bits)
    second = SignatureTree(sets[n:], bits) if n < len(sets) else first
    groups = Groups(len(sets))
    for i, j in candidate_pairs(first, second, percent):
        j += n if second is not first else 0
        if groups.find(i) == groups.find(j):
            continue
        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            groups.join(i, j)
    return groups.links


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: digests of sets that are alike enough, as many as join each group."""
    placed, pairs = find_homes(sets.select(F.col("digest").alias("doc"), F.explode("firsts").alias("key")))
    bodies = sets.select(F.col("digest").alias("doc"), F.col("hashes").alias("body"))
    members = cut_lineage(placed.join(bodies, "doc"), "homes")

    def link(bodies: list[bytes], n: int) -> list[tuple[int, int]]:
        return linked_sets([np.frombuffer(body, np.uint64) for body in bodies], n, percent)

    return compare_homes(members, pairs, link)


def similar_documents(docs: DataFrame, percent: int = 85, shingle_words: int = 4) -> DataFrame:
    """The group of each document: those that links join, directly or not.

    A document's set holds its distinct shingles of ``shingle_words`` words, with A-Z
    lower-cased. A text with fewer words is one shingle. Two documents link when their
    sets share at least ``percent`` of their union.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest ``doc_id`` of its group.

    A null or blank text has an empty set and is linked with nothing, not even its like.
    Rows with equal sets are one group, whatever their ids; rows that repeat an id are
    judged one by one. A null id is never the smallest, so a group without other ids has
    a null ``component_id``. An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = _sets(rows, shingle_words, percent)
    whole = sets.filter("n_shingles > 0")
    least = whole.groupBy("digest").agg(F.min("doc_id").alias("least"))
    candidates = whole.filter("hashes IS NOT NULL").groupBy("digest").agg(
        F.first("firsts").alias("firsts"), F.first("hashes").alias("hashes")
    )
    found = components(_links(cut_lineage(candidates, "candidates"), percent))
    named = least.join(found.withColumnRenamed("node", "digest"), "digest", "left")
    named = cut_lineage(named.select("digest", "least", F.coalesce("component", "digest").alias("component")), "named")
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("digest", "component_id")
    lone = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return whole.join(named, "digest").select("doc_id", "n_shingles", "component_id").unionByName(lone)


def similar_document_groups(spark, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
