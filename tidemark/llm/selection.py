"""Quality classifier: draw documents by how likely a target model finds them.

Two generative models count hashed n-grams by the texts that have them: one the target
texts, one all texts. A document's importance is the ratio of its probabilities under the
two, without the document's own part in either. Counts of few texts say little, so each
n-gram's ratio is first moved towards 1 by its standard error. Documents are drawn in proportion to it, without replacement, by taking the largest
values of log importance plus Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import small_batches
from tidemark.llm.hashing import RollingHash, Words
from tidemark.operators.scan import cut_lineage

#: Counts are kept by n-gram hash; the models' size never grows with the corpus.
SLOTS = 1 << 20
#: Labelled target documents whose ids are sent to every task.
MOST_TARGETS = 1_000_000


def _slots(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slots of each text's n-grams of 1 to ``n`` words, the text, and how often it has them."""
    words = Words(texts)
    rolling = RollingHash(words.hashes)
    slots, docs = [], []
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    for size in range(1, n + 1):
        start = np.flatnonzero(np.arange(len(ends)) + size <= ends)
        slots.append((rolling.runs(start, start + size) % np.uint64(SLOTS)).astype(np.int64))
        docs.append(owner[start])
    found, counts = np.unique(np.concatenate(docs) * SLOTS + np.concatenate(slots), return_counts=True)
    return found % SLOTS, found // SLOTS, counts


def _with_targets(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Mark the target documents, up to ``MOST_TARGETS`` of them, chosen by hash."""
    known = targets.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    share = max(1, -(-known.count() // MOST_TARGETS))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).withColumn("is_target", F.lit(True))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    return rows.withColumn("is_target", F.coalesce("is_target", F.lit(False)))


def importance_model(rows: DataFrame, n: int, doubt: float, smoothing: float = 0.5) -> np.ndarray:
    """For each slot, the log ratio of its probability in the target texts and in all texts,
    reduced by ``doubt`` standard errors: first for other texts, then for target texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros((2, SLOTS), np.int64), np.zeros(2, np.int64)
        for part in small_batches(batches, 1000):
            slots, owner, _ = _slots(part.column("text"), n)
            wanted = part.column("is_target").to_numpy(zero_copy_only=False).astype(bool)
            counts[0] += np.bincount(slots, minlength=SLOTS)
            counts[1] += np.bincount(slots[wanted[owner]], minlength=SLOTS)
            texts += [len(wanted), wanted.sum()]
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(used, SLOTS).astype(np.int32)),
                pa.array(np.append(counts[0, used], texts[0])),
                pa.array(np.append(counts[1, used], texts[1])),
            ],
            ["slot", "whole", "target"],
        )

    found = (
        rows.select("text", "is_target")
        .mapInArrow(count, "slot int, whole long, target long")
        .groupBy("slot")
        .agg(F.sum("whole").alias("whole"), F.sum("target").alias("target"))
        .toArrow()  # one row for each slot at most
    )
    counts = np.zeros((2, SLOTS + 1))
    counts[:, found.column("slot").to_numpy()] = [found.column(c).to_numpy() for c in ("whole", "target")]
    (*_, texts), (*_, targets) = counts
    whole, target = counts[:, :-1]
    ratios = []
    for own in (0, 1):
        seen = np.maximum(0, target - own) + smoothing
        expected = np.maximum(0, whole - 1) * (targets / max(1, texts)) + smoothing
        ratio, error = np.log(seen / expected), np.sqrt(1 / seen + 1 / expected)
        ratios.append(np.sign(ratio) * np.maximum(0, np.abs(ratio) - doubt * error))
    return np.stack(ratios).astype(np.float32)


def _largest(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``draw``, found by counting, without a global sort."""
    low, high = scored.agg(F.min("draw"), F.max("draw")).first()
    above = 0
    while above < k and high - low > 1e-9 * max(1.0, abs(low), abs(high)):
        width = (high - low) / 1000
        part = F.least(F.floor((F.col("draw") - low) / width), F.lit(999)).cast("int")
        inside = scored.filter((F.col("draw") >= low) & (F.col("draw") <= high))
        counts = sorted(((r["part"], r["count"]) for r in inside.groupBy(part.alias("part")).count().collect()))
        while counts and above + counts[-1][1] <= k:
            at, n = counts.pop()
            above += n
            high = low + at * width
        if not counts or above == k:
            break
        low, high = low + counts[-1][0] * width, low + (counts[-1][0] + 1) * width
    return scored.withColumn("kept", F.col("draw") >= high)


def importance_sample(
    docs: DataFrame,
    targets: DataFrame,
    n: int = 1,
    lowest: float = -1.0,
    noise: float = 0.1,
    doubt: float = 1.5,
) -> DataFrame:
    """Draw the documents that could come from the source of the target texts.

    As many are drawn as have a log importance above ``lowest``: clean texts score
    near or above zero, and a text of junk or with words that target texts avoid
    falls far below. ``noise`` scales the Gumbel noise, which decides between
    documents near the edge; it comes from a hash of the id, so a draw can be repeated.

    Returns ``doc_id``, ``log_importance``, ``draw`` and ``kept``, one row per input row.

    A null text counts as empty, and an empty text has importance 1. Repeated rows get
    the same result. Without any target, nothing is known and all rows stay. An empty
    table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = _with_targets(rows, targets)
    ratios = importance_model(rows, n, doubt)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches, 1000):
            slots, owner, times = _slots(part.column("text"), n)
            own = part.column("is_target").to_numpy(zero_copy_only=False).astype(np.int64)
            total = np.bincount(owner, ratios[own[owner], slots] * times, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(total)], ["doc_id", "log_importance"])

    scored = rows.mapInArrow(score, "doc_id long, log_importance double")
    uniform = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    scored = scored.withColumn("draw", F.col("log_importance") - noise * F.log(-F.log(uniform)))
    scored = cut_lineage(scored, "scored")
    k = scored.filter(F.col("log_importance") > lowest).count()
    if not k:
        return scored.withColumn("kept", F.lit(False))
    return _largest(scored, k)


def target_documents(spark, data_dir: str) -> DataFrame:
    """The documents labelled as good and not toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1 AND toxic = 0").select("doc_id")


def likely_good_documents(spark, data_dir: str) -> DataFrame:
    """Which documents are like those labelled as good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return importance_sample(docs, target_documents(spark, data_dir))
