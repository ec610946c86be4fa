"""Language-model scores: how probable each text is under what the corpus teaches.

Four models predict each word. One knows how often it occurs in the training texts,
and one how often in those of the same kind: texts that begin with the same common
word, and so mostly share their language. One reads the whole text letter by letter: several
bit predictors, each with its own hashed context of the letters and words before, are mixed in
the logistic domain by weights that a gate selects. Counts and weights learn online while the
training texts are read. One remembers the words of the text so far. Their
shares adapt along each text, so that a text's own vocabulary soon counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import blocks as B
from tidemark.llm.hashing import BYTE_CODES, RollingHash, Words, mix
from tidemark.operators.scan import cut_lineage

#: The end of a text counts as a word of its own.
END = np.uint64(0x5851F42D4C957F2D)
#: Stands for all words together.
EVERY = np.uint64(0x14057B7EF767814F)
#: The bits of a key that hold the word, and the largest share in an answer.
WORD = np.uint64(0xFFFFFFFFFFFF0000)
SHARE = 0xFFFF
#: Bytes of text in a block; scoring holds several figures for each word.
BLOCK_BYTES = 2 << 20
#: Bytes of text scored at a time, after a first document of any length.
SCORED_BYTES = 1 << 19
#: The first words of a text, of which the commonest tells its kind.
OPENING = 16
#: Each predictor keeps 16 counts, one for each value of half a letter, by a hash of its context.
LINE_BITS = 14
#: Letters that each of the first predictors sees, as far back as the word before. The last two see
#: the beginning of the word, and that with the word before it.
ORDERS = (2, 4)
PREDICTORS = len(ORDERS) + 2
#: A gate for each bit of a letter, at the first to the fourth and later letters.
GATES = 32
#: Pairs of words read between two updates of the weights.
STRETCH = 4096
#: Letters read between two updates of the predictors' odds, which come sooner at first.
SETTLED = 1 << 19
#: Pairs of words whose spelling a task remembers, so that other texts needn't spell them again.
REMEMBERED = 1 << 21
#: Rows in which a task hands on its counts.
PARTS = 64
PART = ["part", "size", "sums"]
#: Words of a text between two updates of the shares.
SEGMENT = 64
#: Where a text begins, the shares of the corpus's words, its kind's words, its own
#: earlier words and spelling, and how many words' worth of evidence they stand for.
SHARES = np.array([0.15, 0.7, 0.07, 0.08])
EVIDENCE = 20.0


class Pairs:
    """The distinct pairs of a word and the one before it in its text; an empty word ends a text.

    Letter predictors see no further back, so all places of a pair are read at once.
    ``hashes`` tell the pairs apart, ``times`` counts them, and ``index`` has the pair of each token.
    """

    def __init__(self, words: Words):
        ends = words.bounds[1:]
        hashes = np.insert(words.hashes, ends, END)
        starts, stops = np.insert(words.starts, ends, 0), np.insert(words.stops, ends, 0)
        last = np.roll(hashes, 1)
        last[words.bounds[:-1] + np.arange(len(ends))] = 0
        pair = mix(hashes + last * np.uint64(3))
        self.hashes, self.first, self.index, self.times = np.unique(
            pair, return_index=True, return_inverse=True, return_counts=True
        )
        first = self.first
        self.data, self.starts, self.stops, self.last = words.data, starts[first], stops[first], last[first]
        # the end of the word before, its last letter in the lowest byte but one, behind a space
        at, data = np.maximum(0, first - 1), np.append(words.data, np.uint8(0))
        sizes = np.where(self.last != 0, stops[at] - starts[at], -1)
        self.tail = np.where(sizes >= 0, np.uint64(0x20), np.uint64(0))
        for k in range(1, max(ORDERS)):
            letter = np.where(sizes >= k, data[stops[at] - k], np.uint8(0)).astype(np.uint64)
            self.tail |= letter << np.uint64(8 * k)

    def letters(self, at: np.ndarray) -> Letters:
        return Letters(self.data, self.starts[at], self.stops[at], self.last[at], self.tail[at])


class Letters:
    """The letters of words, each closed by a space, with their contexts.

    ``last`` is the hash of the word before each, and ``tail`` its last letters; without them every
    word begins a text. Letters
    stand in four groups: first, second, third and later letters of their words. A gate
    serves one group, so that its weights apply to a whole stretch at once.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        last: np.ndarray | None = None,
        tail: np.ndarray | None = None,
    ):
        sizes = stops - starts + 1
        ends = np.cumsum(sizes)
        self.begins = ends - sizes
        self.word = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(self.word)) - self.begins[self.word]
        source = np.minimum(starts[self.word] + place, max(0, len(data) - 1))
        letters = data[source] if len(data) else np.zeros(len(source), np.uint8)
        letters[ends - 1] = 0x20
        last = np.zeros(len(sizes), np.uint64) if last is None else last
        tail = np.zeros(len(sizes), np.uint64) if tail is None else tail

        before = np.zeros(len(letters), np.uint64)
        for k in range(1, max(ORDERS) + 1):
            before[k:] |= letters[:-k].astype(np.uint64) << np.uint64(8 * (k - 1))
        for k in range(max(ORDERS)):
            own = sizes > k
            at = self.begins[own] + k
            before[at] = before[at] & np.uint64((1 << 8 * k) - 1) | tail[own] << np.uint64(8 * k)
        prefix = RollingHash(BYTE_CODES[letters]).runs(self.begins[self.word], np.arange(len(letters)))
        contexts = [before & np.uint64((1 << 8 * order) - 1) for order in ORDERS]
        contexts += [prefix, prefix + last[self.word] * np.uint64(3)]

        group = np.minimum(place, 3).astype(np.uint8)
        self.order = np.argsort(group, kind="stable")
        self.groups = [slice(*np.searchsorted(group[self.order], [k, k + 1])) for k in range(4)]
        self.letters = letters[self.order]
        self.halves = [(self.letters >> 4).astype(np.int64), (self.letters & 15).astype(np.int64)]
        upper = self.halves[0].astype(np.uint64) + np.uint64(1)
        self.lines: list[list[np.ndarray]] = [[], []]
        for context in contexts:
            spread = (context[self.order] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            spread ^= spread >> np.uint64(32)
            for lines, known in zip(self.lines, (np.uint64(0), upper)):
                h = (spread + known) * np.uint64(0xC4CEB9FE1A85EC53)
                lines.append((h >> np.uint64(64 - LINE_BITS) << np.uint64(4)).view(np.int64))

    def bits(self) -> Iterator[tuple[np.ndarray, list[np.ndarray], list[tuple[int, slice]]]]:
        """For each of 8 bits: its value, every predictor's slot, and each gate with its letters."""
        for j in range(8):
            half, lines = self.halves[j // 4], self.lines[j // 4]
            depth = j % 4
            node = (half >> (4 - depth)) + ((1 << depth) - 1)
            gates = [(8 * k + j, group) for k, group in enumerate(self.groups)]
            yield (half >> (3 - depth)) & 1, [line + node for line in lines], gates

    def counted(self) -> list[np.ndarray]:
        """For each predictor, the counts that these letters raise."""
        return [np.concatenate([a + self.halves[0], b + self.halves[1]]) for a, b in zip(*self.lines)]


def stretched(counts: np.ndarray) -> np.ndarray:
    """The log odds of a 1 for each predictor and slot, from the counts of half letters.

    The 15 slots of a line are the nodes of a binary tree over its 16 counts.
    """
    odds = np.zeros((len(counts), 1 << LINE_BITS, 16), np.float32)
    ones = counts.reshape(len(counts), -1, 16)
    for depth in (3, 2, 1, 0):
        low, high = ones[..., 0::2], ones[..., 1::2]
        odds[..., (1 << depth) - 1 : (2 << depth) - 1] = np.log((high + 0.4) / (low + 0.4))
        ones = low + high
    return odds.reshape(len(counts), -1)


def mixed(odds: np.ndarray, weights: np.ndarray, slots: list[np.ndarray], gates: list[tuple[int, slice]]):
    """The predictors' log odds, and the probability of a 1 that the gates' weights give."""
    inputs = np.empty((len(odds), len(slots[0])), odds.dtype)
    for table, at, own in zip(odds, slots, inputs):
        table.take(at, mode="clip", out=own)
    chance = np.empty(inputs.shape[1], odds.dtype)
    for gate, group in gates:
        np.matmul(weights[gate], inputs[:, group], out=chance[group])
    np.clip(chance, -15, 15, out=chance)
    np.negative(chance, out=chance)
    np.exp(chance, out=chance)
    chance += 1
    return inputs, np.reciprocal(chance, out=chance)


def spelled(letters: Letters, odds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The log10 probability of spelling each word."""
    if not len(letters.order):
        return np.zeros(0)
    chance = np.ones(len(letters.order))
    for bit, slots, gates in letters.bits():
        _, p = mixed(odds, weights, slots, gates)
        chance *= np.where(bit == 1, p, 1 - p)
    total = np.empty(len(chance))
    total[letters.order] = np.log10(chance)
    return np.add.reduceat(total, letters.begins)


class Speller:
    """Counts and mixing weights, learned from texts in the order they are read."""

    def __init__(self):
        self.counts = np.zeros((PREDICTORS, 16 << LINE_BITS), np.float32)
        self.weights = np.full((GATES, PREDICTORS), 0.35, np.float32)
        self.odds = stretched(self.counts)
        self.waiting: list[tuple[list[np.ndarray], np.ndarray]] = []
        self.read_letters = self.settled = 0

    def settle(self) -> None:
        """Let the predictors know all letters read so far."""
        if not self.waiting:
            return
        for i in range(PREDICTORS):
            at = np.concatenate([slots[i] for slots, _ in self.waiting])
            times = np.concatenate([times for _, times in self.waiting])
            self.counts[i] += np.bincount(at, times, self.counts.shape[1])
        self.waiting, self.settled = [], self.read_letters
        self.odds = stretched(self.counts)

    def learn(self, letters: Letters, times: np.ndarray, rate: float = 0.5) -> None:
        """Predict the letters of words that occur so many times, then learn from them."""
        times = times.astype(np.float32)[letters.word][letters.order]
        totals = [max(1, times[group].sum()) for group in letters.groups]
        for bit, slots, gates in letters.bits():
            inputs, p = mixed(self.odds, self.weights, slots, gates)
            error = (bit.astype(np.float32) - p) * times
            for (gate, group), total in zip(gates, totals):
                self.weights[gate] += np.float32(rate / total) * (inputs[:, group] @ error[group])
        self.waiting.append((letters.counted(), np.tile(times, 2)))
        self.read_letters += len(times)
        if self.read_letters - self.settled >= min(SETTLED, self.settled):
            self.settle()

    def read(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> None:
        """Learn from words that each stand alone."""
        for low in range(0, len(starts), STRETCH):
            at = slice(low, low + STRETCH)
            self.learn(Letters(data, starts[at], stops[at]), np.ones(len(starts[at])))
        self.settle()

    def read_texts(self, words: Words) -> None:
        """Learn from whole texts: each pair of words where it first stands, as often as it occurs."""
        pairs = Pairs(words)
        order = np.argsort(pairs.first)
        for at in np.split(order, range(STRETCH, len(order), STRETCH)):
            self.learn(pairs.letters(at), pairs.times[at])


class Remembered:
    """A figure for each word that a task has met, found by the word's hash."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.hashes, self.figures = np.empty(0, np.uint64), np.empty(0)

    def unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes are new."""
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[at] != hashes

    def add(self, hashes: np.ndarray, figures: np.ndarray) -> None:
        """Remember new, distinct hashes in order."""
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.figures = np.insert(self.hashes, at, hashes), np.insert(self.figures, at, figures)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The figures of hashes that are all known."""
        return self.figures[np.searchsorted(self.hashes, hashes)]


def _train_spelling(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The log odds and weights learned from the whole of all training texts.

    Each task reads its own texts. Counts are added up, and weights averaged by letters read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller()
        for row in B.block_rows(batches):
            docs = B.unpack(row["docs"])
            words = Words(docs.filter(pc.invert(docs.column("held_out"))).column("text"), lower=True)
            speller.read_texts(words)
        speller.settle()
        weights = np.append(speller.weights.ravel(), 1).astype(np.float32) * np.float32(speller.read_letters)
        parts = [*np.split(speller.counts.ravel(), PARTS), weights]
        packed = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts]
        sizes = [part.nbytes for part in parts]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(sizes), pa.array(packed)], PART)

    def add(table: pa.Table) -> pa.Table:
        total = 0.0
        for size, own in zip(table.column("size").to_pylist(), table.column("sums")):
            total = total + np.frombuffer(pa.decompress(own.as_py(), size, "zstd"), np.float32).astype(np.float64)
        summed = pa.array([total.astype(np.float32).tobytes()])
        return pa.table([table.column("part")[:1], pa.array([4 * len(total)]), summed], PART)

    schema = "part int, size long, sums binary"
    # the tables have one size, whatever the corpus
    found = blocks.mapInArrow(run, schema).groupBy("part").applyInArrow(add, schema).collect()
    sums = [np.frombuffer(r["sums"], np.float32) for r in sorted(found, key=lambda r: r["part"])]
    fresh = Speller()
    if not sums or not sums[-1][-1]:
        return fresh.odds, fresh.weights
    odds = stretched(np.concatenate(sums[:-1]).reshape(fresh.counts.shape))
    return odds, (sums[-1][:-1] / sums[-1][-1]).reshape(fresh.weights.shape)


def kinds(words: Words) -> np.ndarray:
    """For each text, the hash of its opening's commonest word, the shortest of equals."""
    texts = len(words.bounds) - 1
    doc = np.repeat(np.arange(texts), np.diff(words.bounds))
    near = np.flatnonzero(np.arange(len(doc)) - words.bounds[doc] < OPENING)
    near = near[np.lexsort((words.hashes[near], doc[near]))]
    doc, word, length = doc[near], words.hashes[near], (words.stops - words.starts)[near]
    kind = np.zeros(texts, np.uint64)
    if len(near):
        first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (word[1:] != word[:-1])]))
        count = np.diff(np.append(first, len(near)))
        first = first[np.lexsort((word[first], length[first], -count, doc[first]))]
        best = first[np.flatnonzero(np.diff(doc[first], prepend=-1))]
        kind[doc[best]] = word[best]
    return kind


def _keys(word: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """A key for a word in texts of a kind: 48 bits of the word's hash, then 16 of the kind's."""
    return (word & WORD) | (mix(kind) >> np.uint64(48))


def _own_counts(words: Words, held_out: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Every distinct key of a block in order, with its count in the block's training texts."""
    training = (~held_out.to_numpy()).astype(np.int64)
    sizes, kind = np.diff(words.bounds), kinds(words)
    ends, every = _keys(np.full(len(kind), END), kind), _keys(np.full(len(kind), EVERY), kind)
    keys = np.concatenate([_keys(words.hashes, np.repeat(kind, sizes)), ends, every])
    return B.combine(keys, np.concatenate([np.repeat(training, sizes), training, training * (sizes + 1)]), np.add)


def _ask_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    docs = B.unpack(row["docs"])
    return _own_counts(Words(docs.column("text"), lower=True), docs.column("held_out"))


def _firsts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group of equal keys begins, and its size."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return first, np.diff(np.append(first, len(keys)))


def _answers(keys: np.ndarray, vals: np.ndarray) -> np.ndarray:
    """For each key in order: the word's count, and the kind's share of it in the last 16 bits."""
    if not len(keys):
        return vals
    first, sizes = _firsts(keys)
    in_kind = np.repeat(np.add.reduceat(vals, first), sizes)
    first, sizes = _firsts(keys & WORD)
    total = np.repeat(np.add.reduceat(vals, first), sizes)
    share = in_kind / np.maximum(1, total) * SHARE
    # rounded so that a kind's words never add up to more than all of it
    share = np.where((keys & WORD) == (EVERY & WORD), np.ceil(share), np.floor(share)).astype(np.int64)
    return total << 16 | share


def _settle_counts(keys, vals, owner):
    """Answer the words that more than one block has; a block knows its other words itself.

    To owner -1 go all training tokens, with the number of known words as the key.
    """
    order = np.argsort(keys)
    keys, vals, owner = keys[order], vals[order], owner[order]
    answers = _answers(keys, vals)
    first, sizes = _firsts(keys & WORD)
    send = np.repeat(np.minimum.reduceat(owner, first) < np.maximum.reduceat(owner, first), sizes)
    words = (answers[first] >> 16)[(keys[first] & WORD) != (EVERY & WORD)]
    return (
        np.append(keys[send], np.uint64(np.count_nonzero(words))),
        np.append(answers[send], words.sum()),
        np.append(owner[send], -1),
    )


def _counts(keys: np.ndarray, known: np.ndarray, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's count in all training texts, and in those of its kind."""
    found = answers[np.searchsorted(known, keys)]
    total = found >> 16
    return total, total * ((found & SHARE) / SHARE)


def _corpus_size(answers: DataFrame) -> tuple[int, int]:
    """Training tokens and distinct training words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = sum(int(np.frombuffer(v.as_py(), np.int64)[0]) for v in batch.column("vals"))
            v = sum(int(np.frombuffer(k.as_py(), np.uint64)[0]) for k in batch.column("keys"))
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([v])], ["n", "v"])

    sums = answers.filter("block = -1").mapInArrow(run, "n long, v long").agg(F.sum("n"), F.sum("v")).first()
    return sums[0] or 0, sums[1] or 0


def adaptive_score(models: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The log10 probability of each text, from each token's probability under each model.

    The models' shares of a text follow how well they did on its earlier segments.
    """
    sizes = np.diff(bounds)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    segment = (np.arange(len(doc)) - bounds[doc]) // SEGMENT
    order = np.argsort(segment, kind="stable")
    cuts = np.flatnonzero(np.diff(segment[order], prepend=-1))
    merits = np.tile(SHARES[:, None] * EVIDENCE, len(sizes))
    score = np.zeros(len(sizes))
    for at in np.split(order, cuts[1:]):
        # the texts of a segment stand in order, so its work follows their number
        first = np.flatnonzero(np.diff(doc[at], prepend=-1))
        own = doc[at[first]]
        shares = merits[:, own] / merits[:, own].sum(axis=0)
        parts = models[:, at] * np.repeat(shares, np.diff(np.append(first, len(at))), axis=1)
        whole = parts.sum(axis=0)
        score[own] += np.add.reduceat(np.log10(whole), first)
        merits[:, own] += np.add.reduceat(parts / whole, first, axis=1)
    return score


def stretches_of_texts(table: pa.Table) -> Iterator[pa.Table]:
    """All rows in order, about ``SCORED_BYTES`` of text at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(table.column("text")), 0).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // SCORED_BYTES, prepend=0))
    for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), table.num_rows]):
        if low < high:
            yield table.slice(low, high - low)


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every text with a model of the texts whose ``held_out`` is false.

    Words are the stretches between spaces, tabs and line ends, with A-Z in lower
    case; the end of a text is one token more. Returns one row per input row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training texts
    have), ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    frequencies), ``score`` (under the mixed model) and ``bits_per_byte`` of it.

    A null text counts as empty: its only token is its end. A null ``held_out`` counts
    as true. Repeated rows are scored, and learned from, as often as they occur.
    Without training texts all words are spelled. An empty table gives no rows; other
    columns are ignored.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(F.col("held_out"), F.lit(True)).alias("held_out"),
    )
    packed = B.pack(rows, block_bytes=BLOCK_BYTES)
    odds, weights = _train_spelling(packed.rows)
    answers = cut_lineage(B.answer(B.ask(packed.rows, packed.buckets, _ask_counts), _settle_counts), "counts")
    n, v = _corpus_size(answers)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = Remembered()
        for row in B.block_rows(batches):
            table = B.unpack(row["docs"])
            known, own = _own_counts(Words(table.column("text"), lower=True), table.column("held_out"))
            totals = _answers(known, own)
            told, answers = B.read_answers(row["answers"])
            totals[np.searchsorted(known, told)] = answers
            for part in stretches_of_texts(table):
                yield scored(part, remembered, known, totals)

    def scored(table: pa.Table, remembered: Remembered, known: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        words = Words(table.column("text"), lower=True)
        _, index = np.unique(words.hashes, return_inverse=True)
        pairs = Pairs(words)
        if len(remembered.hashes) > REMEMBERED:
            remembered.forget()
        new = np.flatnonzero(remembered.unknown(pairs.hashes))
        figures = np.empty(len(new))
        for at in np.split(np.arange(len(new)), range(STRETCH, len(new), STRETCH)):
            figures[at] = spelled(pairs.letters(new[at]), odds, weights)
        remembered.add(pairs.hashes[new], figures)
        spell = remembered.of(pairs.hashes)[pairs.index]

        # the tokens of all texts, each text closed by its end
        ends = words.bounds[1:]
        tokens = np.insert(index, ends, len(index))
        bounds = words.bounds + np.arange(len(words.bounds))
        doc = np.repeat(np.arange(table.num_rows), np.diff(bounds))
        place = np.arange(len(tokens)) - bounds[doc]
        same = doc * (len(index) + 1) + tokens
        order = np.argsort(same, kind="stable")
        begins = np.flatnonzero(np.diff(same[order], prepend=-1))
        earlier = np.empty(len(tokens), np.int64)
        earlier[order] = np.arange(len(tokens)) - np.repeat(begins, np.diff(np.append(begins, len(tokens))))

        kind = kinds(words)
        c, in_kind = _counts(_keys(np.insert(words.hashes, ends, END), kind[doc]), known, totals)
        _, of_kind = _counts(_keys(np.full(len(kind), EVERY), kind), known, totals)

        # a model that knows nothing yet says what the corpus says
        corpus = c / max(1, n)
        kind = np.where(place < OPENING, corpus, in_kind / np.maximum(1, of_kind)[doc])
        text = np.where(place == 0, corpus, earlier / np.maximum(1, place))
        # a long word that only its letters predict may be less probable than a double can tell
        lift = np.where(corpus + kind + text > 0, 0, np.maximum(0, -200 - spell))
        models = np.stack([corpus, kind, text, 10.0 ** (spell + lift)])
        scores = adaptive_score(models, bounds) - np.add.reduceat(lift, bounds[:-1])
        base = np.add.reduceat(np.log10((c + 0.5) / (n + 0.5 * (v + 1))), bounds[:-1])
        size = np.maximum(1, np.diff(words.offsets))
        return pa.RecordBatch.from_arrays(
            [
                table.column("doc_id").combine_chunks(),
                table.column("held_out").combine_chunks(),
                pa.array(np.diff(bounds), pa.int64()),
                pa.array(np.add.reduceat((c > 0).astype(np.int64), bounds[:-1])),
                pa.array(np.full(table.num_rows, n), pa.int64()),
                pa.array(base),
                pa.array(scores),
                pa.array(-scores * np.log2(10) / size),
            ],
            [f.split()[0] for f in SCHEMA.split(", ")],
        )

    # blocks are large rows, so few of them go to Python at a time
    scores = B.with_answers(packed.rows, answers).mapInArrow(score, SCHEMA)
    return cut_lineage(scores, "scores", batch_bytes=BLOCK_BYTES)


SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, bits_per_byte double"
)


def document_scores(spark, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them, picked by id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_documents(docs.withColumn("held_out", held_out))
