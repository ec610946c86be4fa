"""Vectorised 64-bit hashes of bytes, words and runs of them."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: A random 64-bit code for each byte value.
BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 64, 256, np.uint64)

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Bytes hashed at a time, so that the arrays in use stay in the processor's cache.
STRETCH = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=4)
def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Hashes of any run ``codes[i:j]``, equal for equal runs wherever they stand."""

    def __init__(self, codes: np.ndarray):
        # lengths are rounded up, so that slices share the powers
        room = (len(codes) >> 16) + 1 << 16
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(BASE, room)[: len(codes)], out=self._sums[1:])
        self._back = powers(INVERSE, room)

    def every(self, length: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Hashes of ``codes[i:i+length]`` for i from ``start`` to before ``stop``."""
        stop = len(self._sums) - length if stop is None else stop
        if stop <= start:
            return np.empty(0, np.uint64)
        runs = self._sums[start + length : stop + length] - self._sums[start:stop]
        return mix(runs * self._back[start:stop])

    def runs(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self._sums[stops] - self._sums[starts]) * self._back[starts])


def text_bytes(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and the offset where each begins (and the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Words:
    """The words of many texts: where each stands, its hash, and the words of each text."""

    def __init__(self, texts: pa.ChunkedArray | pa.Array, lower: bool = False):
        self.data, self.offsets = text_bytes(texts)
        data = self.data
        if lower:
            data = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
            self.data = data
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~WHITE[data]
        # a word also ends where its text ends
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges] = inside[edges + 1]
        last[edges - 1] = inside[edges]
        self.starts = np.flatnonzero(first)
        self.stops = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = np.empty(len(self.starts), np.uint64)
        cuts = np.searchsorted(self.starts, np.arange(0, len(data) + STRETCH, STRETCH))
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if i < j:
                low, high = self.starts[i], self.stops[j - 1]
                rolling = RollingHash(BYTE_CODES[data[low:high]])
                self.hashes[i:j] = rolling.runs(self.starts[i:j] - low, self.stops[i:j] - low)
