"""Vectorised word splitting and hashing of UTF-8 text columns.

Tasks get their rows as Arrow batches. The text of many documents is one
contiguous byte buffer there, so words are found and hashed with a few numpy
passes over the buffer instead of a Python loop over words. Batches are worked
on in slices of bounded size; a single document larger than a slice gets a
slice of its own.

A word's hash is a polynomial over a random value per byte, kept in 64 bits.
Two different words or windows share a hash with a probability of about 2^-64.
Operators that act on equality use two independent hashes or compare the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 15
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_STEPS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags of the byte values (0-255) that separate words, from inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words are runs of anything but the space and the control characters 9 to 13.
WHITESPACE = separators((0x20, 0x20), (0x09, 0x0D))


def lower_ascii() -> np.ndarray:
    """Byte map that lower-cases A-Z and leaves every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def _byte_values() -> np.ndarray:
    """A random odd 64-bit number for each byte value."""
    return np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (64-bit finaliser)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class Words:
    """Words of a slice of documents, in order.

    ``start`` and ``end`` are byte positions in ``data``; ``first`` has one more
    entry than there are documents: words first[i] to first[i+1] belong to
    document i. ``hash`` holds one unsigned 64-bit hash per word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray,
                 fold: np.ndarray | None = None, hashed: bool = True):
        self.data = data if fold is None else fold[data]
        n = len(data)
        gap = np.ones(n + 1, dtype=bool)
        np.take(breaks, self.data, out=gap[:n])
        inside = ~gap[:n]
        begins = inside.copy()
        begins[1:] &= gap[:n - 1]
        ends = inside & gap[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        if len(edges):  # two documents may touch without a separator
            begins[edges] = inside[edges]
            ends[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.hash = self._hashes() if hashed else None

    def _hashes(self) -> np.ndarray:
        out = np.empty(len(self.start), dtype=np.uint64)
        if not len(out):
            return out
        # Blocks of whole words: at least one word each, else up to _BLOCK bytes.
        cuts = [0]
        while cuts[-1] < len(out):
            reach = int(self.start[cuts[-1]]) + _BLOCK
            cuts.append(max(cuts[-1] + 1, int(np.searchsorted(self.end, reach, side="right"))))
        size = max(int(self.end[high - 1] - self.start[low]) for low, high in zip(cuts, cuts[1:]))
        values, powers = _byte_values(), _powers(int(_STEP), size)
        inverse = _powers(pow(int(_STEP), -1, 1 << 64), size)
        for low, high in zip(cuts, cuts[1:]):
            base, stop = int(self.start[low]), int(self.end[high - 1])
            sums = np.zeros(stop - base + 1, dtype=np.uint64)
            np.cumsum(values[self.data[base:stop]] * powers[:stop - base], out=sums[1:])
            starts, ends = self.start[low:high] - base, self.end[low:high] - base
            # Divide by the power at the word's start, so its place doesn't matter.
            out[low:high] = mix((sums[ends] - sums[starts]) * inverse[starts])
        return out

    def windows(self, length: int, kind: int = 0) -> np.ndarray:
        """Hash of the ``length`` words from each word on; windows may cross documents."""
        n = max(0, len(self.hash) - length + 1)
        step, out = np.uint64(_WINDOW_STEPS[kind]), np.zeros(n, dtype=np.uint64)
        for i in range(length):
            out *= step
            out += self.hash[i:i + n]
        return mix(out)

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, side="right") - 1


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(where, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the text of each holds about ``size`` bytes at most."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_buffer(batch.column(text))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return h.view(np.int64)
