"""Words of a column of texts as 64-bit hashes, computed on whole Arrow batches.

A word is a run of letters, digits and non-ASCII characters; ASCII case is
ignored.  Nothing is decoded: the hashes come from prefix sums over the
UTF-8 bytes, so a text of any length costs a few array operations per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; bounds a task's arrays to about 50 MB.
SLICE_BYTES = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = np.arange(256, dtype=np.uint64)
_BYTE[65:91] += np.uint64(32)
_CODE = mix(_BYTE + np.uint64(1))
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        _powers = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, b, np.uint64))]) for b in (_BASE, inverse))
    return _powers


@dataclass
class Words:
    """Words of several texts: text ``i`` has ``hashes[first[i]:first[i + 1]]``.

    ``start`` and ``end`` are byte offsets within the word's own text.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _byte_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any run of bytes follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * _power_tables(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def stem_hashes(texts: pa.Array, words: Words, lengths: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, which words are longer than so many bytes, and the hashes of their beginnings."""
    data, offsets = text_bytes(texts)
    sums, down = _byte_sums(data), _power_tables(len(data) + 1)[1]
    start = words.start + np.repeat(offsets[:-1], np.diff(words.first))
    for length in lengths:
        longer = np.flatnonzero(words.end - words.start > length)
        at = start[longer]
        yield longer, mix(((sums[at + length] - sums[at]) * down[at]) ^ _BASE)


def split_words(texts: pa.Array) -> Words:
    """Hash the words of every text; a null text has none."""
    data, offsets = text_bytes(texts)
    n = len(data)
    solid = _IN_WORD[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    joined = solid[1:] & solid[:-1] & ~edge[1:n]
    start = np.flatnonzero(solid & ~np.concatenate([[False], joined])[:n])
    end = np.flatnonzero(solid & ~np.concatenate([joined, [False]])[:n]) + 1
    sums = _byte_sums(data)
    hashes = mix((sums[end] - sums[start]) * _power_tables(n + 1)[1][start])
    first = np.searchsorted(start, offsets)
    base = np.repeat(offsets[:-1], np.diff(first))
    return Words(hashes, start - base, end - base, first)


def shingle_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words and the first run of each text.

    A text with fewer words, but at least one, has a single run of all of them.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    last = np.repeat(words.first[1:], runs)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        total = mix(total * _BASE + np.where(at + k < last, padded[at + k], np.uint64(k)))
    return total, first


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` of text; a longer text gets its own."""
    texts = batch.column(column).cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def _sliding(values: np.ndarray, width: int, take) -> np.ndarray:
    """``take`` (minimum or maximum) over every run of ``width`` values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = take(out[:-step], out[step:])
        have += step
    return out


def winnow(hashes: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every ``window`` neighbouring ones within a text.

    Two texts that share ``window`` neighbouring hashes so share a chosen one.
    A text with fewer hashes has one window.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    lengths = np.diff(first)
    gaps = np.arange(len(lengths)) * (window - 1)
    padded = np.full(len(hashes) + len(lengths) * (window - 1), np.iinfo(np.uint64).max, np.uint64)
    at = np.arange(len(hashes)) + np.repeat(gaps, lengths)
    padded[at] = hashes
    lows = _sliding(padded, window, np.minimum)
    begins = np.arange(len(hashes)) - np.repeat(first[:-1], lengths)
    whole = (begins == 0) | (begins + window <= np.repeat(lengths, lengths))
    valid = np.zeros(len(padded) + window - 1, np.uint64)
    valid[at[whole] + window - 1] = lows[at[whole]]
    return np.flatnonzero(_sliding(valid, window, np.maximum)[at] == hashes)
