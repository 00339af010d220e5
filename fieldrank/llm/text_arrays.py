"""Numpy views of Arrow text columns: bytes, words and rolling hashes of whole batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Null texts read as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Texts are worked on in groups of about this many bytes (a longer text alone), which bounds a task's memory.
GROUP_BYTES = 512 << 10

_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PRIME = (1 << 31) - 1
_PRIME_BASE = 1_131_470_749


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs get unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    return _powers(base, max(GROUP_BYTES, 1 << max(n - 1, 1).bit_length()))[:n]


@cache
def _prime_powers(base: int, size: int) -> np.ndarray:
    out, factor = np.ones(1, np.uint64), base
    while len(out) < size:
        out = np.concatenate([out, out * np.uint64(factor) % np.uint64(_PRIME)])
        factor = factor * factor % _PRIME
    return out


def prime_powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo the prime."""
    return _prime_powers(base, max(GROUP_BYTES, 1 << max(n - 1, 1).bit_length()))[:n]


class Texts:
    """The bytes of some consecutive texts and where each text starts and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        """Views of a string or binary column, without copying its bytes."""
        if texts.null_count:
            texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
        wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
        _, ends, data = texts.buffers()
        if not len(texts) or ends is None:
            return cls(np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
        offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        return cls(data[offsets[0]:offsets[-1]], offsets - offsets[0])

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the index of each text's first word (one more at the end)."""
        inside = ~_SPACE[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets < len(self.data))]
        starts[edges] = inside[edges]
        edges = self.offsets[self.offsets > 0] - 1
        ends[edges] = inside[edges]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every line (an empty text has one), and the index of each text's first line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([self.offsets[1:], breaks])
        owner = np.concatenate([np.arange(len(self)), np.searchsorted(self.offsets, breaks, side="right") - 1])
        # a text's first start is its own offset and its last end its own end
        return (starts[np.lexsort((starts, owner))], ends[np.lexsort((ends, owner))],
                np.searchsorted(np.sort(owner), np.arange(len(self) + 1)))

    def sums(self) -> np.ndarray:
        """Running polynomial sums of the bytes, from which ``hashes`` takes any piece's hash."""
        return running_sums(_BYTE_VALUES[self.data])

    def letter_sums(self) -> np.ndarray:
        """Running sums of scrambled bytes whatever their order, for a second, independent check of equal hashes."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data], out=out[1:])
        return out


def running_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums of scrambled values, from which ``hashes`` takes the hash of any run of them.

    One row counts modulo 2**64, the other modulo a prime: patterns of two letters can
    make the first equal for different texts, whatever its base, but not both.
    """
    out = np.zeros((2, len(values) + 1), np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=out[0, 1:])
    small = ((values ^ (values >> np.uint64(33))) & np.uint64(_PRIME)) * prime_powers(_PRIME_BASE, len(values))
    np.cumsum((small & np.uint64(_PRIME)) + (small >> np.uint64(31)), out=out[1, 1:])
    return out


def hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the pieces from starts to ends; equal bytes have equal hashes wherever they stand."""
    n, prime = sums.shape[1], np.uint64(_PRIME)
    wide = (sums[0, ends] - sums[0, starts]) * powers(_BASE_INVERSE, n)[starts] + (ends - starts).astype(np.uint64)
    small = (sums[1, ends] - sums[1, starts]) % prime * prime_powers(pow(_PRIME_BASE, -1, _PRIME), n)[starts] % prime
    return mix(wide + small * np.uint64(_BASE))


def run_hashes(sums: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive values, at a cost that does not depend on n; good for choosing, not for telling equal runs."""
    wide = sums[0]
    return mix((wide[n:] - wide[:-n]) * powers(_BASE_INVERSE, len(wide))[:max(0, len(wide) - n)] + np.uint64(n))


def grams(values: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive values (len(values) - n + 1 of them)."""
    size = max(0, len(values) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += values[k:k + size]
    return mix(out)


def grams_at(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """What ``grams`` holds at some positions."""
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += values[at + k]
    return mix(out)


def groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts together hold at most ``limit`` bytes, or one longer text."""
    offsets = Texts.of(texts).offsets
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, high
        low = high


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    more, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    more[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return more, later


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one range from starts to ends."""
    depth = np.bincount(starts, minlength=size + 1)[:size + 1] - np.bincount(ends, minlength=size + 1)[:size + 1]
    return np.cumsum(depth[:size]) > 0


def per_text(marks: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of marks between consecutive firsts, as int64."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return total[firsts[1:]] - total[firsts[:-1]]
