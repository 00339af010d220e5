"""A minimal perfect hash for arrays of 64-bit keys, as a few bit arrays.

Every level hashes the keys that are left into as many bits as there are keys. A bit
that exactly one key hits belongs to that key; the others go on to the next level.
A key's index is the number of set bits before its own, so n keys get the indices 0
to n-1 and cost about three bits each.
"""

from __future__ import annotations

import numpy as np

from fieldrank.llm.text_arrays import mix


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0xA0761D6478BD642F % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level sizes, and all levels' bits one after the other, for distinct keys."""
    sizes, bits = [], []
    while len(keys):
        size = len(keys) if len(keys) > 1 else 1
        at = _place(keys, len(sizes), size)
        own = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(own)
        keys = keys[~own[at]]
    return np.array(sizes, np.int64), np.concatenate(bits) if bits else np.empty(0, bool)


def lookup(sizes: np.ndarray, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key; -1, or another key's index, for a key that is not in the set."""
    out = np.full(len(keys), -1, np.int64)
    before = np.cumsum(bits) - bits
    left, start = np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = start + _place(keys[left], level, size)
        found = bits[at]
        out[left[found]] = before[at[found]]
        left, start = left[~found], start + size
    return out
