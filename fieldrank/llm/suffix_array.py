"""Repeated byte strings from suffix arrays built by induced sorting.

A suffix is smaller or larger than the one after it (S or L type). The leftmost S
suffixes of each run (LMS) are sorted first: one induction sorts the short strings
between them, these get names, and the string of names is sorted in turn. A second
induction then puts all other suffixes in place, in time linear in the text. Whole
buckets of suffixes move at a time, as numpy arrays.

Common prefixes are computed in text order: where two neighbours in the array also
have equal bytes before them, the common prefix is one shorter than the one before,
so only the other places are compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from fieldrank.llm.repeated_text import Unit, remove_repeats
from fieldrank.llm.text_arrays import _BYTE_VALUES, Texts, mix

WINDOW_BYTES = 100
ANCHOR_BYTES = 24


def _types(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one; the last symbol is the smallest."""
    rise = np.flatnonzero(text[1:] != text[:-1])
    upward = np.append(text[rise + 1] > text[rise], True)
    return upward[np.searchsorted(rise, np.arange(len(text)))]


def _induce(text: np.ndarray, small: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the LMS suffixes in order (by whole suffix, or by LMS string)."""
    n, counts = len(text), np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    array = np.full(n, -1, np.int64)

    def put(suffixes: np.ndarray, edge: np.ndarray, step: int) -> None:
        """Append suffixes to their buckets, in order, from the front (1) or from the back (-1)."""
        symbol = text[suffixes]
        order = np.argsort(symbol, kind="stable")
        symbol = symbol[order]
        size = np.bincount(symbol, minlength=256)
        within = np.arange(len(symbol)) - (np.cumsum(size) - size)[symbol]
        array[edge[symbol] + step * within] = suffixes[order]
        edge += step * size

    tails = ends - 1
    put(ordered[::-1], tails, -1)
    first_small = tails + 1
    heads = ends - counts
    for symbol in np.flatnonzero(counts):  # L suffixes, from small to large
        at = ends[symbol] - counts[symbol]
        while at < heads[symbol]:
            part, at = array[at:heads[symbol]], heads[symbol]
            before = part[part > 0] - 1
            put(before[~small[before]], heads, 1)
        part = array[first_small[symbol]:ends[symbol]]
        before = part[part > 0] - 1
        put(before[~small[before]], heads, 1)
    tails = ends - 1
    for symbol in np.flatnonzero(counts)[::-1]:  # S suffixes, from large to small
        at = ends[symbol] - 1
        while at > tails[symbol]:
            part, at = array[tails[symbol] + 1:at + 1][::-1], tails[symbol]
            before = part[part > 0] - 1
            put(before[small[before]], tails, -1)
        part = array[ends[symbol] - counts[symbol]:heads[symbol]][::-1]
        before = part[part > 0] - 1
        put(before[small[before]], tails, -1)
    return array


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, doubling the compared length each time."""
    rank, step = names, 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-step or None] = rank[step:] + 1 if step < len(rank) else 0
        key = rank * (len(rank) + 2) + ahead
        order = np.argsort(key, kind="stable")
        new = np.ones(len(key), bool)
        new[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix, in order, of bytes that end with their only smallest symbol or a run of it."""
    text = np.append(text.astype(np.int64) + 1, 0)  # an end smaller than all
    small = _types(text)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    by_string = _induce(text, small, starts)
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    by_string = by_string[is_start[by_string]]
    size = np.diff(np.append(starts, len(text) - 1)) + 1
    sums = np.zeros(len(text) + 1, np.uint64)
    weight = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(text) - 1, 0x9E3779B97F4A7C15, np.uint64)))
    back = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(text) - 1, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64)))
    np.cumsum(_BYTE_VALUES[text % 256] * weight, out=sums[1:])
    value = mix((sums[starts + size] - sums[starts]) * back[starts] + size.astype(np.uint64))
    place = np.searchsorted(starts, by_string)
    new = np.ones(len(place), bool)
    new[1:] = value[place][1:] != value[place][:-1]
    names = np.empty(len(place), np.int64)
    names[place] = np.cumsum(new) - 1
    ordered = place if new.all() else _sort_names(names)
    return _induce(text, small, starts[ordered])[1:]


def common_prefixes(text: np.ndarray, array: np.ndarray, left: np.ndarray) -> np.ndarray:
    """For every suffix, by its start, the bytes it shares with the one before it in the array, within ``left``."""
    before = np.full(len(text), -1, np.int64)
    before[array[1:]] = array[:-1]
    at = np.arange(len(text))
    inner = (at > 0) & (before > 0)
    compare = ~inner
    compare[inner] = text[at[inner] - 1] != text[before[inner] - 1]
    compare |= np.append(True, left[1:] != left[:-1] - 1)  # a new piece starts
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.zeros(len(text) + 1, np.uint64)
    for k in range(8):
        eight[:-1] |= padded[k:k + len(text)].astype(np.uint64) << np.uint64(8 * k)
    shared = np.zeros(len(text), np.int64)
    going = np.flatnonzero(compare & (before >= 0))
    done = 0
    while len(going):
        other = eight[np.minimum(going + done, len(text))] ^ eight[np.minimum(before[going] + done, len(text))]
        low = other & (~other + np.uint64(1))  # its lowest set bit tells the first byte that differs
        equal = np.where(other == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        shared[going] += equal
        done += 8
        going = going[(equal == 8) & (left[going] > done)]
    last = np.maximum.accumulate(np.where(compare, at, 0))
    return np.minimum(np.maximum(shared[last] - (at - last), 0), left)


def repeated_windows(texts: Texts, unit: Unit) -> np.ndarray:
    """First bytes of windows that occur earlier in the texts, in order."""
    sizes = np.diff(texts.offsets)
    at = np.arange(len(texts.data)) + np.repeat(np.arange(len(texts)), sizes)
    text = np.zeros(len(texts.data) + len(texts), np.uint8)  # a zero ends each text
    text[at] = texts.data + 1  # which leaves zero to the ends; UTF-8 has no byte 255
    left = np.zeros(len(text), np.int64)
    left[at] = np.repeat(texts.offsets[1:], sizes) - np.arange(len(texts.data))
    array = suffix_array(text)
    same = common_prefixes(text, array, left)[array] >= unit.window
    full = np.flatnonzero(same)
    if not len(full):
        return full
    member = same.copy()
    member[full - 1] = True
    members = np.flatnonzero(member)
    begin = np.flatnonzero(~same[members])
    earliest = np.minimum.reduceat(array[members], begin)
    later = np.ones(len(text), bool)
    later[earliest] = False
    found = np.sort(array[members])
    found = found[later[found]]
    return found - (np.searchsorted(texts.offsets + np.arange(len(texts) + 1), found, side="right") - 1)


def drop_repeated_bytes(documents: DataFrame, window: int = WINDOW_BYTES, **columns) -> DataFrame:
    """The documents without bytes covered by ``window`` bytes that occur earlier; see ``remove_repeats``."""
    return remove_repeats(documents, Unit(window, min(ANCHOR_BYTES, window), False), repeated_windows, **columns)
