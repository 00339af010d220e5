"""Repeated windows of words from suffix trees that are built one prefix at a time.

All suffixes that start with the same words belong to one subtree. Prefixes grow by a
word until their subtrees fit in memory, and each subtree is then built top-down,
dropping suffixes that no other one accompanies. An internal node as deep as a window
is a repeated window; its first suffix is the original, the others repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from fieldrank.llm.repeated_text import Unit, remove_repeats
from fieldrank.llm.text_arrays import Texts

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
#: Suffixes in one subtree that is built at once.
SUBTREE_SUFFIXES = 200_000


def _children(values: np.ndarray, suffixes: np.ndarray, node: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their next word with another one of their node, and the nodes they come to."""
    word = values[suffixes + depth]
    order = np.lexsort((suffixes, word, node))
    suffixes, node, word = suffixes[order], node[order], word[order]
    new = np.ones(len(node) + 1, bool)
    new[1:-1] = (node[1:] != node[:-1]) | (word[1:] != word[:-1])
    alone = new[1:] & new[:-1]
    return suffixes[~alone], np.cumsum(new[:-1])[~alone]


def subtrees(values: np.ndarray, suffixes: np.ndarray, depth: int, window: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sets of suffixes with a common prefix, and its length, each small enough to build."""
    if len(suffixes) <= SUBTREE_SUFFIXES or depth == window:
        yield depth, suffixes
        return
    suffixes, node = _children(values, suffixes, np.zeros(len(suffixes), np.int64), depth)
    cuts = np.flatnonzero(np.diff(node)) + 1
    small = []
    for part in np.split(suffixes, cuts):
        if len(part) > SUBTREE_SUFFIXES // 8:
            yield from subtrees(values, part, depth + 1, window)
        else:
            small.append(part)
            if sum(map(len, small)) > SUBTREE_SUFFIXES // 2:
                yield depth, np.concatenate(small)
                small = []
    if small:
        yield depth, np.concatenate(small)


def repeated_windows(texts: Texts, unit: Unit) -> np.ndarray:
    """First words of windows that occur earlier in the texts, in order."""
    values, _, _, firsts = unit.symbols(texts)
    last = np.repeat(firsts[1:], np.diff(firsts)) - unit.window
    suffixes = np.flatnonzero(np.arange(len(values)) <= last)
    found = [np.empty(0, np.int64)]
    for start, part in subtrees(values, suffixes, 0, unit.window):
        node = np.zeros(len(part), np.int64)
        for depth in range(start, unit.window):
            part, node = _children(values, part, node, depth)
        # children keep the order of their suffixes, so a node's first one is the earliest
        order = np.lexsort((part, node))
        part, node = part[order], node[order]
        later = np.zeros(len(part), bool)
        later[1:] = node[1:] == node[:-1]
        found.append(part[later])
    return np.sort(np.concatenate(found))


def drop_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS, **columns) -> DataFrame:
    """The documents without words covered by ``window`` words that occur earlier; see ``remove_repeats``."""
    return remove_repeats(documents, Unit(window, min(ANCHOR_WORDS, window), True), repeated_windows, **columns)
