"""Find passages of benchmark items in documents, edited ones included.

A random walk maps word sequences so that few edits change few symbols: at each step
it writes the word it stands on, and a random bit of that word and step decides
whether it moves on. Two sequences that differ by an edit soon walk in step again.
Sampling a few steps of the walk gives a key that edited copies often share, and
several repetitions with other bits reach the wanted recall. A walk starts at every
word of every document, and at evenly spaced words of every item, so an edit spoils
only the keys near it. Windows as long as the item that share a key with it are then
compared word by word with the exact edit distance.

Items go to all executors in blocks of bounded size; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrank.llm.tables import free_name, stored
from fieldrank.llm.text_arrays import Texts, grams, groups, hashes, mix

#: Most edits (words added, dropped or changed) for each word of an item.
MAX_EDITS = 0.2
#: Items with fewer words are found only as they are, word for word.
MIN_WORDS = 8
#: Items with fewer words than this are common phrases rather than leaks, and are not searched for.
SHORTEST_ITEM = 3
#: Sampled steps of the walk in each repetition.
SAMPLES = ((0, 2, 5, 7), (0, 3, 4, 7), (1, 3, 5, 6), (0, 1, 4, 6))
#: An item is entered at every so many words, one of up to SHORT_WORDS words at each but the last few.
ENTRY_WORDS = 3
SHORT_WORDS = 15
LAST_WORDS = 4
#: Items in one block.
BLOCK_ITEMS = 20_000
#: Words of the windows that are compared at a time.
COMPARED_WORDS = 1 << 18

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"""!"#$%&'()*+,-./:;<=>?@[]^_`{|}~""")] = True


def word_values(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word without case and punctuation at its end, and each text's first word."""
    low = texts.lower()
    starts, ends, firsts = low.words()
    for _ in range(2):
        ends = ends - ((ends - starts > 1) & _PUNCTUATION[low.data[ends - 1]])
    return hashes(low.sums(), starts, ends), firsts


def walk(values: np.ndarray, starts: np.ndarray, repetition: int, known: list[np.ndarray] | None = None,
         ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Keys of the walks from some words: the starts that are left, their keys, and the keys after each sample.

    ``known`` holds, for each sample, which low 16 bits occur among the items' keys;
    walks that match none of them end there.
    """
    at, keys, steps = starts, np.full(len(starts), repetition + 1, np.uint64), []
    for step in range(SAMPLES[repetition][-1] + 1):
        word = values[at]
        if step in SAMPLES[repetition]:
            keys = mix(keys + word)
            steps.append(keys)
            if known is not None:
                left = np.flatnonzero(known[len(steps) - 1][keys & np.uint64(0xFFFF)])
                starts, at, keys, word = starts[left], at[left], keys[left], word[left]
        at = np.minimum(at + (word >> np.uint64(8 * repetition + step) & np.uint64(1)).astype(at.dtype), len(values) - 1)
    return starts, keys, steps


def edit_distances(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row: fewest word edits that turn the item into any stretch of the text, and where that stretch ends."""
    along = np.arange(texts.shape[1] + 1, dtype=np.int32)
    rows = np.zeros((len(texts), len(along)), np.int32)
    for words in items.T:
        new = rows + 1
        np.minimum(new[:, 1:], rows[:, :-1] + (texts != words[:, None]), out=new[:, 1:])
        rows = np.minimum.accumulate(new - along, axis=1) + along
    return rows.min(1), rows.argmin(1)


class Items:
    """The keys of some benchmark items."""

    def __init__(self, ids: list, texts: list[str], max_edits: float):
        values, firsts = word_values(Texts.of(pa.array(texts, pa.string())))
        self.ids, self.max_edits = ids, max_edits
        self.words = [values[low:high] for low, high in zip(firsts[:-1], firsts[1:], strict=True)]
        self.has = np.zeros((len(ids), 1024), bool)  # low bits of each item's words
        self.has[np.repeat(np.arange(len(ids)), np.diff(firsts)), values & np.uint64(1023)] = True
        self.keys, self.known = [], []
        for repetition, samples in enumerate(SAMPLES):
            entries, steps = [], []
            for item, words in enumerate(self.words):
                if len(words) >= MIN_WORDS:
                    starts = np.arange(len(words) - LAST_WORDS) if len(words) <= SHORT_WORDS else np.arange(
                        0, len(words) - samples[-1], ENTRY_WORDS)
                    _, keys, after = walk(words, starts, repetition)
                    entries.append(np.stack([keys, np.full(len(keys), item, np.uint64), starts.astype(np.uint64)]))
                    steps.append(np.stack(after))
            found = np.concatenate(entries, axis=1) if entries else np.empty((3, 0), np.uint64)
            self.keys.append(found[:, np.argsort(found[0])])
            known = np.zeros((len(samples), 1 << 16), bool)
            for k, keys in enumerate(np.concatenate(steps, axis=1) if steps else ()):
                known[k, keys & np.uint64(0xFFFF)] = True
            self.known.append(known)

        self.exact = {}  # by number of words: keys of the shorter items, in order, and the items
        for n in range(SHORTEST_ITEM, MIN_WORDS):
            short = np.array([k for k, words in enumerate(self.words) if len(words) == n], np.int64)
            if len(short):
                keys = np.array([grams(self.words[k], n)[0] for k in short.tolist()], np.uint64)
                self.exact[n] = np.sort(keys), short[np.argsort(keys, kind="stable")]

    def search_exactly(self, values: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """What ``search`` gives, for the items that are too short to be edited: their first place in each text."""
        for n, (own, item) in self.exact.items():
            keys = grams(values, n)
            starts = np.flatnonzero(np.isin(keys, own))
            text = np.searchsorted(firsts, starts, side="right") - 1
            inside = starts + n <= firsts[text + 1]
            met = set()
            for start, one, key in zip(starts[inside].tolist(), text[inside].tolist(), keys[starts[inside]], strict=True):
                for k in item[np.searchsorted(own, key):np.searchsorted(own, key, side="right")].tolist():
                    if (one, k) not in met:
                        met.add((one, k))
                        yield one, k, start - int(firsts[one]), n, 0

    def search(self, values: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word, words, edits) of every item that a text holds, at its best place."""
        found = []
        for repetition, (own, item, entry) in enumerate(self.keys):
            starts, keys, _ = walk(values, np.arange(len(values)), repetition, self.known[repetition])
            low, high = np.searchsorted(own, keys), np.searchsorted(own, keys, side="right")
            times = high - low
            at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            begin = np.repeat(starts, times) - entry[at].astype(np.int64)
            text = np.searchsorted(firsts, np.repeat(starts, times), side="right") - 1
            found.append(np.stack([text, item[at].astype(np.int64), begin]))
        text, item, begin = np.unique(np.concatenate(found, axis=1), axis=1)
        sizes = np.array([len(words) for words in self.words], np.int64)[item]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for size in np.unique(sizes).tolist():
            most, same = int(self.max_edits * size), np.flatnonzero(sizes == size)
            width = size + 2 * most
            for part in np.array_split(same, len(same) * width // COMPARED_WORDS + 1):
                low = begin[part] - most
                at = low[:, None] + np.arange(width)
                inside = (at >= firsts[text[part]][:, None]) & (at < firsts[text[part] + 1][:, None])
                windows = np.where(inside, values[np.clip(at, 0, len(values) - 1)], np.uint64(0))  # 0: no word
                # Each item word that stays needs a window word of its own, so most chance candidates end here.
                left = (inside & self.has[item[part][:, None], windows & np.uint64(1023)]).sum(1) >= size - most
                part, low, windows = part[left], low[left], windows[left]
                if not len(part):
                    continue
                edits, end = edit_distances(np.stack([self.words[k] for k in item[part]]), windows)
                for k in np.flatnonzero(edits <= most).tolist():
                    one = int(text[part[k]]), int(item[part[k]])
                    best[one] = min(best.get(one, (most + 1,)), (int(edits[k]), int(low[k] + end[k]) - size, size))
        for (text, item), (edits, begin, n) in best.items():
            yield text, item, max(0, begin - int(firsts[text])), n, edits


def find_leaks(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", max_edits: float = MAX_EDITS) -> DataFrame:
    """Every benchmark item that a document holds: (row's columns except text, item_id, first_word, n_words, edits).

    ``first_word`` is about where the passage starts. Items of fewer than ``MIN_WORDS``
    words are found only word for word; those that ``unsearched`` names, like documents
    without text, match nothing. Long texts are searched whole. Repeated rows each give
    their own results; without documents or items there are none.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).filter("text is not null").distinct()
    n_blocks = items.count() // BLOCK_ITEMS + 1
    if n_blocks > 1:
        items = stored(items)
    kind = documents.select(doc_id).schema[0].dataType.simpleString()
    out = None
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).collect()  # at most about BLOCK_ITEMS
        shared = documents.sparkSession.sparkContext.broadcast(([r.id for r in rows], [r.text for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = Items(*shared.value, max_edits)
            for batch in batches:
                for low, high in groups(batch.column(1)):
                    values, firsts = word_values(Texts.of(batch.column(1)[low:high]))
                    hits = [*own.search(values, firsts), *own.search_exactly(values, firsts)] if len(values) else []
                    if hits:
                        text_of, item, first, n, edits = zip(*hits, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array([low + t for t in text_of])), pa.array([own.ids[k] for k in item], pa.string()),
                             pa.array(first, pa.int64()), pa.array(n, pa.int32()), pa.array(edits, pa.int32())],
                            ["doc_id", "item_id", "first_word", "n_words", "edits"])

        part = documents.select(doc_id, text).mapInArrow(
            search, f"doc_id {kind}, item_id string, first_word bigint, n_words int, edits int")
        out = part if out is None else out.union(part)
    return out


def unsearched(benchmark: DataFrame, item_text: str = "text") -> DataFrame:
    """The benchmark items that are missing or too short to be searched for, with their columns unchanged."""
    words = F.size(F.regexp_extract_all(F.col(item_text), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    return benchmark.filter(F.coalesce(words, F.lit(0)) < SHORTEST_ITEM)


def drop_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    row = free_name(documents, "leak_row")
    keyed = documents.withColumn(row, F.xxhash64(*documents.columns))
    leaks = stored(find_leaks(keyed, benchmark, doc_id=row, text=text, **options).select(F.col("doc_id").alias(row)).distinct())
    return keyed.join(leaks, row, "left_anti").drop(row)
