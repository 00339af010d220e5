"""Suffix arrays, suffix trees and repeat removal against brute-force versions."""

import re

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from fieldrank.llm import repeated_text, suffix_array, suffix_tree
from fieldrank.llm.repeated_text import Unit
from fieldrank.llm.text_arrays import Texts
from tests.llm.rows import odd_documents, words


@pytest.mark.parametrize("seed", range(40))
def test_suffix_array_and_prefixes(seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(1, 3 + seed % 5 * 20, rng.integers(1, 400)).astype(np.uint8)
    if seed % 3 == 0:
        text = np.concatenate([text, text[:len(text) // 2], np.zeros(1, np.uint8), text])
    array = suffix_array.suffix_array(text)
    data = text.tobytes()
    assert array.tolist() == sorted(range(len(data)), key=lambda k: data[k:])
    shared = suffix_array.common_prefixes(text, array, len(text) - np.arange(len(text)))
    for a, b in zip(array[:-1], array[1:]):
        n = 0
        while b + n < len(data) and a + n < len(data) and data[a + n] == data[b + n]:
            n += 1
        assert shared[b] == n


@pytest.mark.parametrize("index, words", [(suffix_array.repeated_windows, False), (suffix_tree.repeated_windows, True)])
@pytest.mark.parametrize("seed", range(15))
def test_repeated_windows(index, words, seed, monkeypatch):
    monkeypatch.setattr(suffix_tree, "SUBTREE_SUFFIXES", 20)
    rng = np.random.default_rng(seed)
    texts = [" ".join(rng.choice(list("abc"), rng.integers(0, 60))) for _ in range(6)]
    texts += texts[:2]
    seen, expected, at = set(), [], 0
    for text in texts:
        symbols = text.split() if words else list(text)
        for k in range(len(symbols) - 4):
            window = tuple(symbols[k:k + 5])
            if window in seen:
                expected.append(at + k)
            seen.add(window)
        at += len(symbols)
    assert index(Texts.of(pa.array(texts)), Unit(5, 3, words)).tolist() == expected


def brute(rows, window, split, join):
    order = sorted({(1 << 63 if d is None else d, t or "") for d, t in rows}, key=lambda r: (r[0], r[1]))
    seen, kept = set(), {}
    for d, text in order:
        symbols = split(text)
        gone = [False] * len(symbols)
        for k in range(len(symbols) - window + 1):
            one = tuple(symbols[k:k + window])
            if one in seen:
                gone[k:k + window] = [True] * window
            seen.add(one)
        kept[d, text] = (len(symbols), sum(gone), join([s for s, g in zip(symbols, gone) if not g]))
    return sorted([(d, *kept[1 << 63 if d is None else d, t or ""]) for d, t in rows], key=str)


@pytest.mark.parametrize("frequent", [1, repeated_text.FREQUENT])
@pytest.mark.parametrize("drop, window, split, join", [
    (suffix_tree.drop_repeated_passages, 20, lambda t: re.findall(rb"[^\x20\x09-\x0D]+", t.encode()), b" ".join),
    (suffix_array.drop_repeated_bytes, 100, lambda t: list(t.encode()), bytes)])
def test_repeats_are_removed(spark, drop, window, split, join, frequent, monkeypatch):
    monkeypatch.setattr(repeated_text, "FREQUENT", frequent)
    rows = odd_documents()
    documents = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id bigint, text string, spans string")
    out = drop(documents)
    assert out.columns == ["doc_id", "text", "n_symbols", "n_removed", "spans"]
    got = sorted([(r.doc_id, r.n_symbols, r.n_removed, bytes(r.text)) for r in out.collect()], key=str)
    assert got == brute(rows, window, split, join)
    assert drop(documents.limit(0)).count() == 0


def test_pieces_do_not_depend_on_the_order_of_documents(spark):
    unit, shared = Unit(20, 5, True), words(1, 60)
    texts = [" ".join(words(10 + k, 30) + shared + words(50 + k, 30)) for k in range(12)]
    rows = [(k, 7 * k, text, zstandard.compress(text.encode())) for k, text in enumerate(texts)]

    def pieces(rows):
        documents = spark.createDataFrame(rows, "id bigint, row bigint, text string, packed binary").coalesce(1)
        wanted = (documents.select("row", "text").mapInArrow(repeated_text._anchor_rows(unit), "anchor bigint, row bigint, often boolean")
                  .groupBy("row").agg(F.collect_list("anchor").alias("anchors"), F.array().cast("array<bigint>").alias("frequent")))
        return sorted(map(str, repeated_text.cut_pieces(documents, wanted, unit, 5).collect()))

    assert pieces(rows) == pieces(rows[::-1])
