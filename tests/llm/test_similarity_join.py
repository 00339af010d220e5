"""Near-copy groups against all pairs of brute-force shingle sets."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fieldrank.llm import similarity_join
from fieldrank.llm.similarity_join import signatures, similar_groups
from tests.llm.rows import odd_documents, words


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + 4]) for k in range(max(1, len(found) - 3))} if found else set()


def brute(rows):
    last = 1 << 63
    rows = [(last if d is None else d, shingles(t)) for d, t in rows]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    out = []
    for k, (d, s) in enumerate(rows):
        smallest = min(rows[j][0] for j in range(len(rows)) if group[j] == group[k])
        out.append((None if d == last else d, len(s), None if smallest == last else smallest))
    return sorted(out, key=str)


def chains():
    """Texts that each differ a little from the one before, of many lengths."""
    rows, rng = [], random.Random(5)
    for k in range(25):
        text = words(900 + k, rng.choice([5, 8, 12, 20, 33, 60, 100, 200]))
        for step in range(8):
            rows.append((1000 + 10 * k + step, " ".join(text)))
            text = list(text)
            text[rng.randrange(len(text))] = f"x{step}"
            if step % 3 == 2:
                text.append("more")
    return rows


def test_groups_match_all_pairs(spark):
    rows = odd_documents() + chains()
    documents = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id bigint, text string, class int")
    got = sorted(map(tuple, similar_groups(documents).collect()), key=str)
    assert got == brute(rows)


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("n", [6, 7, 11, 13, 19, 30, 57, 85, 130, 400, 1500])
def test_linked_sets_share_a_signature(n):
    rng = np.random.default_rng(n)
    for _ in range(60):
        base = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        gone = int(rng.integers(0, max(1, n * 15 // 100) + 1))
        added = int(rng.integers(0, max(1, n * 15 // 100) + 1))
        other = np.unique(np.concatenate([base[gone:], rng.integers(0, 1 << 63, added, dtype=np.uint64)]))
        if 100 * (n - gone) >= 85 * (n + added) and gone + added:
            assert np.intersect1d(signatures(base, 85), signatures(other, 85)).size


def test_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(4)
    pairs = []
    for n in (1, 3, 40, 900, 1100, 5000):
        for lost in (0, 0.05, 0.08, 0.16, 0.2, 0.5):
            whole = rng.integers(0, 1 << 63, n).astype(np.uint64)
            pairs.append((whole, np.unique(np.concatenate([whole[round(n * lost):], rng.integers(0, 1 << 63, round(n * lost / 9)).astype(np.uint64)]))))
    sides = [[p[side] for p in pairs] for side in (0, 1)]
    sketches = [similarity_join._sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)])) for sets in sides]
    columns = [c for sets, sketch in zip(sides, sketches, strict=True) for c in (pa.array([len(s) for s in sets]), pa.array(sketch, pa.binary()))]
    open_ = similarity_join._may_link(85).func(*columns).to_pylist()
    linked = [100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)) for a, b in pairs]
    assert any(linked) and not all(open_) and all(o or not link for o, link in zip(open_, linked, strict=True))
    assert similarity_join._may_link(85).func(*[c[:0] for c in columns]).to_pylist() == []
