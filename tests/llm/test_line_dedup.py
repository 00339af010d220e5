"""Line dedup and its perfect hash against brute-force versions."""

import hashlib
import re

import numpy as np
import pytest

from fieldrank.llm import perfect_hash
from fieldrank.llm.line_dedup import drop_repeated_lines
from tests.llm.rows import odd_documents

SPACE = " \t\n\x0b\x0c\r"


def brute(rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    last = 1 << 63
    first, holders = {}, {}
    for doc_id, text in rows:
        own = last if doc_id is None else doc_id
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                first[key(line)] = min(first.get(key(line), own), own)
                holders.setdefault(key(line), set()).add(own)
    out = []
    for doc_id, text in rows:
        own, lines = last if doc_id is None else doc_id, (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or first[key(x)] == own]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def test_lines_match_brute_force(spark):
    rows = odd_documents()
    documents = spark.createDataFrame([(d, t, "x", 7) for d, t in rows], "doc_id bigint, text string, line string, n_lines int")
    out = drop_repeated_lines(documents)
    assert out.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    got = [(r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in out.collect()]
    assert sorted(got, key=str) == brute(rows)


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_is_minimal(n):
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, n, dtype=np.uint64))
    sizes, bits = perfect_hash.build(keys)
    assert sorted(perfect_hash.lookup(sizes, bits, keys)) == list(range(len(keys)))
