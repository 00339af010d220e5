"""Repetition measures and verdicts against a plain Python version."""

import re

from fieldrank.llm import quality
from tests.llm.rows import odd_documents, words


def covered(found, n, later):
    """Which words lie in a run of n that occurs twice (``later``: that has occurred before)."""
    runs, first, out = [tuple(found[k:k + n]) for k in range(len(found) - n + 1)], {}, [False] * len(found)
    for k, run in enumerate(runs):
        first.setdefault(run, []).append(k)
    for at in first.values():
        for k in at[1:] if later else at if len(at) > 1 else []:
            out[k:k + n] = [True] * n
    return out


def brute(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    chars, seen, dup, dup_chars = sum(map(len, found)), set(), 0, 0
    for line in text.split("\n"):
        in_line = re.findall(r"[^\x20\x09-\x0D]+", line)
        if in_line and line in seen:
            dup, dup_chars = dup + 1, dup_chars + sum(map(len, in_line))
        seen.add(line)
    symbols, repeat = len(re.findall(r"[#*$%&|<>]", text)), sum(covered(found, 3, False))
    failed = len(found) < 50 or 100 * repeat > 50 * len(found)
    grams = [sum(len(w) for w, c in zip(found, covered(found, n, True)) if c) for n in range(5, 11)]
    kept = not failed and max(*grams, dup_chars) <= 0.3 * chars and symbols <= 0.1 * len(found)
    return len(found), chars, symbols, dup, repeat, failed, kept, dup_chars, grams


def texts():
    base = words(1, 200, 5000)
    out = [t for _, t in odd_documents()]
    out += [" ".join(base + base[:n]) for n in (40, 60, 90, 140, 200)] + [" ".join(base[:n]) for n in (49, 50)]
    out += ["\n".join([" ".join(base[:80]), *[" ".join(base[100:100 + n])] * 2, " \t", " \t"]) for n in (20, 60, 100)]
    return out + [" ".join(w + "#" * (k % every == 0) for k, w in enumerate(base)) for every in (5, 10, 11)]


def test_measures_match_plain_python(spark):
    rows = [(k, t) for k, t in enumerate(texts())]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: tuple(r.of) for r in table.select("doc_id", quality.quality("text").alias("of")).collect()}
    want = {k: brute(t) for k, t in rows}
    assert got == want and {True, False} == {w[6] for w in want.values()}
    named = table.withColumn("kept", table.doc_id)  # a column with the name of a measure stays
    assert {r.kept for r in quality.keep_good(named).collect()} == {k for k, w in want.items() if w[6]}
    assert quality.keep_good(named.limit(0)).collect() == []
