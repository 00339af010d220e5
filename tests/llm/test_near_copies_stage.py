"""Which near copies stay out of the training data."""

import random

from corpus_pipeline import near_copies
from tests.llm.rows import words


def shingles(text: str, n: int) -> set:
    found = text.split()
    return {tuple(found[k:k + n]) for k in range(len(found) - n + 1)}


def similarity(a: str, b: str, n: int) -> float:
    a, b = shingles(a, n), shingles(b, n)
    return len(a & b) / len(a | b)


def test_copies_that_share_four_fifths_of_their_five_word_shingles_go(spark):
    rng, rows, gone = random.Random(4), [], set()
    for k in range(40):
        text = words(3000 + k, 200, 5000)
        edited = list(text)
        for at in rng.sample(range(10, 190, 6), 2 + k % 6):
            edited[at] = f"edit{at}"
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(edited))]
        if similarity(rows[-2][1], rows[-1][1], 5) >= 0.8:
            gone.add(2 * k + 1)
    assert any(similarity(rows[k - 1][1], rows[k][1], 4) < 0.85 for k in gone) and len(gone) < 40
    kept = near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in rows} - gone


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    first, other = " ".join(words(1, 200, 5000)), " ".join(words(2, 200, 5000))
    rows = [(1, first), (2, first + " more"), (2, other), (2, other), (None, first), (None, None), (None, None)]
    kept = near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (2, other), (None, None)], key=str)
