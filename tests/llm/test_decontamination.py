"""Leaks of benchmark items: recall for edited copies, and no false alarms."""

import random

import numpy as np
import pytest

from fieldrank.llm.decontamination import MAX_EDITS, drop_leaks, edit_distances, find_leaks, unsearched
from tests.llm.rows import odd_documents, words


def edited(text: list[str], rng: random.Random, edits: int) -> list[str]:
    text = list(text)
    for _ in range(edits):
        at, kind = rng.randrange(len(text)), rng.randrange(3)
        text[at:at + (kind != 0)] = [] if kind == 1 else [f"new{rng.randrange(99)}"]
    return text


def test_edited_leaks_are_found(spark):
    rng = random.Random(3)
    items = [(k, " ".join(words(500 + k, rng.randrange(14, 60), 3000))) for k in range(100)]
    rows = odd_documents()
    clean = {r[0] for r in rows}
    planted = {}
    for k, item in items:
        for share in (0, 0.05, 0.1):
            doc_id = 10_000 + 10 * k + int(100 * share) % 9
            leak = edited(item.split(), rng, int(share * len(item.split())))
            planted[doc_id] = (k, share)
            rows.append((doc_id, " ".join(words(doc_id, 70, 3000) + leak + words(doc_id + 1, 50, 3000)).replace("w", "W")))
    documents = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id bigint, text string, leak_row int")
    benchmark = spark.createDataFrame([*items, (900, None), (901, ""), (902, "the of")], "item_id int, text string")
    found = {(r.doc_id, int(r.item_id)) for r in find_leaks(documents, benchmark).collect()}
    assert not {d for d, _ in found} & clean
    assert found <= {(d, k) for d, (k, _) in planted.items()}
    for share, least in ((0, 1.0), (0.05, 0.97), (0.1, 0.95)):
        wanted = [(d, k) for d, (k, s) in planted.items() if s == share]
        assert sum(w in found for w in wanted) >= least * len(wanted), share
    left = drop_leaks(documents, benchmark)
    assert left.columns == documents.columns
    assert left.count() == len(rows) - len({d for d, _ in found})


def test_short_items_reach_the_wanted_recall_up_to_the_most_edits(spark):
    rng = random.Random(8)
    items = [(100 * n + k, words(7000 + 100 * n + k, n, 3000)) for n in range(8, 17) for k in range(60)]
    rows = [(k, " ".join(words(k, 30, 3000) + edited(item, rng, int(MAX_EDITS * len(item))) + words(k + 1, 30, 3000))) for k, item in items]
    found = {(r.doc_id, int(r.item_id)) for r in find_leaks(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        spark.createDataFrame([(k, " ".join(item)) for k, item in items], "item_id int, text string")).collect()}
    for n in range(8, 17):
        assert sum((k, k) in found for k, item in items if len(item) == n) >= 0.9 * 60, n


def test_the_shortest_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(3, "One two, three"), (7, "a b c d e f g"), (8, "one two three"), (2, "one two"), (1, None)], "item_id int, text string")
    documents = spark.createDataFrame([
        (1, "zero ONE two three. four one two three"), (2, "one two"), (3, "three a b c d e f g"), (4, "a b c x d e f g"), (5, "one two\x1fthree")], "doc_id int, text string")
    got = sorted((r.doc_id, r.item_id, r.first_word, r.n_words, r.edits) for r in find_leaks(documents, benchmark).collect())
    assert got == [(1, "3", 1, 3, 0), (1, "8", 1, 3, 0), (3, "7", 1, 7, 0)]
    assert {r.item_id for r in unsearched(benchmark).collect()} == {1, 2}
    assert find_leaks(documents.limit(0), benchmark).count() == find_leaks(documents, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_edit_distance_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    items, texts = rng.integers(0, 4, (3, 7)), rng.integers(0, 4, (3, 12))

    def plain(x, y):
        row = list(range(len(y) + 1))
        for i, u in enumerate(x):
            new = [i + 1]
            for j, v in enumerate(y):
                new.append(min(row[j] + (u != v), row[j + 1] + 1, new[-1] + 1))
            row = new
        return row[-1]

    assert edit_distances(items, texts)[0].tolist() == [
        min(plain(a, b[i:j]) for i in range(13) for j in range(i, 13)) for a, b in zip(items, texts, strict=True)]
