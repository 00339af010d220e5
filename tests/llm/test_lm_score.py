"""The window network: gradients, proper probabilities and held-out accuracy."""

import random

import numpy as np

from fieldrank.llm.lm_score import CLASSES, OFFSETS, WORDS, Network, n_classes, score, train
from tests.llm.rows import odd_documents


def test_gradient_and_probabilities():
    rng = np.random.default_rng(0)
    own = Network(Network.initial(rng.integers(0, 9, WORDS)).weights.astype(np.float64))
    around, ids = rng.integers(0, WORDS + 1, (len(OFFSETS), 50)), rng.integers(0, WORDS, 50)
    slope = own.gradient(around, ids)
    for at in rng.integers(0, len(slope), 60):
        own.weights[at] += 1e-5
        up = own.log_probabilities(around, ids).mean()
        own.weights[at] -= 2e-5
        down = own.log_probabilities(around, ids).mean()
        own.weights[at] += 1e-5
        assert abs((down - up) / 2e-5 - slope[at]) < 1e-6
    every = own.log_probabilities(np.repeat(around[:, :1], WORDS, 1), np.arange(WORDS))
    assert abs(np.exp(every).sum() - 1) < 1e-6 and CLASSES ** 2 == WORDS


def test_parts_and_large_weights_keep_probabilities():
    rng = np.random.default_rng(4)
    around, ids = rng.integers(0, WORDS + 1, (len(OFFSETS), 3000)), rng.integers(0, WORDS, 3000)
    own = Network(Network.initial(rng.integers(0, 9, WORDS)).weights.astype(np.float64))
    one_part = Network(own.weights, CLASSES)
    one_part.part = len(ids)
    assert own.part < len(ids)
    assert np.allclose(own.log_probabilities(around, ids), one_part.log_probabilities(around, ids), atol=1e-12)
    assert np.allclose(own.gradient(around, ids), one_part.gradient(around, ids), atol=1e-12)

    large = Network(own.weights.astype(np.float32))
    large.class_base += 1000  # the same for all classes, so nothing changes, but e to this power doesn't fit
    assert np.allclose(large.log_probabilities(around, ids), own.log_probabilities(around, ids), atol=1e-3)


def test_held_out_documents_fit_better_in_order(spark):
    rng = random.Random(1)

    def text(n=200):
        """Made-up text in which each word follows from the one before it."""
        at, out = rng.randrange(50), []
        for _ in range(n):
            at = (3 * at + rng.randrange(2)) % 50
            out.append(f"v{at}")
        return out

    rows = [(k, " ".join(text())) for k in range(600)]
    model = train(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2), rounds=2)
    held_out = [text() for _ in range(20)]
    mixed = [rng.sample(t, len(t)) for t in held_out]
    frame = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(held_out + mixed)], "doc_id bigint, text string")
    got = {r.doc_id: r.mean_log_probability for r in score(frame, model).collect()}
    assert np.mean([got[k] for k in range(20)]) > np.mean([got[k] for k in range(20, 40)]) + 1
    assert np.mean([got[k] for k in range(20)]) > -np.log(50) + 1


def test_infrequent_words_have_their_own_probabilities(spark):
    rng = random.Random(2)
    # Made-up words: 3,000 seldom ones, half of them ten times as frequent as the others, among 1,500 common ones.
    seldom = [f"s{k}" for k in range(3000) for _ in range(10 if k % 2 else 1)]
    found = seldom + [f"c{k}" for k in range(1500) for _ in range(40)]
    rng.shuffle(found)
    rows = [(k, " ".join(found[at:at + 100])) for k, at in enumerate(range(0, len(found), 100))]
    model = train(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2), rounds=1)
    assert len(model.frequent) + model.infrequent.count() == 4500

    def text(kind, numbers):
        return " ".join(f"{kind}{k}" for k in numbers)

    texts = [text("c", range(0, 1500, 5)), text("s", range(1, 3000, 10)), text("s", range(0, 3000, 10)), text("unseen", range(300))]
    documents = spark.createDataFrame([*enumerate(texts), (2, texts[2])], "doc_id int, text string")  # one row twice
    got = sorted((r.doc_id, r.mean_log_probability) for r in score(documents, model).collect())
    common, tenfold, single, again, unseen = (value for _, value in got)
    assert common > tenfold + 0.7 and tenfold > single + 1.5 and single > unseen + 0.3
    assert abs(single - again) < 1e-9
    assert abs(single - np.log(1 / len(found))) < 1


def test_own_ids_grow_with_distinct_words():
    assert n_classes(0) == n_classes(900) == CLASSES
    assert n_classes(400_000) ** 2 > 10_000 and n_classes(40_000_000) > 3 * n_classes(400_000)


def test_odd_rows(spark):
    documents = spark.createDataFrame([(*r, "x") for r in odd_documents()], "doc_id bigint, text string, fit string")
    out = score(documents, train(documents, rounds=1)).collect()
    assert len(out) == documents.count()
    assert all((r.mean_log_probability is None) == (r.n_words == 0) for r in out)
    empty = documents.limit(0)
    assert score(empty, train(empty, rounds=1)).count() == 0
