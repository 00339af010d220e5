"""Source budgets, token counts and an exact round trip through token shards, odd rows included."""

import os
from collections import Counter

import numpy as np

from fieldrank.llm.mixing import mixed_words
from fieldrank.llm.token_counts import length_table
from fieldrank.llm.token_output import permute, read_from, training_shards
from fieldrank.llm.tokenizing import RANK_FILE, Encoder
from tests.llm.rows import odd_documents


def plain():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return Encoder(file.read())


def test_permutation_is_complete():
    for n in (1, 2, 3, 17, 1000):
        assert sorted(permute(np.arange(n), n, 5)) == list(range(n))


def test_budgets(spark):
    rows = [(d, t, [None, "b", "a"][k % 3]) for k, (d, t) in enumerate(odd_documents())]
    out = mixed_words(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len(out) == len(rows)
    for source in (None, "a", "b"):
        own = [r for r in out if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 and all(r.taken <= 2 * r.size for r in own)


def test_tokens(spark, tmp_path):
    encoder, rows = plain(), [*odd_documents(), (1, " two  spaces \n x"), (2, "don't  stop ")]
    ids = [encoder.plain(t or "") for _, t in rows]
    assert [np.frombuffer(encoder.encode(t), "<u2").tolist() for _, t in rows] == ids
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    got = {r.n_tokens: (r.n_documents, r.truncated_total) for r in length_table(documents).collect()}
    assert got == {n: (c, sum(min(n, len(i)) for i in ids)) for n, c in Counter(map(len, ids)).items()}
    training_shards(documents, length=64, shard_sequences=10).write.parquet(f"{tmp_path}/shards")
    slots = {r.slot: r.tokens for r in read_from(spark, f"{tmp_path}/shards", 0, 10).collect()}
    whole = np.concatenate([slots[s] for s in permute(np.arange(len(slots)), len(slots), 1)]).tolist()
    expected = [t for i in ids for t in [*i, encoder.end]]
    assert whole[:len(expected)] == expected and set(whole[len(expected):]) <= {encoder.end}
    assert read_from(spark, f"{tmp_path}/shards", 25, 10).count() == len(slots) - 25
