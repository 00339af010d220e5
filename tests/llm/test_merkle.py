"""Merkle manifests against a plain Python tree."""

import hashlib

from fieldrank.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """All levels from the leaves to the last node."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][k:k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, at):
    out = []
    for level in levels[:-1]:
        low = at // 3 * 3
        out += [node for k, node in enumerate(level[low:low + 3], low) if k != at]
        at //= 3
    return out


def brute(rows):
    """(doc_id, leaf, subroot, root, proof) of rows (doc_id, source, lang, n_chars, text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted([(r[0] is not None, r[0] or 0, leaf(*r), r[0]) for r in rows if r[1] == s]) for s in sources}
    levels = {s: climb([digest for _, _, digest, _ in tree]) for s, tree in trees.items()}
    top = climb([levels[s][-1][0] for s in sources])
    return sorted([(doc_id, digest, levels[s][-1][0], top[-1][0], h(*siblings(levels[s], at), *siblings(top, k)))
                   for k, s in enumerate(sources) for at, (_, _, digest, doc_id) in enumerate(trees[s])], key=str)


SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, received string, tree int"


def rows():
    """Sources of 1 to 95 rows, nulls in every column, repeated rows and ids, an empty and a very long text."""
    out = [(k, f"s{k % 4 and k % 7}", "en", k, f"text {k}\nof é {k * k}") for k in range(140)]
    out += [(500, None, None, None, None), (None, "s1", "de", 3, ""), (None, None, "de", 3, "x"), (501, "é", "en", 1, "y" * 300_000),
            (502, "", "en", 1, "-"), (503, "Z", None, 0, "a\n"), (3, "s3", "en", 3, "same id"), (4, "s0", "xx", 4, "twice"), (4, "s0", "xx", 4, "twice")]
    return out


def audited(spark, rows, change=lambda text: text):
    table = spark.createDataFrame([(*r, change(r[4]), 1) for r in rows], SCHEMA)
    return [tuple(r) for r in merkle.audit(table, {"text": "received"}).collect()]


def test_audit_matches_a_plain_tree(spark):
    got = audited(spark, rows())
    assert sorted([r[:5] for r in got], key=str) == brute(rows())
    assert all(r[5] == r[3] and r[6] for r in got)


def test_changed_rows_do_not_verify(spark):
    got = audited(spark, rows(), lambda text: text and text.replace("\n", ""))
    changed = {leaf(*r) for r in rows() if "\n" in (r[4] or "")}
    assert changed and {r[1] for r in got if not r[6]} == changed
    assert all((r[5] == r[3]) == r[6] for r in got)


def test_proofs_lead_to_the_root(spark):
    table = spark.createDataFrame([(*r, None, 1) for r in rows()], SCHEMA)
    found = merkle.proofs(table)
    assert found.filter(merkle.folded("leaf") == found.root).count() == len(rows())


def test_one_row_and_none(spark):
    one = [(1, "s", "en", 1, "t")]
    assert [r[:5] for r in audited(spark, one)] == brute(one) == [(1, leaf(*one[0]), leaf(*one[0]), leaf(*one[0]), h())]
    assert audited(spark, []) == []
