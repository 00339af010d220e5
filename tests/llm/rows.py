"""Small documents with every oddity the operators have to handle; all texts are made up for the tests."""

from __future__ import annotations

import random


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}é" if rng.random() < 0.1 else f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def alternating(n: int) -> str:
    """A text of 2**n letters whose polynomial hashes modulo 2**64 equal those of the text with both letters swapped."""
    return "".join("ab"[k.bit_count() % 2] for k in range(1 << n))


def odd_documents() -> list[tuple[int | None, str | None]]:
    """(doc_id, text) rows: nulls, empty and very long texts, copies, near copies, shared passages, repeated rows."""
    shared = " ".join(words(1, 60))
    base = words(2, 300)
    rows = [(1, None), (2, ""), (3, "   \n \t\n"), (4, "Short line"), (5, "short LINE \n\n\nshort line\nA longer line that repeats \r\n  a LONGER line that repeats"),
            (6, "a longer line that repeats\nown line of document six\nÄ longer line that repeats"), (7, shared), (8, f"start {shared} end"),
            (9, f"{shared}\n{shared}"), (10, "a" * 500), (11, "b" + "a" * 450), (12, "ab " * 300), (13, " ".join(base)),
            (14, " ".join(base)), (None, " ".join(base)), (15, " ".join(base[:150] + ["new"] + base[150:])),
            (16, " ".join(base[:290])), (17, " ".join(words(3, 20_000, 5000))), (17, " ".join(words(3, 20_000, 5000))),
            (18, "one two three"), (19, "one two three"), (20, "One two"), (None, None), (-5, "\n".join([shared, shared, "tail"])),
            (21, "q" * 150 + "\0" + "q" * 149), (22, "q" * 150 + "\0"), (23, alternating(11)), (24, alternating(11).translate({97: 98, 98: 97}))]
    for k in range(30):
        text = words(100 + k, 80)
        text[20:50] = base[k:k + 30]
        rows.append((100 + k, " ".join(text)))
    for k in range(20):
        text = list(base)
        text[7 * k] = f"edit{k}"
        rows.append((200 + k, " ".join(text)))
    return rows
