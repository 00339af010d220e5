"""Quality rules: how much of a text repeats itself.

Rolling hashes of every 5 to 10 consecutive words find the word sequences that a
text has already used; the share of its word characters inside such repeats and
inside repeated lines decides whether the text is kept. A text with more markup
symbols than prose is rejected too. Texts are independent, so the work is one pass
over the rows without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrank.llm.text_arrays import Texts, covered, grams, grams_at, groups, hashes, mix, per_text, repeats

#: Largest share of word characters inside repeats of earlier sequences of so many words.
MAX_REPEATED_SHARE = {5: 0.30, 6: 0.30, 7: 0.30, 8: 0.30, 9: 0.30, 10: 0.30}
#: Largest share of word characters inside lines that stand earlier in the text.
MAX_REPEATED_LINE_SHARE = 0.30
#: Most markup symbols for each word.
MAX_SYMBOLS_A_WORD = 0.1
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True

RESULT = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,"
          " base_failed: boolean, kept: boolean, repeated_line_chars: bigint, repeated_gram_chars: array<bigint>>")


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The columns of RESULT for some texts."""
    starts, ends, firsts = texts.words()
    sums = texts.sums()
    words = hashes(sums, starts, ends)
    n_words = np.diff(firsts)
    owner = np.repeat(np.arange(len(texts)), n_words)
    salt = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    chars = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=chars[1:])
    word_chars = chars[ends] - chars[starts]
    total_chars = per_text(word_chars, firsts)

    def same_text(at: np.ndarray, n: int) -> np.ndarray:
        return at[owner[at] == owner[at + n - 1]]

    keys = grams(words, 3)
    at = same_text(np.arange(len(keys)), 3)
    more, _ = repeats(keys[at] ^ salt[owner[at]])
    at = at[more]  # a repeated longer sequence starts with a repeated shorter one
    n_repeat = per_text(covered(at, at + 3, len(words)), firsts)
    shares, fine = [], np.ones(len(texts), bool)
    for n, most in MAX_REPEATED_SHARE.items():
        at = same_text(at[at <= len(words) - n], n)
        more, later = repeats(grams_at(words, at, n) ^ salt[owner[at]])
        shares.append(per_text(word_chars * covered(at[later], at[later] + n, len(words)), firsts))
        fine &= shares[-1] <= most * total_chars
        at = at[more]

    line_starts, line_ends, first_lines = texts.lines()
    in_line = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
    of_text = np.repeat(np.arange(len(texts)), np.diff(first_lines))
    filled = np.flatnonzero(in_line)
    keys = hashes(sums, line_starts[filled], line_ends[filled]) ^ salt[of_text[filled]]
    later = np.ones(len(filled), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    again = np.zeros(len(line_starts), bool)
    again[filled[later]] = True
    up_to = np.concatenate([[0], np.cumsum(word_chars)])
    line_chars = up_to[np.searchsorted(starts, line_ends)] - up_to[np.searchsorted(starts, line_starts)]
    in_lines = per_text(line_chars * again, first_lines)
    fine &= in_lines <= MAX_REPEATED_LINE_SHARE * total_chars

    failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
    symbols = per_text(_SYMBOL[texts.data], texts.offsets)
    fine &= symbols <= MAX_SYMBOLS_A_WORD * n_words
    return {"n_words": n_words, "word_chars": total_chars, "n_symbols": symbols,
            "n_dup_lines": per_text(again, first_lines), "n_repeat_words": n_repeat, "base_failed": failed,
            "kept": ~failed & fine, "repeated_line_chars": in_lines, "repeated_gram_chars": np.stack(shares, axis=1)}


def _measured(texts: pa.Array) -> pa.Array:
    parts = [measure(Texts.of(texts[low:high])) for low, high in groups(texts)]
    if not parts:
        parts = [measure(Texts.of(texts))]
    columns = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
    shares = columns.pop("repeated_gram_chars")
    arrays = {k: pa.array(v) for k, v in columns.items()}
    arrays["repeated_gram_chars"] = pa.ListArray.from_arrays(
        pa.array(np.arange(len(shares) + 1, dtype=np.int32) * shares.shape[1]), pa.array(shares.ravel()))
    return pa.StructArray.from_arrays(list(arrays.values()), list(arrays))


def quality(text: str | Column) -> Column:
    """What ``measure`` says of a text column, as one struct.

    A null or empty text has no words and is not kept. The struct holds n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, and the
    characters inside repeated lines and inside repeated sequences of 5 to 10 words.
    """
    return F.arrow_udf(_measured, RESULT)(text)


def keep_good(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents whose text the rules keep, with their columns unchanged."""
    return documents.filter(quality(F.col(text))["kept"])
