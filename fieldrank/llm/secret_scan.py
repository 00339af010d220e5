"""Find secrets in texts: assigned passwords, access keys, digests, and strings too random to be words.

Known shapes are found by patterns. Other secrets betray themselves by their entropy: a
window slides over every long string of letters and digits, the counts of its characters
are kept up to date as one enters and one leaves, and where the characters are spread as
evenly as in random strings of their class, the string is reported. Well-known harmless
strings are let through. Everything is a column expression, so a scan is one pass over
the rows without a shuffle and without Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrank.llm.tables import free_name

#: Kind, pattern, the group whose length counts, and the fewest characters it must have.
BASE_KINDS = (
    ("assign", r"""(?=[PSTApsta])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Characters in the window that slides over a string; shorter strings are not judged.
WINDOW = 20
#: Kind, the strings of its class, and the entropy in bits a character from which a window counts as random. Random
#: windows of 20 characters have 3.3 bits on average in the first class and 4.1 in the second.
ENTROPY_KINDS = (
    ("random_hex", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    ("random_text", r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])(?!^[0-9A-Fa-f]+$)[A-Za-z0-9+/_=-]+$", 3.8),
)
#: Strings that hold one of these are harmless: examples, counted-up characters, UUIDs, named digests of public files.
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|redacted|changeme",
    r"(?i)01234567|12345678|abcdefgh",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^(md5|sha1|sha256|sha384|sha512)[-=]",
)

_STRINGS = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"
_FIRST = ord("+")
#: n * log2(n) for the counts of a window, in whole 2**-20 bits, so that sums do not depend on their order.
_SHARES = [round(n * math.log2(n) * (1 << 20)) if n else 0 for n in range(WINDOW + 1)]


def _found(text: Column, pattern: str, group: int, least: int) -> Column:
    """(start, end, value) of the pattern's matches, in code points, if the group has ``least`` characters."""
    none = F.array().cast("array<struct<start: int, end: int, value: string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        low = state["at"] + F.length(piece["before"])
        high = low + F.coalesce(F.length(piece["match"]), F.lit(0))  # only text follows the last match
        counted = F.length(F.regexp_extract(piece["match"], pattern, group) if group else piece["match"])
        span = F.struct(low.alias("start"), high.alias("end"), piece["match"].alias("value"))
        return F.struct(high.alias("at"), F.when(counted >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def placed(matches: Column) -> Column:
        pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), matches.alias("match"))
        return F.when(F.size(matches) > 0, F.aggregate(pieces, start, step, lambda state: state["spans"])).otherwise(none)

    # bound to a name by way of an array of one, so that texts without a match are read only once
    return F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), placed)[0]


def _random_part(value: Column, bits: float) -> Column:
    """(start, end) from the first to the last window of a string that has at least so many bits a character, or null."""
    most = math.floor(WINDOW * (math.log2(WINDOW) - bits) * (1 << 20))
    shares = F.array(*map(F.lit, _SHARES))
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - _FIRST)
    moves = F.arrays_zip(codes.alias("entering"), F.concat(
        F.array_repeat(F.lit(None).cast("int"), WINDOW), F.slice(codes, 1, F.length(value) - WINDOW)).alias("leaving"))
    start = F.struct(F.array_repeat(F.lit(0), ord("z") - _FIRST + 1).alias("counts"), F.lit(0).cast("bigint").alias("sum"),
                     F.lit(0).alias("at"), F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"))

    def step(state: Column, move: Column) -> Column:
        def share(code: Column, change: int) -> Column:
            n = F.get(state["counts"], code)
            return F.coalesce(F.get(shares, n + change) - F.get(shares, n), F.lit(0))

        entering, leaving = move["entering"], move["leaving"]
        same = F.coalesce(entering == leaving, F.lit(False))
        total = state["sum"] + F.when(same, 0).otherwise(share(entering, 1) + share(leaving, -1))
        counts = F.when(same, state["counts"]).otherwise(F.transform(
            state["counts"], lambda n, code: F.when(code == entering, n + 1).when(code == leaving, n - 1).otherwise(n)))
        end = state["at"] + 1
        random = (end >= WINDOW) & (total <= most)
        return F.struct(counts.alias("counts"), total.alias("sum"), end.alias("at"),
                        F.when(random, F.coalesce(state["start"], end - WINDOW)).otherwise(state["start"]).alias("start"),
                        F.when(random, end).otherwise(state["end"]).alias("end"))

    return F.aggregate(moves, start, step, lambda state: F.when(state["end"].isNotNull(), F.struct(state["start"], state["end"])))


def scan(documents: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """documents with ``secrets``: an array of (start, order, end, kind), by start and then in the order of the kinds.

    Positions count code points; the end is exclusive. ``assign``, ``access`` and ``hex``
    are the leftmost matches of their patterns and are always reported. ``random_hex`` and
    ``random_text`` are the random parts of other long strings, unless a pattern in
    ``allowed`` knows the string. A null or empty text has no secrets; long texts are
    scanned whole. Rows are independent, so repeated rows get equal results, and other
    columns are kept (an earlier ``secrets`` column is replaced).
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))

    def spans(found: Column, order: int) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end")))

    known, strings = free_name(documents, "known"), free_name(documents, "strings")
    base = F.concat(*[spans(_found(value, pattern, group, least), k) for k, (_, pattern, group, least) in enumerate(BASE_KINDS)])
    staged = documents.withColumns({known: base, strings: _found(value, _STRINGS, 0, WINDOW)})

    def open_(s: Column) -> Column:
        harmless = [s["value"].rlike(pattern) for pattern in allowed]
        overlap = F.exists(known, lambda k: (k["start"] < s["end"]) & (k["end"] > s["start"]))
        return ~reduce(Column.__or__, harmless, overlap)

    staged = staged.withColumn(strings, F.filter(strings, open_))

    def random(order: int, pattern: str, bits: float) -> Column:
        parts = F.transform(F.filter(strings, lambda s: s["value"].rlike(pattern)), lambda s: F.struct(
            s["start"].alias("from"), _random_part(s["value"], bits).alias("part")))
        return F.transform(F.filter(parts, lambda p: p["part"].isNotNull()), lambda p: F.struct(
            (p["from"] + p["part"]["start"]).alias("start"), F.lit(order).alias("order"), (p["from"] + p["part"]["end"]).alias("end")))

    others = [random(k, pattern, bits) for k, (_, pattern, bits) in enumerate(ENTROPY_KINDS, len(BASE_KINDS))]
    kinds = F.array(*[F.lit(kind) for kind, *_ in BASE_KINDS + ENTROPY_KINDS])
    named = F.transform(F.array_sort(F.concat(known, *others)), lambda s: s.withField("kind", F.get(kinds, s["order"])))
    return staged.withColumn("secrets", named).drop(known, strings)


def as_text(secrets: Column) -> Column:
    """The secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
