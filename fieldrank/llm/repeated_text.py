"""Remove text that has already occurred, found through anchors that equal windows share.

Symbols are bytes or words, a window is a fixed number of them. Every window picks the
smallest hash among the short runs of symbols inside it as its anchor, so equal windows
pick equal anchors at the same place, and neighbouring windows mostly share one.

1. Documents send their anchors to be counted. Windows of an anchor that occurs once
   occur once themselves and need no further look.
2. Of the other anchors, documents cut the piece of text that holds the anchor's
   windows. Equal pieces are settled at once, ahead of the shuffle where one task holds
   them. Different pieces with equal anchors meet in one group, where an index of all
   suffixes (a suffix tree or a suffix array) tells which windows occur earlier in the
   corpus. Windows of very frequent anchors are dealt to groups one by one instead, by
   their content, so that no anchor makes a group large.
3. The documents get back the spans to remove.

Texts travel compressed. Rows with the same id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrank.llm.tables import LAST, free_name, stored
from fieldrank.llm.text_arrays import Texts, covered, groups, hashes, mix, repeats, run_hashes, running_sums

#: Bytes of pieces that one group indexes, on average.
GROUP_BYTES = 3 << 20
#: Anchors in more documents than this have their windows spread over all groups.
FREQUENT = 2000
#: Pieces that a task remembers to settle equal ones itself; it starts anew when they are more.
SENT_PIECES = 1 << 20


@dataclass(frozen=True)
class Unit:
    """What a window is made of."""

    window: int  #: symbols in a window
    anchor: int  #: symbols in an anchor
    words: bool  #: symbols are words instead of bytes

    def symbols(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start byte and end byte of every symbol, and each text's first symbol."""
        if self.words:
            starts, ends, firsts = texts.words()
            return hashes(texts.sums(), starts, ends), starts, ends, firsts
        at = np.arange(len(texts.data))
        return texts.data.astype(np.uint64), at, at + 1, texts.offsets


def anchored(values: np.ndarray, firsts: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and last window of each run of windows with one anchor."""
    n = len(values) - unit.window + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    own = run_hashes(running_sums(values), unit.anchor)
    bits = np.uint64(max(1, len(own)).bit_length())
    smallest = (own >> bits << bits) | np.arange(len(own), dtype=np.uint64)
    width, reach = unit.window - unit.anchor + 1, 1
    while reach < width:  # the smallest of twice as many neighbours at each step
        step = min(reach, width - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    at = (smallest[:n] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    inside = np.flatnonzero(text[:n] == text[unit.window - 1:])
    at = at[inside]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    return own[at[first]], inside[first], inside[last]


def _anchor_rows(unit: Unit) -> Callable:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for low, high in groups(batch.column(1)):
                values, _, _, firsts = unit.symbols(Texts.of(batch.column(1)[low:high]))
                anchors, first, _ = anchored(values, firsts, unit)
                text = np.searchsorted(firsts, first, side="right") - 1
                order = np.lexsort((anchors, text))
                anchors, text = anchors[order], text[order]
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                at = np.flatnonzero(new)
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchors[at].view(np.int64), "row": rows[low + text[at]],
                    "often": np.diff(np.append(at, len(anchors))) > 1})

    return each


def _pieces(unit: Unit, n_groups: int) -> Callable:
    """Pieces of repeated anchors, those of one batch and group together in one compressed row.

    A piece that an earlier equal one precedes in the same task repeats as a whole: its
    span goes out at once, without text (``data`` is null). Pieces of frequent anchors
    are cut into single windows, which spread over all groups by their content.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, unpack = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
        sent: dict[int, tuple] = {}  # the earliest piece sent, by its hash
        for batch in batches:
            held: dict[int, list] = {}
            settled: list[tuple] = []

            def add(prints: np.ndarray, names: np.ndarray | None, text: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
                """Hold pieces (given by their first and last symbols) for their groups; tells which ones were new."""
                new = np.zeros(len(prints), bool)
                begin, size = first - firsts[text], last - first + 1
                for i, (key, k, at, n) in enumerate(zip(prints.tolist(), text.tolist(), begin.tolist(), size.tolist(), strict=True)):
                    own = (ids[low + k], rows[low + k], at)
                    before = sent.get(key)
                    if before is None or own < before:
                        new[i] = True
                        sent[key] = own
                        if names is not None:
                            piece = own_bytes[starts[first[i]]:ends[last[i]]]
                            name = int(names[i])
                            held.setdefault(name % n_groups, []).append((*own, n, key, name, piece))
                    elif own != before:
                        if settled and settled[-1][0] == own[1] and settled[-1][1] <= at <= settled[-1][2]:
                            settled[-1] = (own[1], settled[-1][1], max(settled[-1][2], at + n))
                        else:
                            settled.append((own[1], at, at + n))
                return new

            texts = pa.array([unpack.decompress(t.as_py()) for t in batch.column(2)], pa.binary())
            ids, rows = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            wanted, frequent = batch.column(3), batch.column(4)
            for low, high in groups(texts):
                own_texts = Texts.of(texts[low:high])
                own_bytes = own_texts.data.tobytes()
                values, starts, ends, firsts = unit.symbols(own_texts)
                sums = running_sums(values) if unit.words else own_texts.sums()
                anchors, first, last = anchored(values, firsts, unit)
                text = np.searchsorted(firsts, first, side="right") - 1
                bounds = np.searchsorted(text, np.arange(high - low + 1))
                use, often = [], []
                for k in range(high - low):
                    names = anchors[bounds[k]:bounds[k + 1]].view(np.int64)
                    at = np.flatnonzero(np.isin(names, wanted[low + k].values))
                    use.append(bounds[k] + at)
                    often.append(np.isin(names[at], frequent[low + k].values))
                use, often = np.concatenate(use), np.concatenate(often)
                text, first, last = text[use], first[use], last[use]
                prints = hashes(sums, first, last + unit.window)
                rare = ~often
                add(prints[rare], anchors[use[rare]], text[rare], first[rare], last[rare] + unit.window - 1)
                new = np.flatnonzero(often)
                new = new[add(prints[new], None, text[new], first[new], last[new] + unit.window - 1)]
                n = last[new] - first[new] + 1
                single = np.repeat(first[new] - np.cumsum(n) + n, n) + np.arange(n.sum())
                prints = hashes(sums, single, single + unit.window)
                # mixed again, since a piece of one window has that window's hash and was noted above
                add(mix(prints), prints, np.repeat(text[new], n), single, single + unit.window - 1)
                if len(sent) > SENT_PIECES:
                    sent.clear()
            for group, found in held.items():
                id_, row, start, count, print_, name, piece = zip(*found, strict=True)
                yield _piece_row(group, id_, row, start, count, np.array(print_, np.uint64).view(np.int64),
                                 np.array(name, np.uint64).view(np.int64), [len(p) for p in piece], pack.compress(b"".join(piece)))
            if settled:
                row, start, end = zip(*settled, strict=True)
                yield _piece_row(row[0] % n_groups, [], row, start, np.subtract(end, start), [], [], [], None)

    return each


PIECES = ("group int, ids array<bigint>, rows array<bigint>, starts array<bigint>, counts array<bigint>, "
          "prints array<bigint>, anchors array<bigint>, sizes array<int>, data binary")


def _piece_row(group: int, *columns) -> pa.RecordBatch:
    *lists, data = columns
    kinds = [pa.int64()] * 6 + [pa.int32()]
    return pa.RecordBatch.from_arrays(
        [pa.array([group], pa.int32()), *[pa.array([c], pa.list_(kind)) for c, kind in zip(lists, kinds, strict=True)],
         pa.array([data], pa.binary())], ["group", "ids", "rows", "starts", "counts", "prints", "anchors", "sizes", "data"])


def _removed(unit: Unit, index: Callable[[Texts, Unit], np.ndarray]) -> Callable:
    """Spans (row, first, last) of symbols to remove, from the pieces of whole groups in order."""
    def spans(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        ids, rows, starts, counts, prints, anchors, sizes = (
            np.concatenate([b.column(c).flatten().to_numpy() for b in held]) for c in range(1, 8))
        data = np.frombuffer(b"".join(unpack.decompress(d.as_py()) for b in held for d in b.column(8)), np.uint8)
        begins = np.cumsum(sizes, dtype=np.int64) - sizes
        order = np.lexsort((starts, rows, ids))  # the order in which windows count as earlier
        new = np.ones(len(order), bool)
        new[1:] = ((rows[order][1:] != rows[order][:-1]) | (starts[order][1:] != starts[order][:-1])
                   | (counts[order][1:] != counts[order][:-1]))
        order = order[new]
        later = repeats(prints[order])[1]  # whole pieces that occur earlier need no index
        whole, order = order[later], order[~later]
        yield _span_rows(rows[whole], starts[whole], starts[whole] + counts[whole])
        order = order[repeats(anchors[order])[0]]  # equal windows would have equal anchors in two pieces
        if not len(order):
            return
        rows, starts, sizes, begins = rows[order], starts[order], sizes[order].astype(np.int64), begins[order]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        texts = Texts(data[np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets)
        del data
        again = index(texts, unit)  # the first symbols of windows that occur earlier
        firsts = unit.symbols(texts)[3] if unit.words else offsets
        piece = np.searchsorted(firsts, again, side="right") - 1
        begin = starts[piece] + again - firsts[piece]
        new = np.ones(len(begin), bool)
        new[1:] = (piece[1:] != piece[:-1]) | (begin[1:] > begin[:-1] + unit.window)
        at = np.flatnonzero(new)
        to = begin[np.append(at[1:], len(begin))[:len(at)] - 1] + unit.window
        yield _span_rows(rows[piece[at]], begin[at], to)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            for k, group in enumerate(batch.column(0).to_pylist()):
                one = batch.slice(k, 1)
                if not one.column(8)[0].is_valid:
                    row, start, count = (one.column(c).flatten().to_numpy() for c in (2, 3, 4))
                    yield _span_rows(row, start, start + count)
                    continue
                if held and group != current:
                    yield from spans(held)
                    held = []
                current = group
                held.append(one)
        if held:
            yield from spans(held)

    return each


def _span_rows(row: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"row": row, "first": first, "last": last})


def cut_pieces(documents: DataFrame, wanted: DataFrame, unit: Unit, n_groups: int) -> DataFrame:
    """The pieces of documents (id, row, packed) that hold their ``wanted`` anchors (row, anchors, frequent).

    Which of two equal pieces goes to a group depends on the order of the documents, so
    they are sorted: a task that runs again after a lost executor sends the same pieces.
    """
    return (documents.select("id", "row", "packed").join(wanted.hint("shuffle_hash"), "row")
            .select("id", "row", "packed", "anchors", "frequent").sortWithinPartitions("id", "row")
            .mapInArrow(_pieces(unit, n_groups), PIECES))


def repeated_spans(documents: DataFrame, unit: Unit, index: Callable[[Texts, Unit], np.ndarray]) -> DataFrame:
    """(row, spans) of symbols that earlier windows cover, for documents (id, row, text, packed)."""
    anchors = stored(documents.select("row", "text").mapInArrow(_anchor_rows(unit), "anchor bigint, row bigint, often boolean"))
    repeated = (anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.max("often").alias("often"))
                .filter("often or n > 1").select("anchor", (F.col("n") > FREQUENT).alias("frequent")))
    wanted = stored(anchors.select("anchor", "row").join(repeated, "anchor").groupBy("row").agg(
        F.collect_list("anchor").alias("anchors"), F.collect_list(F.when(F.col("frequent"), F.col("anchor"))).alias("frequent")))
    n = wanted.agg(F.sum(F.size("anchors"))).first()[0] or 0
    n_groups = n * (8 * unit.window if unit.words else 3 * unit.window // 2) // GROUP_BYTES + 1
    spans = cut_pieces(documents, wanted, unit, n_groups).repartition("group").sortWithinPartitions("group").mapInArrow(
        _removed(unit, index), "row bigint, first bigint, last bigint")
    return stored(spans.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans")))


def remove_repeats(documents: DataFrame, unit: Unit, index: Callable[[Texts, Unit], np.ndarray],
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without symbols covered by a window that occurs earlier in the corpus.

    Earlier means in a document with a smaller id (none: last), or before in the same
    one. ``text`` becomes binary and holds what is left: remaining bytes, or remaining
    words joined by one space. Added, in place of columns with the same names, are
    n_symbols, n_removed and the removed ``spans`` of symbols. A null text is empty.
    """
    def squeeze(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=1)
        return pa.array([pack.compress((t.as_py() or "").encode()) for t in texts], pa.binary())

    def cut(packed: pa.Array, spans: pa.Array) -> pa.Array:
        unpack, kept, n_symbols, n_removed, ranges = zstandard.ZstdDecompressor(), [], [], [], []
        for one, found in zip(packed, spans, strict=True):
            data = unpack.decompress(one.as_py())
            own = Texts(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
            starts, ends, firsts = own.words() if unit.words else (None, None, own.offsets)
            n = int(firsts[-1])
            gone = np.zeros(n, bool)
            if found.is_valid:
                first, last = (found.values.field(k).to_numpy() for k in range(2))
                gone = covered(first, last, n)
            if unit.words:
                kept.append(b" ".join([data[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist(), strict=True)]))
            else:
                kept.append(own.data[~gone].tobytes() if found.is_valid else data)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            n_symbols.append(n)
            n_removed.append(int(gone.sum()))
            ranges.append([{"first": a, "last": b} for a, b in edges.reshape(-1, 2).tolist()])
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(n_symbols, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(ranges, pa.list_(span))],
            ["text", "n_symbols", "n_removed", "spans"])

    cut_text = F.arrow_udf(cut, "struct<text: binary, n_symbols: bigint, n_removed: bigint, spans: array<struct<first: bigint, last: bigint>>>")
    names = {c: free_name(documents, f"repeat_{c}") for c in ("row", "packed", "spans", "out")}
    row, packed = F.xxhash64(F.col(doc_id), F.col(text)), F.arrow_udf(squeeze, "binary")(F.col(text))
    spans = repeated_spans(documents.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(LAST)).alias("id"), row.alias("row"),
                                            F.col(text).alias("text"), packed.alias("packed")), unit, index)
    spans = spans.select(F.col("row").alias(names["row"]), F.col("spans").alias(names["spans"]))
    added, out = ("n_symbols", "n_removed", "spans"), F.col(names["out"])
    return (documents.select(*[c for c in documents.columns if c != text and c not in added], row.alias(names["row"]), packed.alias(names["packed"]))
            .join(spans.hint("shuffle_hash"), names["row"], "left")
            .withColumn(names["out"], cut_text(F.col(names["packed"]), F.col(names["spans"])))
            .select(*[out["text"].alias(c) if c == text else F.col(c) for c in documents.columns if c not in added],
                    *[out[c].alias(c) for c in added]))
