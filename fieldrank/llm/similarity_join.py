"""Exact Jaccard links between documents by partitioning the universe of shingles.

Texts with the same set of shingles form one class. Two different sets of similar
size that are linked differ in few shingles, at most H for their size band. Hashing
all possible shingles into segments spreads these differences, so some segment holds
none of them (compared as a whole) or at most one (compared with one shingle left
out). Each band uses the cheaper of the two ways. Every set publishes a signature for
its first segments, as many as the pigeonhole principle needs; sets that share a
signature are candidates, and the exact similarity of their whole texts decides.

Sets that share a signature are not all compared by their texts. A sketch of parity bits
bounds the difference of two sets from below, so texts are only fetched for pairs that it
leaves open. One set is compared with the others first, and those that end up in one
component need no further comparison. Of the remaining pairs that may be linked, a task
first passes on only as many as would join all of them, the nearest first; where some of
these turn out not to be linked, further rounds pass on more, until no possible link is
left unchecked. Sets of a frequent signature are compared in blocks by several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldrank.llm.components import components
from fieldrank.llm.tables import BROADCAST_ROWS, LAST, stored
from fieldrank.llm.text_arrays import Texts, grams, groups, hashes, mix

SHINGLE_WORDS = 4
MIN_PERCENT = 85
#: Upper by lower size of a band.
BAND = 1.5
#: What a chance candidate costs against one signature.
CANDIDATE_COST = 10
#: Ways to partition the shingles that a set tries until enough segments tell it apart.
PARTITIONS = 16
#: Sets of one signature that meet in one task, about.
BLOCK_SETS = 4096
#: How many possible partners of each set the later rounds check, at first; each round checks this many times more.
PARTNERS = 32


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ordered, and where each text's begin."""
    low = texts.lower()
    starts, ends, firsts = low.words()
    n_words = np.diff(firsts)
    values = hashes(low.sums(), starts, ends)
    owner = np.repeat(np.arange(len(low)), n_words)
    whole = grams(values, words)
    whole = whole[owner[:len(whole)] == owner[words - 1:]]
    of = np.repeat(np.arange(len(low)), np.maximum(n_words - words + 1, 0))
    for n in range(1, words):  # a shorter text is one shingle
        short = np.flatnonzero(n_words == n)
        if len(short):
            one = np.zeros(len(short), np.uint64)
            for k in range(n):
                one = mix(one + values[firsts[short] + k] + np.uint64(n))
            whole, of = np.concatenate([whole, one]), np.concatenate([of, short])
    order = np.lexsort((whole, of))
    whole, of = whole[order], of[order]
    new = np.ones(len(whole), bool)
    new[1:] = (whole[1:] != whole[:-1]) | (of[1:] != of[:-1])
    return whole[new], np.searchsorted(of[new], np.arange(len(low) + 1))


@cache
def plan(upper: int, percent: int) -> tuple[int, int, bool]:
    """For sets of fewer than ``upper`` shingles: segments, segments to publish, and whether to leave one shingle out.

    Publishing H + 1 segments as they are, or half as many with one shingle left out,
    is enough when linked sets differ in at most H shingles. Some spare segments make
    up for those with too few shingles to tell sets apart.
    """
    most = 2 * (upper - 1) * (100 - percent) // (100 + percent)
    smallest = upper / BAND * percent / 100
    whole, half = most + 1, most // 2 + 1
    ways = []
    for needed, segments, left_out in ((whole, math.ceil(1.2 * whole) + 2, False), (half, half + (half > 1), True)):
        shared = max(0.0, smallest / segments - left_out)
        rows = needed + left_out * smallest
        ways.append((rows + CANDIDATE_COST * segments * math.exp(-shared), segments, needed, left_out))
    return min(ways)[1:]


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set; two linked, different sets share at least one."""
    n, out = len(shingles), [np.empty(0, np.uint64)]
    if 100 * n < percent * (n + 1):
        return out[0]  # one more shingle would already be too large a difference
    band = math.floor(math.log(n) / math.log(BAND) + 1e-9)
    for b in (band, band + 1):
        upper = math.ceil(BAND ** (b + 1))
        if b > band and 100 * n < percent * math.floor(BAND ** b):
            break  # too small for a link into the next band
        segments, needed, left_out = plan(upper, percent)
        # Of two linked sets, the one that needs fewer partitions has enough telling segments in its last, which both publish.
        for partition in range(PARTITIONS):
            of = (mix(shingles + np.uint64(partition)) % np.uint64(segments)).astype(np.int64)
            order = np.argsort(of, kind="stable")
            counts = np.bincount(of, minlength=segments)
            telling = np.cumsum(counts >= 1 + left_out)
            last = np.searchsorted(telling, needed) if telling[-1] >= needed else segments
            salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64((partition << 48) + (b << 32) + 1))
            totals = np.zeros(segments, np.uint64)
            np.add.at(totals, of, mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))
            use = np.flatnonzero(counts[:last + 1])
            out.append(mix(totals[use] + salt[use]))
            if left_out:
                inside = order[(of[order] <= last) & (counts[of[order]] > 1)]
                out.append(mix(totals[of[inside]] - mix(shingles[inside] ^ np.uint64(0x5851F42D4C957F2D)) + salt[of[inside]]))
            if telling[-1] >= needed:
                break
        else:  # sets that are short of telling segments in all partitions, one in many millions, can miss each other
            out.append(mix(np.array([b], np.uint64) + np.uint64(0x2545F4914F6CDD1D)))
    return np.unique(np.concatenate(out))


def _set_keys(sets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets + np.uint64(7)), dtype=np.uint64)])
    return mix(sums[firsts[1:]] - sums[firsts[:-1]] + np.diff(firsts).astype(np.uint64))


#: Bits of a sketch, at least; a larger set has at least as many bits as shingles.
SKETCH_BITS = 1024


def _sketches(sets: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    """Parity bits of each set: two sets differ in at least as many shingles as their sketches in bits."""
    sizes = np.diff(firsts)
    bits = np.maximum(SKETCH_BITS, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.cumsum(bits)
    place = np.repeat(ends - bits, sizes) + ((mix(sets) >> np.uint64(40)).astype(np.int64) & np.repeat(bits - 1, sizes))
    packed = np.packbits((np.bincount(place, minlength=ends[-1] if len(ends) else 0) & 1).astype(bool)).tobytes()
    return [packed[low:high] for low, high in zip((ends - bits) // 8, ends // 8, strict=True)]


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches of different lengths as rows of the shortest, as if all had been made with as few bits."""
    size = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, size // 8), axis=0) for s in sketches])


def _may_link(percent: int):
    """Whether the sketches of two sets leave room for a link."""
    def each(n_a: pa.Array, sketch_a: pa.Array, n_b: pa.Array, sketch_b: pa.Array) -> pa.Array:
        lengths = np.stack([pc.binary_length(s).to_numpy(zero_copy_only=False) for s in (sketch_a, sketch_b)], axis=1).reshape(-1, 2)
        apart = np.zeros(len(n_a), np.int64)
        for pair in np.unique(lengths, axis=0):
            rows = np.flatnonzero((lengths == pair).all(1))
            a, b = (np.frombuffer(b"".join(s.take(pa.array(rows)).to_pylist()), np.uint64).reshape(len(rows), -1, pair.min() // 8)
                    for s in (sketch_a, sketch_b))
            apart[rows] = np.bitwise_count(np.bitwise_xor.reduce(a, axis=1) ^ np.bitwise_xor.reduce(b, axis=1)).sum(1, dtype=np.int64)
        a, b = n_a.to_numpy(), n_b.to_numpy()
        return pa.array((apart * (100 + percent) <= (a + b) * (100 - percent)) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b)))

    return F.arrow_udf(each, "boolean")


def _classes(documents: DataFrame, doc_id: str, text: str, words: int, also: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_shingles, class, sketch, ...): texts with equal sets have the same class."""
    def each(texts: pa.Array) -> pa.Array:
        n, keys, sketches = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], []
        for low, high in groups(texts):
            sets, firsts = shingle_sets(Texts.of(texts[low:high]), words)
            n.append(np.diff(firsts))
            keys.append(_set_keys(sets, firsts))
            sketches += _sketches(sets, firsts)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n)), pa.array(np.concatenate(keys).view(np.int64)), pa.array(sketches, pa.binary())],
            ["n", "class", "sketch"])

    of = F.arrow_udf(each, "struct<n: bigint, class: bigint, sketch: binary>")(F.col(text))
    return documents.select(F.col(doc_id).alias("doc_id"), of.alias("of"), *also).select(
        "doc_id", F.col("of.n").alias("n_shingles"), F.col("of.class").alias("class"), F.col("of.sketch").alias("sketch"), *also)


def _signature_rows(documents: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """(signature, class), once for each class of a batch of documents."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met: set[int] = set()
            for low, high in groups(batch.column(0)):
                sets, firsts = shingle_sets(Texts.of(batch.column(0)[low:high]), words)
                found, of = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
                for k, key in enumerate(_set_keys(sets, firsts)):
                    if firsts[k + 1] > firsts[k] and int(key) not in met:
                        met.add(int(key))
                        found.append(signatures(sets[firsts[k]:firsts[k + 1]], percent))
                        of.append(np.full(len(found[-1]), key))
                yield pa.RecordBatch.from_pydict({
                    "signature": np.concatenate(found).view(np.int64), "class": np.concatenate(of).view(np.int64)})

    return documents.select(text).mapInArrow(each, "signature bigint, class bigint")


def _candidates(signatures: DataFrame) -> DataFrame:
    """(signature, class, place, leader) of all classes that share a signature with another one."""
    own = Window.partitionBy("signature").orderBy("class")
    placed = signatures.select(
        "signature", "class", (F.dense_rank().over(own) - 1).alias("place"), F.first("class").over(own).alias("leader"),
        F.lag("class").over(own).alias("before"), F.lead("class").over(own).alias("after"))
    return placed.filter(F.when(F.col("place") > 0, F.col("before") != F.col("class")).otherwise(
        F.col("after") != F.col("class"))).drop("before", "after")


def _linked(words: int, percent: int):
    """Whether two texts' shingle sets are similar enough."""
    def each(left: pa.Array, right: pa.Array) -> pa.Array:
        out = [np.empty(0, bool)]
        for low, high in groups(left):
            sides = [shingle_sets(Texts.of(side[low:high]), words) for side in (left, right)]
            of = [np.repeat(np.arange(high - low), np.diff(firsts)) for _, firsts in sides]
            order = np.lexsort((np.concatenate([sets for sets, _ in sides]), np.concatenate(of)))
            value, pair = np.concatenate([sets for sets, _ in sides])[order], np.concatenate(of)[order]
            same = (value[1:] == value[:-1]) & (pair[1:] == pair[:-1])
            both = np.bincount(pair[1:][same], minlength=high - low)
            either = np.diff(sides[0][1]) + np.diff(sides[1][1]) - both
            out.append(100 * both >= percent * either)
        return pa.array(np.concatenate(out))

    return F.arrow_udf(each, "boolean")


class _Block:
    """Sets of one signature that meet in one task: either one block of them, or two whose sets face each other."""

    def __init__(self, held: list[pa.RecordBatch]):
        self.classes, self.component, self.n, self.side = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in range(3, 7))
        self.sketches = _folded([s for b in held for s in b.column(7).to_pylist()])
        self.two_sides = held[0].column(1)[0].as_py() != held[0].column(2)[0].as_py()

    def partners(self, low: int, high: int, component: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Possible links between the sets from low to high and all others in other components, and how far they are apart."""
        n = self.n[low:high, None]
        open_ = (component[low:high, None] != component) & (100 * np.minimum(n, self.n) >= percent * np.maximum(n, self.n))
        if self.two_sides:
            open_ &= self.side[low:high, None] != self.side
        a, b = np.nonzero(open_)
        apart = np.bitwise_count(self.sketches[low + a] ^ self.sketches[b]).sum(1, dtype=np.int64)
        near = apart * (100 + percent) <= (self.n[low + a] + self.n[b]) * (100 - percent)
        return low + a[near], b[near], apart[near]


def _joining(block: _Block, joined: dict[int, int], percent: int) -> Iterator[tuple[int, int, bool]]:
    """Possible links that would join all sets that possible links connect; ``joined`` holds what the task has joined so far."""
    def root(c: int) -> int:
        while c in joined:
            c = joined[c]
        return c

    names, of = np.unique(block.component, return_inverse=True)
    component = np.array([root(c) for c in names.tolist()])[of]
    step = len(of) if len(of) <= 64 else 1  # a large family is joined after a few looks
    for low in range(0, len(of), step):
        if (component == component[0]).all():
            return
        a, b, apart = block.partners(low, low + step, component, percent)
        for k in np.argsort(apart, kind="stable").tolist() if step > 1 else _first_of_each(component[b], apart):
            x, y = root(int(component[a[k]])), root(int(component[b[k]]))
            if x != y:
                joined[max(x, y)] = min(x, y)
                component[(component == x) | (component == y)] = min(x, y)
                yield int(block.classes[a[k]]), int(block.classes[b[k]]), False


def _first_of_each(component: np.ndarray, apart: np.ndarray) -> list[int]:
    """The nearest partner in each component."""
    order = np.argsort(apart, kind="stable")
    return order[np.unique(component[order], return_index=True)[1]].tolist()


def _nearest(block: _Block, most: int, percent: int) -> Iterator[tuple[int, int, bool]]:
    """Each set's nearest possible partners, and whether it has more of them."""
    step = max(1, (1 << 18) // len(block.n))
    for low in range(0, len(block.n), step):
        a, b, apart = block.partners(low, min(low + step, len(block.n)), block.component, percent)
        order = np.lexsort((apart, a))
        a, b = a[order], b[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        more = np.bincount(a, minlength=len(block.n))[a] > most
        for k in np.flatnonzero(place < most).tolist():
            yield int(block.classes[a[k]]), int(block.classes[b[k]]), bool(more[k])


def _possible(percent: int, most: int):
    """Possible links (a, b, more) of whole blocks in order: those that join all (``most`` is 0), or each set's nearest."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, int] = {}

        def pairs(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = _Block(held)
            found = list(_nearest(block, most, percent) if most else _joining(block, joined, percent))
            if found:
                a, b, more = zip(*found, strict=True)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "more": more})

        held, current = [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in range(3)])
            edges = [0, *(np.flatnonzero((np.diff(keys) != 0).any(0)) + 1).tolist(), batch.num_rows]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if high > low:
                    key = tuple(keys[:, low].tolist())
                    if held and key != current:
                        yield from pairs(held)
                        held = []
                    current = key
                    held.append(batch.slice(low, high - low))
        if held:
            yield from pairs(held)

    return each


def _in_blocks(rows: DataFrame) -> DataFrame:
    """rows (signature, sets, class, component, n, sketch) with every two blocks of a signature's sets brought together once."""
    blocks = F.ceil(F.col("sets") / BLOCK_SETS).cast("int")
    dealt = rows.withColumn("side", F.pmod(F.xxhash64("class"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return (dealt.select("signature", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                         "class", "component", "n", "side", "sketch")
            .repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high"))


def _in_doubt(links: DataFrame, possible: DataFrame) -> DataFrame:
    """The classes that may still have unchecked links.

    Links and the possible links of the first round together connect all classes that
    may be linked. Where all of those turned out to be links, nothing is left to check.
    """
    clusters = components(links.union(possible))
    failed = possible.join(links, ["a", "b"], "left_anti").select(F.col("a").alias("node"))
    return clusters.join(clusters.join(failed, "node").select("component").distinct(), "component", "left_semi").select(
        F.col("node").alias("class"))


def similar_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                   percent: int = MIN_PERCENT, also: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document, and the columns named in ``also``.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` percent; a component's id is its smallest doc_id.
    A text with fewer words is one shingle; one without words links with nothing and is
    its own component. Repeated rows and ids keep one result row each; rows without an
    id count as the last ones, and get no component id if all linked rows lack one.
    """
    rows = stored(_classes(documents, doc_id, text, words, also))
    filled = rows.filter("n_shingles > 0").withColumn("id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)))
    members = stored(filled.groupBy("class").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))
    shared = stored(_candidates(_signature_rows(documents, text, words, percent)))
    pairs = shared.filter("place > 0").select(F.col("leader").alias("a"), F.col("class").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(members.select(F.col("class").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = stored(pairs.filter(_may_link(percent)("n_a", "sketch_a", "n_b", "sketch_b")).select("a", "b"))

    whole = documents.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(LAST)).alias("id"), F.col(text).alias("text"))
    similar = _linked(words, percent)

    def texts_of(candidates: DataFrame) -> DataFrame:
        """(class, text) of the classes that the candidates name."""
        needed = stored(candidates.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(members.select("class", "id"), "class"))
        few = needed.count() <= BROADCAST_ROWS  # then the other documents' texts stay where they are read
        texts = whole.join(F.broadcast(needed) if few else needed.hint("shuffle_hash"), "id")
        own = _classes(texts.withColumn("both", F.struct("class", "text")), "both", "text", words)  # an id may have several texts
        return stored(own.filter(F.col("doc_id.class") == F.col("class")).select("class", F.col("doc_id.text").alias("text")))

    def verified(candidates: DataFrame) -> DataFrame:
        texts = texts_of(candidates)
        with_b = candidates.join(texts.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b")
        with_a = with_b.join(texts.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a")
        return stored(with_a.filter(similar("text_a", "text_b")).select("a", "b"))

    links, checked, most, in_doubt = verified(pairs), pairs, 0, None
    labels = components(links)
    while True:
        labelled = shared.filter("place > 0").join(labels.withColumnRenamed("node", "class"), "class", "left").select(
            "signature", "class", F.coalesce("component", "class").alias("component"))
        if in_doubt is not None:
            labelled = labelled.join(in_doubt, "class", "left_semi")
        split = labelled.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("sets"))
        split = split.filter("low < high").select("signature", "sets")
        rest = labelled.join(split, "signature").join(members.drop("id"), "class")
        possible = stored(_in_blocks(rest).mapInArrow(_possible(percent, most), "a bigint, b bigint, more boolean")
                          .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("more").alias("more")))
        new = stored(possible.select("a", "b").join(checked, ["a", "b"], "left_anti"))
        found = verified(new)
        n_found = found.count()
        if n_found:
            links = links.union(found)
            labels = components(links)
        if most == 0 and n_found == possible.count() or most and possible.filter("more").isEmpty():
            break  # all possible links are joined or checked
        if most == 0:
            in_doubt = stored(_in_doubt(links, possible.select("a", "b")))
        checked, most = checked.union(new), most * PARTNERS or PARTNERS

    named = members.select("class", "id").join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    by_class = named.join(smallest, "component").select("class", F.nullif("component_id", F.lit(LAST)).alias("component_id"))
    by_class = stored(by_class)
    return rows.join(by_class, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id").cast("bigint")).alias("component_id"), *also)
