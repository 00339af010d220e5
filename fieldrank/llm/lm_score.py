"""Score documents by masked pseudo-likelihood: how well each word fits the words on both sides.

1. Word counts over all documents choose the vocabulary. Frequent words get an id of
   their own, more of them the more distinct words there are; the others share ids by hash.
2. A small network sees three words to the left and three to the right of a gap and
   predicts the missing one. Every task trains its copy on all of its documents, and
   the copies are averaged by their number of words; a few rounds make one model.
3. Every word of every document is masked in turn, and the log-probabilities of the
   true words add up to the document's score. A word on a shared id has that id's
   probability times its own part of the id's occurrences, joined from the word counts.

Word probabilities are exact: an id is a class and a member, predicted one after the
other. Only the frequent words and the weights pass through the driver; they grow with
the square root of the number of distinct words. The counts of all words stay in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrank.llm.tables import free_name, stored
from fieldrank.llm.text_arrays import Texts, groups, hashes, per_text

#: Classes, and ids in them, of the smallest model.
CLASSES = 32
WORDS = CLASSES * CLASSES
#: One of so many ids is shared by infrequent words.
SHARED_PART = 8
#: Occurrences that each shared id keeps for words that the corpus does not have.
UNSEEN = 0.5
SIDE = 3
WIDTH = 16
ROUNDS = 2
BATCH = 4096
#: Multiplications in one matrix product; larger ones take two to three times as long for each word.
PRODUCT = 1_000_000
#: Weights that are adjusted at a time, so that they stay in the processor's cache.
WEIGHTS = 1 << 14
#: Powers of e up to this one, and sums of them, fit into single precision.
LARGEST_POWER = 80
RATE = 0.01
#: Pieces in which weights are averaged, each in one task.
PIECES = 8

OFFSETS = [k for k in range(-SIDE, SIDE + 1) if k]
DIAGONAL = np.arange(WIDTH)


def n_classes(distinct: int) -> int:
    """Classes for a corpus of so many distinct words; the ids are the square of it."""
    return max(CLASSES, math.ceil(4 * distinct ** 0.25))


def _shapes(classes: int) -> dict[str, tuple[int, ...]]:
    return {"words": (classes ** 2 + 1, WIDTH), "places": (2 * SIDE, WIDTH), "base": (WIDTH,), "classes": (WIDTH, classes),
            "class_base": (classes,), "members": (WIDTH, classes), "member_base": (classes, classes)}


class Network:
    """The bidirectional window network, its weights views of one flat array.

    Words are worked on in the order of their ids, so that a part has few classes.
    """

    def __init__(self, weights: np.ndarray, n_classes: int = CLASSES):
        self.weights, self.n_classes, at = weights, n_classes, 0
        self.part = max(1, PRODUCT // ((WIDTH + 1) * 2 * n_classes))  # words worked on at a time
        for name, shape in _shapes(n_classes).items():
            size = int(np.prod(shape))
            setattr(self, name, weights[at:at + size].reshape(shape))
            at += size

    @classmethod
    def initial(cls, counts: np.ndarray) -> Network:
        """Small random weights; the biases alone predict words by their frequency."""
        n = math.isqrt(len(counts))
        size = sum(int(np.prod(s)) for s in _shapes(n).values())
        own = cls(np.random.default_rng(1).normal(0, 0.1, size).astype(np.float32), n)
        own.places += 1
        table = counts.reshape(n, n) + 1.0
        own.class_base[:] = np.log(table.sum(1) / table.sum())
        own.member_base[:] = np.log(table / table.sum(1, keepdims=True))
        return own

    def _parts(self, around: np.ndarray, ids: np.ndarray) -> Iterator[_Part]:
        """Parts of words in the order of their ids; ``around`` has one row for each word.

        A part is only valid until the next one, which reuses its memory.
        """
        kind, n = self.weights.dtype, self.n_classes
        places = np.zeros((2 * SIDE, WIDTH, WIDTH), kind)
        places[:, DIAGONAL, DIAGONAL] = self.places
        places = places.reshape(-1, WIDTH)
        biases = max(np.abs(self.class_base).max(), np.abs(self.member_base).max())
        outputs = np.zeros((WIDTH + 1, 2 * n), kind)
        outputs[:WIDTH, :n], outputs[:WIDTH, n:], outputs[WIDTH, :n] = self.classes, self.members, self.class_base
        safe = np.abs(outputs[:WIDTH]).sum(0).max() + biases < LARGEST_POWER
        of_class, member = np.divmod(ids, n)
        inner, ones = np.ones((self.part, WIDTH + 1), kind), np.ones(n, kind)
        for at in range(0, len(ids), self.part):
            own = of_class[at:at + self.part]
            near = self.words.take(around[at:at + self.part], 0).reshape(len(own), -1)
            inner = inner[:len(own)]
            np.tanh(near @ places + self.base, out=inner[:, :WIDTH])  # the last column stays 1, for the biases
            share = inner @ outputs
            share[:, n:] += self.member_base.take(own, 0)
            share = share.reshape(-1, n)  # two rows for each word: classes, members
            if not safe:
                share -= share.max(1, keepdims=True)
            np.exp(share, out=share)
            share *= 1 / (share @ ones)[:, None]
            true = np.stack([own, member[at:at + self.part] + n]) + 2 * n * np.arange(len(own))
            yield _Part(slice(at, at + self.part), own, near, places, inner, share.reshape(-1, 2 * n), true)

    def log_probabilities(self, around: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Of each id, given the ids around it."""
        order, out = np.argsort(ids), np.empty(len(ids), self.weights.dtype)
        for part in self._parts(around.T[order], ids[order]):
            out[order[part.at]] = np.log(part.share.reshape(-1).take(part.true)).sum(0)
        return out

    def gradient(self, around: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Of the mean negative log-probability, for all weights."""
        out, n, order = Network(np.zeros_like(self.weights), self.n_classes), self.n_classes, np.argsort(ids)
        around, to_words = around.T[order], np.concatenate([self.classes.T, self.members.T])
        pulls, of_places = np.empty((len(ids), 2 * SIDE * WIDTH), self.weights.dtype), 0
        for part in self._parts(around, ids[order]):
            part.share.reshape(-1)[part.true] -= 1
            slopes = part.inner.T @ part.share
            out.classes += slopes[:WIDTH, :n]
            out.members += slopes[:WIDTH, n:]
            out.class_base += slopes[WIDTH, :n]
            new = np.diff(part.of_class, prepend=-1) != 0
            present = part.of_class[new]
            is_class = np.zeros((len(new), len(present)), self.weights.dtype)
            is_class[np.arange(len(new)), np.cumsum(new) - 1] = 1
            out.member_base[present] += is_class.T @ part.share[:, n:]
            back = part.share @ to_words
            back *= 1 - part.inner[:, :WIDTH] ** 2
            out.base += back.sum(0)
            of_places = of_places + part.near.T @ back
            np.matmul(back, part.places.T, out=pulls[part.at])
        out.places[:] = of_places.reshape(-1, WIDTH, WIDTH)[:, DIAGONAL, DIAGONAL]
        pair = np.result_type(self.weights.dtype, np.complex64)  # adds two weights at once
        cells = (around * (WIDTH // 2))[:, :, None] + np.arange(WIDTH // 2)
        np.add.at(out.words.reshape(-1).view(pair), cells.ravel(), pulls.reshape(-1).view(pair))
        out.weights /= len(ids)
        return out.weights


@dataclass
class _Part:
    """Some words on their way through the network."""

    at: slice
    of_class: np.ndarray
    near: np.ndarray  #: weights of the ids around them
    places: np.ndarray  #: sums these up by place
    inner: np.ndarray
    share: np.ndarray  #: probabilities of all classes, then of the members of the word's class
    true: np.ndarray  #: where the probabilities of the word itself stand


class Vocabulary:
    """Ids of words, from the hashes of the most frequent ones in descending order."""

    def __init__(self, frequent: np.ndarray, n_classes: int):
        self.order = np.argsort(frequent)
        self.frequent = frequent[self.order]
        self.shared = n_classes ** 2 // SHARED_PART
        self.first_shared = n_classes ** 2 - self.shared

    def ids(self, words: np.ndarray) -> np.ndarray:
        shared = self.first_shared + words.view(np.int64) % self.shared
        if not len(self.frequent):
            return shared
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, self.order[at], shared)


@dataclass(frozen=True)
class Model:
    """What training finds; only ``infrequent`` is a table, and grows with the distinct words."""

    n_classes: int
    frequent: np.ndarray  #: hashes of the words with an id of their own
    weights: np.ndarray
    occurrences: np.ndarray  #: of all words on each shared id
    infrequent: DataFrame  #: (word, n) of the words on shared ids


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    low = texts.lower()
    starts, ends, firsts = low.words()
    return hashes(low.sums(), starts, ends), firsts


def _gaps(ids: np.ndarray, firsts: np.ndarray, outside: int) -> np.ndarray:
    """Ids around every word, one row for each place; ``outside`` where the text ends."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    around = np.full((len(OFFSETS), len(ids)), outside, np.int64)
    for place, k in enumerate(OFFSETS):
        to, of = (slice(None, -k), slice(k, None)) if k > 0 else (slice(-k, None), slice(None, k))
        around[place, to] = np.where(text[to] == text[of], ids[of], outside)
    return around


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word hash occurs in all documents."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_words(Texts.of(batch.column(0)[low:high]))[0] for low, high in groups(batch.column(0))]
            word, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "n": n.astype(np.int64)})

    return documents.select(text).mapInArrow(each, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _trained(documents: DataFrame, classes: int, vocabulary: np.ndarray, weights: np.ndarray, text: str) -> np.ndarray:
    """The average of the weights that every task reaches from ``weights`` on its own documents."""
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, own = Vocabulary(shared.value[0], classes), Network(shared.value[1].copy(), classes)
        mean, spread, step, n = np.zeros_like(own.weights), np.zeros_like(own.weights), 0, 0
        for batch in batches:
            for low, high in groups(batch.column(0)):
                found, firsts = _words(Texts.of(batch.column(0)[low:high]))
                ids = words.ids(found)
                around, order = _gaps(ids, firsts, classes ** 2), np.random.default_rng(step).permutation(len(ids))
                for at in range(0, len(ids), BATCH):
                    use = order[at:at + BATCH]
                    slopes, step = own.gradient(around[:, use], ids[use]), step + 1
                    for first in range(0, len(slopes), WEIGHTS):
                        slope, m, s, w = (x[first:first + WEIGHTS] for x in (slopes, mean, spread, own.weights))
                        m += 0.1 * (slope - m)
                        s += 0.01 * (slope ** 2 - s)
                        w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)
                n += len(ids)
        if n:
            pieces = np.array_split(own.weights.astype(np.float64) * n, PIECES)
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array(range(PIECES), pa.int32()), "n": [n] * PIECES, "weights": [p.tobytes() for p in pieces]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for piece, n, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = sums.setdefault(piece, [0, 0.0])
                own[0] += n
                own[1] = own[1] + np.frombuffer(part)
        if sums:
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array(list(sums), pa.int32()), "n": [n for n, _ in sums.values()],
                "weights": [part.tobytes() for _, part in sums.values()]})

    kind = "piece int, n bigint, weights binary"
    parts = documents.select(text).mapInArrow(train, kind).repartition(PIECES, "piece").mapInArrow(add, kind).collect()
    if not parts:  # no words at all
        return weights
    return np.concatenate([np.frombuffer(p.weights) / p.n for p in sorted(parts)]).astype(np.float32)


def train(documents: DataFrame, text: str = "text", rounds: int = ROUNDS) -> Model:
    """A model of all documents."""
    counts = stored(count_words(documents, text))
    classes = n_classes(counts.count())
    shared = classes ** 2 // SHARED_PART
    top = counts.orderBy(F.desc("n"), "word").limit(classes ** 2 - shared).collect()
    infrequent = counts.filter((F.col("n") < top[-1].n) | ((F.col("n") == top[-1].n) & (F.col("word") > top[-1].word))) if top else counts
    occurrences = np.zeros(shared)
    for r in infrequent.groupBy(F.pmod("word", F.lit(shared)).alias("id")).agg(F.sum("n").alias("n")).collect():
        occurrences[r.id] = r.n
    frequent = np.array([r.word for r in top], np.int64).view(np.uint64)
    own = np.zeros(classes ** 2 - shared)
    own[:len(top)] = [r.n for r in top]
    weights = Network.initial(np.concatenate([own, occurrences])).weights
    for _ in range(rounds):
        weights = _trained(documents, classes, frequent, weights, text)
    return Model(classes, frequent, weights, occurrences, infrequent)


def score(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add n_words, log_probability (the sum over all words) and mean_log_probability to the documents.

    Columns of the same names are replaced. A text without words has the sum 0 and no mean.
    """
    classes = model.n_classes
    shared = documents.sparkSession.sparkContext.broadcast((model.frequent, model.weights, np.log(model.occurrences + UNSEEN)))

    def each(texts: pa.Array) -> pa.Array:
        frequent, weights, occurrences = shared.value
        words, own = Vocabulary(frequent, classes), Network(weights, classes)
        n, n_shared, sums = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        for low, high in groups(texts):
            found, firsts = _words(Texts.of(texts[low:high]))
            ids = words.ids(found)
            around = _gaps(ids, firsts, classes ** 2)
            scores = own.log_probabilities(around, ids).astype(np.float64)
            rare = ids >= words.first_shared
            scores[rare] -= occurrences[ids[rare] - words.first_shared]
            n.append(np.diff(firsts))
            n_shared.append(per_text(rare, firsts))
            total = np.concatenate([np.zeros(1), scores.cumsum()])
            sums.append(total[firsts[1:]] - total[firsts[:-1]])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in (n, n_shared, sums)], ["n", "n_shared", "sum"])

    def infrequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(shared.value[0], classes)
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for low, high in groups(batch.column(1)):
                found, firsts = _words(Texts.of(batch.column(1)[low:high]))
                rare = words.ids(found) >= words.first_shared
                yield pa.RecordBatch.from_pydict({
                    "row": np.repeat(rows[low:high], per_text(rare, firsts)), "word": found[rare].view(np.int64)})

    row, name, part = (free_name(documents, c) for c in ("fit_row", "fit", "fit_part"))
    keyed = documents.withColumn(row, F.xxhash64(*documents.columns))
    # The mean, since repeated rows have one key and send their words as often.
    parts = (keyed.select(row, text).mapInArrow(infrequent, "row bigint, word bigint")
             .join(model.infrequent.hint("shuffle_hash"), "word", "left")
             .groupBy(F.col("row").alias(row)).agg(F.avg(F.log(F.coalesce("n", F.lit(UNSEEN)))).alias(part)))
    of, added = F.arrow_udf(each, "struct<n: bigint, n_shared: bigint, sum: double>")(F.col(text)), ("n_words", "log_probability", "mean_log_probability")
    total = F.col(name)["sum"] + F.coalesce(F.col(part) * F.col(name)["n_shared"], F.lit(0.0))
    return keyed.withColumn(name, of).join(parts.hint("shuffle_hash"), row, "left").select(
        *[c for c in documents.columns if c not in added], F.col(name)["n"].alias("n_words"), total.alias("log_probability"),
        F.try_divide(total, F.col(name)["n"]).alias("mean_log_probability"))
