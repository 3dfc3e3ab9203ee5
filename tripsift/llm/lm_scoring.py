"""How well a text reads, by a language model that sees both sides of each word.

The model predicts a word from the two words before it and the two after it.  The
sum of the log-probabilities of all words of a text, each given its neighbours,
is its masked pseudo-likelihood: word salad and boilerplate score low, ordinary
prose scores high.

The network knows the most common words, more of them the larger the corpus.  It
predicts any other word as such, and how common that very word is among the other
words of the corpus gives its share of that prediction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.llm.storage import Workspace
from tripsift.llm.words import PUNCTUATION, find_words, slices

#: Words are numbered by how common they are; a number is a class and a member of it, of so many each at least.
SIDE = 32
WIDTH = 16
_NEIGHBOURS = (-2, -1, 1, 2)
_BATCH = 4096
#: Parameters of a network that make one row on the way to their mean.
_PIECE = 1 << 13
_PIECES = "piece int, seen long, data binary"
_PIECE_SCHEMA = pa.schema([("piece", pa.int32()), ("seen", pa.int64()), ("data", pa.binary())])


def vocabulary_side(total: int) -> int:
    """How many classes, and members of each, the vocabulary of a corpus of ``total`` words has.

    The vocabulary grows with the square root of the corpus, so that each of its
    words is seen more often in a larger one.
    """
    return max(SIDE, math.ceil(total**0.25 / 2))


@dataclass
class Network:
    """One hidden layer over the neighbours, and two softmax steps: the word's class, then the member."""

    neighbours: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, seed: int) -> Network:
        """A network that knows how common each word is, and nothing of its neighbours."""
        random = np.random.default_rng(seed)
        side = math.isqrt(len(counts))
        share = (counts + 1.0).reshape(side, side)
        scale = [(len(_NEIGHBOURS), len(counts), WIDTH), (WIDTH, side), (WIDTH, side)]
        one, two, three = (random.normal(0, 0.1, shape).astype(np.float32) for shape in scale)
        of_class = np.log(share.sum(axis=1) / share.sum()).astype(np.float32)
        return cls(one, two, of_class, three, np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, field.name).ravel() for field in fields(self)])

    def filled(self, values: np.ndarray) -> Network:
        """A network of the same shape with the parameters that :meth:`flat` lists."""
        parts, start = [], 0
        for field in fields(self):
            old = getattr(self, field.name)
            parts.append(values[start : start + old.size].astype(np.float32).reshape(old.shape))
            start += old.size
        return Network(*parts)

    def _forward(self, around: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """The hidden layer, and the probabilities of all classes and members with those picked; a column for each word."""
        hidden = np.tanh(sum(table.take(column, axis=0) for table, column in zip(self.neighbours, around)))
        group, member = np.divmod(words, len(self.class_bias))
        steps = []
        for weights, bias, picked in (
            (self.classes, self.class_bias[:, None], group),
            (self.members, np.ascontiguousarray(self.member_bias.T).take(group, axis=1), member),
        ):
            logits = weights.T @ hidden.T
            logits += bias
            logits -= logits.max(axis=0)
            np.exp(logits, out=logits)
            logits /= logits.sum(axis=0)
            steps += [logits, picked]
        return hidden, *steps

    def log_probabilities(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Of each word, given the words around it."""
        _, of_class, group, of_member, member = self._forward(around, words)
        rows = np.arange(len(words))
        return np.log(of_class[group, rows]) + np.log(of_member[member, rows])

    def learn(self, around: np.ndarray, words: np.ndarray, rate: float) -> None:
        """One step of gradient descent."""
        hidden, of_class, group, of_member, member = self._forward(around, words)
        rows = np.arange(len(words))
        of_class[group, rows] -= 1
        of_member[member, rows] -= 1
        back = (of_class.T @ self.classes.T + of_member.T @ self.members.T) * (1 - hidden * hidden)
        step = rate / len(words)
        self.classes -= step * (of_class @ hidden).T
        self.members -= step * (of_member @ hidden).T
        self.class_bias -= step * of_class.sum(axis=1)
        order, heads = _sorted(group, len(self.class_bias))
        self.member_bias[group[order[heads]]] -= step * np.add.reduceat(of_member.take(order, axis=1), heads, axis=1).T
        for table, column in zip(self.neighbours, around):
            order, heads = _sorted(column, len(table))
            sums = np.add.reduceat(back.take(order, axis=0), heads, axis=0)
            # Rare neighbours learn as fast as common ones: each row moves by its mean gradient.
            sums *= (rate / 64 / np.sqrt(np.diff(heads, append=len(order)))).astype(np.float32)[:, None]
            table[column[order[heads]]] -= sums


def _sorted(numbers: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``numbers``, and where in it each number starts."""
    # numpy sorts 16-bit integers in linear time.
    numbers = numbers.astype(np.min_scalar_type(below))
    order = np.argsort(numbers, kind="stable")
    ranked = numbers[order]
    return order, np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))


class _Reader:
    """Numbers the words of texts by a vocabulary of word hashes.

    The last two of ``size`` numbers are for all words beyond the vocabulary, and
    for what lies beyond the ends of a text.
    """

    def __init__(self, vocabulary: np.ndarray, size: int):
        self.other, self.edge = size - 2, size - 1
        self.order = np.argsort(vocabulary)
        self.hashes = vocabulary[self.order]

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Neighbours of each word, the words, their hashes, and where each text starts."""
        words = find_words(texts, PUNCTUATION)
        hashes = words.hashes()
        numbers = np.full(len(hashes), self.other)
        if len(self.hashes):
            places = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            numbers = np.where(self.hashes[places] == hashes, self.order[places], self.other)
        # Two places beyond the ends of each text.
        text = np.repeat(np.arange(len(texts)), words.counts())
        spaced = np.full(len(hashes) + 2 * len(texts) + 2, self.edge)
        at = np.arange(len(hashes)) + 2 * text + 2
        spaced[at] = numbers
        return np.stack([spaced[at + shift] for shift in _NEIGHBOURS]), numbers, hashes, words.bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, counts = np.unique(find_words(batch.column(0), PUNCTUATION).hashes(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _piece(piece: int, seen: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"piece": piece, "seen": seen, "data": values.astype(np.float32).tobytes()}], _PIECE_SCHEMA)


def _mean_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each piece over all networks; holds one piece at a time."""
    current, total, weight = None, 0.0, 0
    for batch in batches:
        for piece, seen, data in zip(*(column.to_pylist() for column in batch.columns)):
            if piece != current and weight:
                yield _piece(current, weight, total / weight)
                total, weight = 0.0, 0
            current = piece
            total = total + np.frombuffer(data, np.float32).astype(np.float64) * seen
            weight += seen
    if weight:
        yield _piece(current, weight, total / weight)


@dataclass
class LanguageModel:
    vocabulary: np.ndarray
    network: Network
    #: How often the corpus has each ``word``, by its hash.
    counts: DataFrame
    #: How many words of the corpus lie beyond the vocabulary, and how many different ones.
    others: int
    different_others: int


def train_language_model(docs: DataFrame, seed: int = 0, rate: float = 4.0) -> LanguageModel:
    """A model of all texts of ``docs`` (needs ``text``).

    Words are counted over the whole corpus, and the most common ones make the
    vocabulary.  Each task then trains a network on the documents of its
    partition, all from the same start.  The model is the mean of these networks,
    weighted by the words they have seen.  Networks are sent in pieces, and each
    piece is averaged in one task.  Only the vocabulary and one network reach the driver; their size
    grows with the square root of the corpus.  The counts of all words stay in a
    saved table.
    """
    counts = docs.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = Workspace(docs.sparkSession, "word-counts").save(counts)
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    size = vocabulary_side(total) ** 2
    common = counts.orderBy(F.desc("n"), "word").limit(size - 2).toArrow()
    vocabulary = common["word"].to_numpy().view(np.uint64)
    sizes = np.zeros(size)
    sizes[: len(common)] = common["n"].to_numpy()
    others = int(total - sizes.sum())
    sizes[size - 2] = others
    first = Network.start(sizes, seed)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, network, seen = _Reader(vocabulary, size), first.filled(first.flat()), 0
        for batch in slices(batches, "text"):
            around, words, *_ = reader.read(batch.column(0))
            # Mixed order, so that one document does not fill a step.
            order = np.random.default_rng(seed + seen).permutation(len(words))
            for start in range(0, len(words), _BATCH):
                part = order[start : start + _BATCH]
                network.learn(around[:, part], words[part], rate)
            seen += len(words)
        if seen:
            values = network.flat().astype(np.float32)
            for piece, start in enumerate(range(0, len(values), _PIECE)):
                yield _piece(piece, seen, values[start : start + _PIECE])

    trained = docs.select("text").mapInArrow(train, _PIECES)
    mean = trained.repartition("piece").sortWithinPartitions("piece", "seen").mapInArrow(_mean_pieces, _PIECES).toArrow()
    network = first
    if len(mean):
        network = first.filled(np.concatenate([np.frombuffer(data, np.float32) for data in mean.sort_by("piece")["data"].to_pylist()]))
    return LanguageModel(vocabulary, network, counts, others, different - len(common))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The masked pseudo-likelihood of every row's text.

    Needs ``doc_id`` and ``text``; returns ``doc_id``, ``n_words``,
    ``log_likelihood`` (sum over all words) and ``mean_log_likelihood`` (null for a
    null text or one without words, whose sum is 0).

    A word beyond the vocabulary that the corpus has n times has n + 1 shares of
    the probability of all such words, and a word that the corpus lacks has one.
    """
    vocabulary, network = model.vocabulary, model.network

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(vocabulary, network.member_bias.size)
        for batch in slices(batches, "text"):
            around, words, hashes, bounds = reader.read(batch.column(2))
            sums = np.zeros(len(words) + 1)
            for start in range(0, len(words), _BATCH):
                part = slice(start, start + _BATCH)
                sums[start + 1 : start + _BATCH + 1] = network.log_probabilities(around[:, part], words[part])
            sums = np.cumsum(sums)
            rare = np.flatnonzero(words == reader.other)
            lists = pa.ListArray.from_arrays(np.searchsorted(rare, bounds).astype(np.int32), hashes[rare].view(np.int64))
            columns = [*batch.columns[:2], pa.array(np.diff(bounds)), pa.array(sums[bounds[1:]] - sums[bounds[:-1]]), lists]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_words", "common", "others"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(score, f"row long, doc_id {doc_id}, n_words long, common double, others array<long>")
    # Saved, so that both uses below see the same row numbers.
    found = Workspace(docs.sparkSession, "word-scores").save(found)
    words = found.select("row", F.explode("others").alias("word"))
    # Each word is once in the counts, so they are the small side; a word without a count adds log(1).
    shares = words.join(model.counts.hint("shuffle_hash"), "word").groupBy("row").agg(F.sum(F.log(F.col("n") + 1)).alias("shares"))
    all_shares = math.log(model.others + model.different_others + 1)
    likelihood = F.col("common") + F.coalesce("shares", F.lit(0.0)) - F.size("others") * F.lit(all_shares)
    scored = found.join(shares, "row", "left").select("doc_id", "n_words", likelihood.alias("log_likelihood"))
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
