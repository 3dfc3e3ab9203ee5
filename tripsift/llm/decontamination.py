"""Passages of benchmark items in training documents.

Training texts are indexed shard by shard (:mod:`tripsift.llm.fm_index`) and the
benchmark's phrases are searched in every index.  A shard is some megabytes of
consecutive documents, so a task's memory does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.fm_index import FMIndex
from tripsift.llm.storage import Workspace
from tripsift.llm.words import PUNCTUATION, Words, find_words, slices

#: Benchmark text searched in one pass.  A larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20


@dataclass
class PhraseGroup:
    """Distinct phrases of one length (rows of symbols); items of phrase i are ``owners[bounds[i]:bounds[i + 1]]``."""

    rows: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray


@dataclass
class Phrases:
    """The phrases of some benchmark items, over a vocabulary of the items' words."""

    #: Word hashes in ascending order; word i has symbol i + 1.
    vocabulary: np.ndarray
    #: Phrases of one length each, shortest first.
    groups: list[PhraseGroup]
    items: list[str | None]

    @classmethod
    def of(cls, items: list[tuple[object, str | None]], window: int) -> Phrases:
        words = find_words(pa.array([text for _, text in items], pa.large_string()), PUNCTUATION)
        vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
        symbols = symbols.astype(np.int64) + 1
        # The item that each word belongs to, and how long a phrase from there is.
        owner = np.repeat(np.arange(len(items)), words.counts())
        size = np.minimum(words.counts(), window)[owner]
        first = np.arange(len(symbols))
        whole = first + size <= words.bounds[1:][owner]
        groups = []
        for length in np.unique(size).tolist():
            starts = first[whole & (size == length)]
            rows, which = np.unique(symbols[starts[:, None] + np.arange(length)], axis=0, return_inverse=True)
            which, owners = np.unique(np.stack([which.ravel(), owner[starts]]), axis=1)
            groups.append(PhraseGroup(rows, np.searchsorted(which, np.arange(len(rows) + 1)), owners))
        return cls(vocabulary, groups, [None if name is None else str(name) for name, _ in items])

    def occurrences(self, words: Words) -> Iterator[tuple[PhraseGroup, np.ndarray, np.ndarray]]:
        """Per phrase group: the phrase of every occurrence, and the word at which it starts.

        The index covers all words of the shard.  No phrase has a word from outside the
        vocabulary, so those are 0 in it, as are the ends of texts.
        """
        if not self.groups or not len(words.starts):
            return
        hashes = words.hashes()
        # Most words are told apart by a few bits of their hash.
        near = np.zeros(1 << 20, dtype=bool)
        near[self.vocabulary & np.uint64(len(near) - 1)] = True
        maybe = np.flatnonzero(near[hashes & np.uint64(len(near) - 1)])
        places = np.searchsorted(self.vocabulary, hashes[maybe])
        places[places == len(self.vocabulary)] = 0
        # Text i has i ends before it.
        ends = words.bounds[1:] + np.arange(len(words.bounds) - 1)
        shard = np.zeros(len(hashes) + len(ends), np.int64)
        inside = np.ones(len(shard), bool)
        inside[ends] = False
        shard[np.flatnonzero(inside)[maybe]] = np.where(self.vocabulary[places] == hashes[maybe], places + 1, 0)

        index = FMIndex(shard, len(self.vocabulary) + 1)
        for group in self.groups:
            found, low, high = index.search(group.rows)
            if len(found):
                starts = index.locate(ranges(low, high))
                yield group, np.repeat(found, high - low), starts - np.searchsorted(ends, starts)


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` up to its ``high``, end to end."""
    many = high - low
    return np.arange(int(many.sum())) + np.repeat(low - np.cumsum(many) + many, many)


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size >= BLOCK_BYTES:
            yield Phrases.of(block, window)
            block, size = [], 0
    yield Phrases.of(block, window)


def _hits(words: Words, phrases: Phrases) -> tuple[np.ndarray, list[set[str]]]:
    """Whether each word lies in an occurrence, and the items found in each text."""
    edges = np.zeros(len(words.starts) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(words.bounds) - 1)]
    for group, which, starts in phrases.occurrences(words):
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + group.rows.shape[1], -1)
        texts = np.searchsorted(words.bounds, starts, side="right") - 1
        low, high = group.bounds[which], group.bounds[which + 1]
        pairs = np.repeat(texts, high - low) * len(phrases.items) + group.owners[ranges(low, high)]
        for text, item in zip(*(x.tolist() for x in np.divmod(np.unique(pairs), len(phrases.items)))):
            if phrases.items[item] is not None:
                items[text].add(phrases.items[item])
    return np.cumsum(edges)[:-1] > 0, items


def _runs(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()
    return [{"first": a, "last": b} for a, b in zip(edges[::2], edges[1::2])]


def _without(text: str | None, words: Words, i: int, passages: list[dict[str, int]]) -> str | None:
    """Text i without its passages, from the first letter of each to its last."""
    if not passages:
        return text
    first, place, parts = words.bounds[i], words.offsets[i], []
    for passage in passages:
        parts.append(words.data[place : words.starts[first + passage["first"]]].tobytes())
        place = words.ends[first + passage["last"] - 1]
    parts.append(words.data[place : words.offsets[i + 1]].tobytes())
    return b"".join(parts).decode()


def _searched(docs: DataFrame, columns: list[str], benchmark: DataFrame, window: int, texts: str) -> DataFrame:
    """``columns`` as a struct ``row`` with what was found, and the text without passages if ``texts`` is "cut".

    Several blocks of phrases take several passes; each adds to what earlier ones found.
    """
    space = Workspace(docs.sparkSession, "decontamination")
    row = F.struct(*(F.col(name) for name in columns)).alias("row")
    found = docs.select(row, "text", *(F.lit(None).cast(kind).alias(name) for name, kind in _found_columns()))
    blocks = _blocks(benchmark, window)
    phrases = next(blocks)
    while phrases is not None:
        following = next(blocks, None)
        output = "keep" if following is not None else texts
        schema = T.StructType([f for f in found.schema if output != "drop" or f.name != "text"])
        found = found.mapInArrow(_searcher(phrases, output), schema)
        if following is not None:
            found = space.save(found)
        phrases = following
    return found


def _found_columns() -> list[tuple[str, str]]:
    return [("n_words", "long"), ("passages", "array<struct<first:long,last:long>>"), ("item_ids", "array<string>")]


def _searcher(phrases: Phrases, output: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, texts, _, earlier, names = batch.columns
            words = find_words(texts, PUNCTUATION)
            hit, items = _hits(words, phrases)
            for i in np.flatnonzero(earlier.is_valid()):
                for passage in earlier[i].as_py():
                    hit[words.bounds[i] + passage["first"] : words.bounds[i] + passage["last"]] = True
                items[i].update(names[i].as_py())
            passages = [_runs(hit[a:b]) if hit[a:b].any() else [] for a, b in zip(words.bounds, words.bounds[1:])]
            if output == "cut" and hit.any():
                cut = [_without(text.as_py() if not found else "", words, i, found) for i, (text, found) in enumerate(zip(texts, passages))]
                texts = pa.array(cut, texts.type)
            columns = [row] if output == "drop" else [row, texts]
            columns += [pa.array(words.counts()), pa.array(passages, earlier.type), pa.array([sorted(x) for x in items], names.type)]
            yield pa.RecordBatch.from_arrays(columns, [n for n in batch.schema.names if n != "text" or output != "drop"])

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie in passages of ``benchmark``.

    Words are runs of letters and digits; ASCII case does not count.  A phrase is
    any ``window`` consecutive words of an item, or a shorter item as a whole.
    Takes ``doc_id`` and ``text`` and returns one row per row: ``doc_id``,
    ``n_words``, ``passages`` (first word and the word after the last of each
    merged passage, in order) and ``item_ids`` (of the items found, as text).
    A null or empty text has no words, and a null or empty item no phrases.
    Items without an item_id are searched too, but not named.
    """
    return _searched(docs, ["doc_id"], benchmark, window, "drop").select("row.doc_id", "n_words", "passages", "item_ids")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with every passage that :func:`find_passages` finds cut from its text.

    Columns stay as they are, other texts too.  A document goes if all its words
    were cut.
    """
    found = _searched(docs, [name for name in docs.columns if name != "text"], benchmark, window, "cut")
    cut = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"])
    kept = found.where((cut == 0) | (cut < F.col("n_words")))
    return kept.select(*(F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))
