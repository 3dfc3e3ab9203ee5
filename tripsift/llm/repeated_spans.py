"""Passages that repeat across documents, found by spans of consecutive sentences.

Every run of a few consecutive sentences is hashed, wherever it starts.  Spark
joins equal runs over the whole corpus.  The first place of a run keeps its
sentences; everywhere else they are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.llm.storage import Workspace
from tripsift.llm.words import WHITE_SPACE, Words, find_words, mix, slices


@dataclass(frozen=True)
class Spans:
    """Which runs of sentences are hashed."""

    #: A run has so many sentences, or more if they have too few words.
    sentences: int = 3
    #: Shorter runs are common phrases, not copies.
    words: int = 12
    #: A sentence longer than this is cut into phrases.
    long_sentence: int = 16
    #: They start at the word with the lowest hash of every so many, hence alike in
    #: all copies, and none is longer.
    phrase: int = 8


#: First two bytes of characters in scripts without spaces between words: Thai to Tibetan, Burmese, Khmer,
#: Chinese and Japanese with their marks and wide forms.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xEFBC, 0xEFBE), (0xF0A0, 0xF0B3)):
    _UNSPACED[_first : _last + 1] = True
#: Marks beyond ASCII that end a sentence, and closing quotes and brackets, as numbers that their bytes spell.
_ENDS = [int.from_bytes(mark.encode(), "big") for mark in "。！？．｡…।॥؟۔։።។။།"]
_QUOTES = [int.from_bytes(mark.encode(), "big") for mark in "”’»›"]


def _unspaced(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the characters that start at these bytes are of a script without spaces."""
    found = data[at] >= 0xE0
    some = at[found]
    found[found] = _UNSPACED[data[some].astype(np.int64) << 8 | data[some + 1]]
    return found


def find_units(texts: pa.Array) -> Words:
    """Words between white space; in scripts without spaces, each character is one."""
    words = find_words(texts, WHITE_SPACE)
    low, high = int(words.offsets[0]), int(words.offsets[-1])
    single = np.flatnonzero(words.data[low:high] >= 0xE0) + low
    single = single[_unspaced(words.data, single)]
    if not len(single):
        return words
    starts = np.unique(np.concatenate([words.starts, single, single + 3 + (words.data[single] >= 0xF0)]))
    ends = words.ends[np.searchsorted(words.starts, starts, side="right") - 1]
    starts, ends = starts[starts < ends], ends[starts < ends]
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return Words(words.data, starts, ends, np.searchsorted(starts, words.offsets), words.offsets)


def _sizes(words: Words) -> np.ndarray:
    """Half words up to each word: a character of a script without spaces is half a word."""
    return np.concatenate([[0], np.cumsum(2 - _unspaced(words.data, words.starts))])


def _spelled(data: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """The number that the last ``size`` bytes before each end spell."""
    return sum(data[np.maximum(ends - 1 - i, 0)].astype(np.int64) << 8 * i for i in range(size))


def _closes(words: Words) -> np.ndarray:
    """Words that end a sentence; closing quotes and brackets may follow the mark."""
    ends = np.zeros(256, bool)
    ends[list(b".!?")] = True
    quotes = np.zeros(256, bool)
    quotes[list(b"\"')]")] = True
    last = words.ends - 1
    last = np.where(quotes[words.data[last]] & (last > words.starts), last - 1, last)
    wide = np.flatnonzero(words.data[last] >= 0x80)
    stops = last[wide] + 1
    for size in (2, 3):
        quoted = np.isin(_spelled(words.data, stops, size), _QUOTES) & (stops - size > words.starts[wide])
        stops = np.where(quoted, stops - size, stops)
    closes = ends[words.data[last]]
    closes[wide] = ends[words.data[stops - 1]] | np.isin(_spelled(words.data, stops, 2), _ENDS) | np.isin(_spelled(words.data, stops, 3), _ENDS)
    return closes


def _phrase_starts(hashes: np.ndarray, sentence: np.ndarray, size: int) -> np.ndarray:
    """Words with the lowest hash of any ``size`` consecutive words of their sentence."""
    found = np.zeros(len(hashes), bool)
    windows = len(hashes) - size + 1
    if windows > 0:
        lowest = hashes[:windows].copy()
        for i in range(1, size):
            np.minimum(lowest, hashes[i : windows + i], out=lowest)
        whole = sentence[:windows] == sentence[size - 1 :]
        for i in range(size):
            found[i : windows + i] |= whole & (hashes[i : windows + i] == lowest)
    return found


def sentence_starts(words: Words, hashes: np.ndarray, spans: Spans) -> np.ndarray:
    """The first word of every sentence, in all texts of a batch.

    A sentence ends at a full stop, an exclamation or question mark of any script, a
    line break or the end of the text.
    """
    n = len(words.starts)
    low = int(words.offsets[0])
    lines = np.concatenate([[0], np.cumsum(words.data[low : int(words.offsets[-1])] == ord("\n"))])
    line = lines[words.starts - low]
    opens = np.ones(n + 1, bool)
    opens[1:-1] = _closes(words)[:-1] | (line[1:] != line[:-1])
    opens[words.bounds] = True
    starts = np.flatnonzero(opens)
    long = np.diff(_sizes(words)[starts]) > 2 * spans.long_sentence
    sentence = np.repeat(np.arange(len(long)), np.diff(starts))
    opens[:-1] |= _phrase_starts(hashes, sentence, spans.phrase) & long[sentence]
    return np.flatnonzero(opens[:-1])


def _runs(words: Words, spans: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, word after the last and hash of every run.

    The end of a run depends only on what follows its start, so equal passages
    have equal runs.
    """
    hashes = words.hashes()
    starts = sentence_starts(words, hashes, spans)
    stops = np.concatenate([starts[1:], [len(words.starts)]]) if len(starts) else starts
    texts = np.searchsorted(words.bounds, starts, side="right") - 1
    sizes = _sizes(words)
    last = np.maximum(np.arange(len(starts)) + spans.sentences - 1, np.searchsorted(sizes[stops], sizes[starts] + 2 * spans.words))
    inside = np.flatnonzero(last < len(starts))
    inside = inside[texts[last[inside]] == texts[inside]]
    begins, ends = starts[inside], stops[last[inside]]
    # hash = sum of word hash times a power of an odd number, by differences of one running sum.
    base = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.full(len(words.starts) + 1, base, np.uint64))
    inverse = np.cumprod(np.full(len(words.starts) + 1, pow(base, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
    runs = mix((sums[ends] - sums[begins]) * inverse[begins] + (ends - begins).astype(np.uint64))
    return texts[inside], begins, ends, runs


def _hasher(spans: Spans):
    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_units(batch.column(1))
            texts, begins, ends, hashes = _runs(words, spans)
            first = words.bounds[texts]
            columns = [hashes.view(np.int64), (begins - first).astype(np.int32), (ends - first).astype(np.int32)]
            doc_ids = batch.column(0).take(pa.array(texts))
            yield pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, columns)], ["doc_id", "hash", "first", "last"])

    return hash_runs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their ``repeats``, and how many words went."""
    for batch in slices(batches, "text"):
        row, texts, repeats = batch.columns
        words = find_units(texts)
        cut, gone = texts.to_pylist(), np.zeros(len(texts), np.int64)
        for i in np.flatnonzero(repeats.is_valid()).tolist():
            first, last = words.bounds[i], words.bounds[i + 1]
            keep = np.ones(last - first, bool)
            for span in repeats[i].as_py():
                keep[span["first"] : span["last"]] = False
            gone[i] = len(keep) - keep.sum()
            # Each word takes the white space after it along.
            edges = np.concatenate([[words.offsets[i]], words.starts[first + 1 : last], [words.offsets[i + 1]]])
            switch = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
            cut[i] = b"".join(words.data[edges[a] : edges[b]].tobytes() for a, b in zip(switch[::2], switch[1::2])).decode()
        yield pa.RecordBatch.from_arrays([row, pa.array(cut, texts.type), pa.array(gone)], ["row", "text", "n_removed"])


def remove_repeated_spans(docs: DataFrame, spans: Spans = Spans()) -> DataFrame:
    """``docs`` without sentences that an earlier document, or an earlier place in the same one, has too.

    Needs ``doc_id`` and ``text``; other columns stay.  Documents come in the order
    of their doc_id.  White space and ASCII case do not count.  Adds ``n_removed``
    (words removed, or characters in scripts without spaces) and ``first_docs`` (doc_ids that keep the passages removed
    here), which replace columns of the same name.

    Texts that are null, empty or shorter than a run stay as they are.  So do rows
    without a doc_id; they do not count as earlier places either.  Rows that share
    a doc_id count as one document, and lose what any of them loses.
    """
    space = Workspace(docs.sparkSession, "repeated-spans")
    narrow = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    runs = space.save(narrow.mapInArrow(_hasher(spans), "doc_id long, hash long, first int, last int"))
    place = F.struct("doc_id", "first")
    origins = runs.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("origin")).where("n > 1")
    # Saved, so that Spark can split a run that very many documents share when it joins.
    origins = space.save(origins.select("hash", "origin"))
    removed = runs.join(origins, "hash").where(place != F.col("origin"))
    # A document has no more runs than sentences, so its list fits in a row.
    removed = space.save(
        removed.groupBy("doc_id").agg(
            F.collect_list(F.struct("first", "last")).alias("repeats"), F.collect_set("origin.doc_id").alias("first_docs")
        )
    )
    space.drop(runs, origins)
    others = [name for name in docs.columns if name not in ("text", "n_removed", "first_docs")]
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), F.struct(*others).alias("others"), "text")
    removed = removed.withColumnRenamed("doc_id", "key")
    rows = rows.join(removed, "key", "left").select(F.struct("others", "first_docs").alias("row"), "text", "repeats")
    found = rows.mapInArrow(_cut, rows.drop("repeats").withColumn("n_removed", F.lit(0).cast("long")).schema)
    names = [name for name in docs.columns if name not in ("n_removed", "first_docs")]
    kept = [F.col("text") if name == "text" else F.col("row.others")[name].alias(name) for name in names]
    return found.select(*kept, "n_removed", F.coalesce("row.first_docs", F.array().cast("array<long>")).alias("first_docs"))
