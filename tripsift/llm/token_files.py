"""Token files: a corpus as token ids in compact binary rows, and the way back.

A file row holds consecutive documents in the layout of :func:`pack`.  Rows are
written as Parquet, so Spark commits, splits and locates them on any storage.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripsift.llm import range_coder
from tripsift.llm.words import WHITE_SPACE, Words, find_words, slices

#: A row is complete when it has so many ids; blocks of one row are coded together.
ROW_IDS = 4 << 20


def _with_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """The words from ``starts`` to ``ends`` of ``data``, each with a mark behind it as a word of its own."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum())
    text = np.full(len(at) + 3 * len(sizes), ord(" "), np.uint8)
    text[at + np.repeat(3 * np.arange(len(sizes)), sizes)] = data[at + np.repeat(starts - before, sizes)]
    text[before + sizes + 3 * np.arange(len(sizes)) + 1] = 0
    return text.tobytes().decode()


class WordTokenizer:
    """Token ids of texts, for tokenizers that treat each word between white space by itself.

    Each distinct word is tokenized once and then looked up: a table maps word
    hashes to ids met before.  It starts afresh when it holds ``MOST_IDS``.  Where the
    tokenizer's normalizer lower-cases, words that differ in case only share an entry.
    """

    SLOTS = 1 << 21
    MOST_IDS = 1 << 23
    CALL_BYTES = 1 << 17
    #: The tokenizer takes less time for a word in a short text.
    TEXT_WORDS = 128

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # A word of its own between others shows where their ids end.
        self.mark = self.tokenizer.encode("\0", add_special_tokens=False).ids
        normalizer = self.tokenizer.normalizer
        self.lower_cases = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        # Tokens such as those for the end of a text can depend on case all the same.
        self.added = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.starts, self.sizes = np.zeros(self.SLOTS, np.int32), np.zeros(self.SLOTS, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def _tokenize(self, words: Words, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the ``picked`` words, and how many each has."""
        # The tokenizer keeps about a hundred bytes for each byte of a call until it ends.
        calls = np.cumsum(words.ends[picked] - words.starts[picked]) // self.CALL_BYTES
        parts = [self._call(words, part) for part in np.split(picked, np.flatnonzero(np.diff(calls)) + 1)]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([counts for _, counts in parts])

    def _call(self, words: Words, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = words.starts[picked], words.ends[picked]
        if len(self.mark) == 1:
            parts = range(0, len(picked), self.TEXT_WORDS)
            texts = [_with_marks(words.data, starts[i : i + self.TEXT_WORDS], ends[i : i + self.TEXT_WORDS]) for i in parts]
            encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array(found.ids, np.int32) for found in encoded])
            marks = np.flatnonzero(ids == self.mark[0])
            if len(marks) == len(picked):
                return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        texts = [words.data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
        each = [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in each for i in ids], np.int32), np.array([len(ids) for ids in each])

    def _has_added(self, words: Words) -> bool:
        text = words.data[words.offsets[0] : words.offsets[-1]].tobytes().lower()
        return any(token in text for token in self.added)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, and how many each text has."""
        words = find_words(texts, WHITE_SPACE)
        if self.used > self.MOST_IDS:
            self._clear()
        hashes = words.hashes(fold_case=self.lower_cases and not self._has_added(words))
        slots = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        starts, sizes = self.starts[slots], self.sizes[slots]
        new = np.flatnonzero(self.keys[slots] != hashes)
        if len(new):
            keys, first, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            ids, counts = self._tokenize(words, new[first])
            begins = self.used + np.cumsum(counts) - counts
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), np.int32)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            starts[new], sizes[new] = begins[same], counts[same]
            slots = (keys & np.uint64(self.SLOTS - 1)).astype(np.int64)
            self.keys[slots], self.starts[slots], self.sizes[slots] = keys, begins, counts
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        return ids, np.diff(ends[words.bounds])


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept for later tasks of the same worker process."""
    # A task has one core; threads of the tokenizer would only take time from other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def pack(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """Documents as bytes: numbers of documents and ids, doc_ids, sizes, sizes of the codes, the codes.

    All numbers are little-endian 64-bit integers.
    """
    codes = range_coder.encode(ids)
    numbers = [[len(doc_ids), len(ids)], doc_ids, sizes, [len(code) for code in codes]]
    return b"".join([*(np.asarray(x, "<i8").tobytes() for x in numbers), *codes])


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``doc_ids``, ``sizes`` and ``ids`` that :func:`pack` wrote; raises if a block is damaged."""
    n_docs, n_ids = np.frombuffer(data, "<i8", 2).tolist()
    # The table of common ids comes before the blocks.
    n_codes = 1 - (-n_ids // range_coder.BLOCK)
    numbers = np.frombuffer(data, "<i8", 2 * n_docs + n_codes, 16)
    ends = 16 + numbers.nbytes + np.concatenate([[0], np.cumsum(numbers[2 * n_docs :])])
    codes = [data[a:b] for a, b in zip(ends, ends[1:])]
    return numbers[:n_docs], numbers[n_docs : 2 * n_docs], range_coder.decode(codes, n_ids)


def to_token_rows(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """``docs`` as token files, in ascending order of doc_id.

    Needs ``doc_id`` and ``text``; other columns are dropped.  ``tokenizer`` is a
    tokenizer file that treats words between white space apart; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  Each document
    ends with ``end_id``; a null or empty text has only that.  Rows without a
    doc_id come first and count as doc_id -1.  Documents that share a doc_id
    follow each other in the order of their texts.

    Returns ``part`` and ``place`` (their order is that of the documents),
    ``first_doc``, ``n_docs``, ``n_ids`` and ``data``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        part, place = 0, 0

        def row() -> pa.RecordBatch:
            doc_ids, sizes, ids = (np.concatenate(x) for x in zip(*waiting))
            values = [part, place, int(doc_ids[0]), len(doc_ids), len(ids), pack(doc_ids, sizes, ids)]
            return pa.RecordBatch.from_pylist([dict(zip(names, values))], schema)

        for batch in slices(batches, "text", max_bytes=1 << 20):
            part = batch.column(0)[0].as_py()
            ids, sizes = encoder.encode(batch.column(2))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            waiting.append((batch.column(1).to_numpy(zero_copy_only=False), sizes + 1, ids))
            if sum(len(x[2]) for x in waiting) >= ROW_IDS:
                yield row()
                waiting.clear()
                place += 1
        if waiting:
            yield row()

    names = ["part", "place", "first_doc", "n_docs", "n_ids", "data"]
    schema = pa.schema([(name, pa.binary() if name == "data" else pa.int64()) for name in names])
    ordered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "text").mapInArrow(
        write, "part long, place long, first_doc long, n_docs long, n_ids long, data binary"
    )


def read_token_rows(rows: DataFrame) -> DataFrame:
    """Every document of token files that :func:`to_token_rows` made.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    Only the rows' sizes are added up in one place.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids, sizes, ids = unpack(data.as_py())
                ends = np.cumsum(sizes)
                raw = ids.astype("<u4").tobytes()
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                columns = [doc_ids, start + ends - sizes, sizes, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.select("part", "place", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    placed = rows.select("part", "place", "data").join(F.broadcast(starts), ["part", "place"])
    return placed.select("start", "data").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
