"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A text column arrives as one Arrow buffer with all texts end to end.  Finding
and hashing words there takes a few array passes instead of a Python object per
word.  Every separator is an ASCII character, so bytes can be classified one by
one: no byte of a longer UTF-8 character is ever taken for a separator.
"""

from __future__ import annotations

import contextlib
import ctypes
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Words are runs of anything but white space (tab to carriage return, and space).
WHITE_SPACE = _separators((0x09, 0x0D), (0x20, 0x20))
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
PUNCTUATION = _separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
#: Keeps the first n bytes of eight, for n up to 8.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
#: Longer words are hashed one by one.
_LONG_WORD = 256


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit values that spreads every input bit over the output."""
    x = values + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch of texts: byte positions, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Text i holds words ``bounds[i]`` up to ``bounds[i + 1]``.
    bounds: np.ndarray
    #: Text i holds bytes ``offsets[i]`` up to ``offsets[i + 1]`` of ``data``.
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` reads A-Z as a-z."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        low, high = int(self.starts[0]), int(self.ends[-1])
        text = np.zeros(high - low + 8, dtype=np.uint8)
        text[:-8] = _LOWER[self.data[low:high]] if fold_case else self.data[low:high]
        # eights[i] is the number that the eight bytes from i on spell.
        eights = np.ndarray(len(text) - 7, dtype="<u8", buffer=text, strides=(1,))
        starts, left = self.starts - low, self.ends - self.starts
        out = mix(left.astype(np.uint64)) ^ (eights[starts] & _FIRST_BYTES[np.minimum(left, 8)])
        out = mix(out)
        active = np.flatnonzero((left > 8) & (left <= _LONG_WORD))
        place = 8
        while len(active):
            part = eights[starts[active] + place] & _FIRST_BYTES[np.minimum(left[active] - place, 8)]
            out[active] = mix(out[active] ^ part)
            place += 8
            active = active[left[active] > place]
        for i in np.flatnonzero(left > _LONG_WORD):
            word = text[starts[i] : starts[i] + left[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and the offsets of its texts; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    bytes_ = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return bytes_, offsets


def find_words(texts: pa.Array, separators: np.ndarray) -> Words:
    """Where the words of each text lie; a word never runs on into the next text."""
    data, offsets = text_bytes(texts)
    low, high = int(offsets[0]), int(offsets[-1])
    inside = ~separators[data[low:high]]
    bounds = offsets - low
    filled = np.flatnonzero(np.diff(bounds))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = bounds[:-1][filled]
    opens[heads] = inside[heads]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    tails = bounds[1:][filled] - 1
    closes[tails] = inside[tails]
    starts = np.flatnonzero(opens)
    return Words(
        data=data,
        starts=starts + low,
        ends=np.flatnonzero(closes) + 1 + low,
        bounds=np.searchsorted(starts, bounds),
        offsets=offsets,
    )


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text in ``column``, or one row."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        if not len(texts):
            continue
        _, offsets = text_bytes(texts)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield batch.slice(first, last - first)
            first = last
    _give_back_memory()


def _give_back_memory() -> None:
    """Return freed memory to the system: a Python worker waits for later tasks, beside others on its machine."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # only the GNU C library has it
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words of one text; all words if there are fewer."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = hashes[: len(hashes) - size + 1].copy()
    for shift in range(1, size):
        out = mix(out) + hashes[shift : len(hashes) - size + 1 + shift]
    return mix(out + np.uint64(size))
