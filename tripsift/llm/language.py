"""The language of a text, found by compression.

Each language has a dictionary: raw text in it, against which zstandard encodes
a document.  The dictionary that gives the smallest result shares most with the
text and names its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.words import slices, text_bytes

#: A dictionary holds the beginnings of so many documents, each of so many characters at most.
SAMPLED_DOCUMENTS = 256
SAMPLED_CHARACTERS = 512

_LEVEL = 6
#: Texts are encoded in pieces of this size, so the dictionary matters for all of a long text.
_PIECE_BYTES = 4096
#: Shorter texts are repeated up to this size: zstandard stores tiny inputs as they are.
_LEAST_BYTES = 256


@dataclass
class Languages:
    """Languages with the most common first, and a dictionary for each."""

    names: list[str]
    dictionaries: list[bytes]


def learn_languages(labelled: DataFrame) -> Languages:
    """Dictionaries from documents with a known ``lang`` (needs ``doc_id``, ``text`` and ``lang``).

    A fixed random choice of documents serves each language, so what reaches the
    driver is bounded by the number of languages.  Rows without language or text
    teach nothing.
    """
    usable = labelled.where("lang is not null and length(text) > 0")
    chance = Window.partitionBy("lang").orderBy("chance", "beginning")
    beginnings = (
        usable.select("lang", F.xxhash64("doc_id").alias("chance"), F.substring("text", 1, SAMPLED_CHARACTERS).alias("beginning"))
        .withColumn("place", F.row_number().over(chance))
        .where(F.col("place") <= SAMPLED_DOCUMENTS)
        .orderBy("lang", "place")
    )
    texts: dict[str, list[str]] = {}
    for row in beginnings.collect():
        texts.setdefault(row["lang"], []).append(row["beginning"].lower())
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    names = sorted(texts, key=lambda name: (-counts[name], name))
    return Languages(names, ["\n".join(texts[name]).encode() for name in names])


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=raw, write_content_size=False, write_checksum=False)


def _classify(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> tuple[int, float]:
    """The best language, and how much smaller its result is than the second best, as a share."""
    if len(text) < _LEAST_BYTES:
        text = (text + b" ") * -(-_LEAST_BYTES // (len(text) + 1))
    pieces = [text[i : i + _PIECE_BYTES] for i in range(0, len(text), _PIECE_BYTES)]
    sizes = np.array([sum(len(c.compress(piece)) for piece in pieces) for c in compressors])
    best = int(sizes.argmin())
    second = int(np.delete(sizes, best).min(initial=sizes.max() if len(sizes) > 1 else 2 * sizes[best]))
    return best, 1 - int(sizes[best]) / second


def identify_languages(
    docs: DataFrame, languages: Languages, least_margin: float = 0.005, keep_text: bool = True
) -> DataFrame:
    """The predicted language of every row of ``docs``.

    Returns ``lang_pred``, ``score``, ``rejected``, ``text`` (if ``keep_text``) and
    all other columns of ``docs`` in a struct ``row``, where no name can clash.

    ``score`` is the margin: by what share the best dictionary's result is
    smaller than the next.  With one known language it is compared with twice
    its size.  Margins under ``least_margin`` are rejected; between equals, the
    more common language is named.  A null text, or one without letters, is
    ``und`` with score 0 and rejected, as is every text if no language is known.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_compressor(dictionary) for dictionary in languages.dictionaries]
        for batch in slices(batches, "text"):
            texts = batch.column(1).fill_null("")
            letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(pc.utf8_lower(texts))
            names, scores = [], []
            for known, start, end in zip(letters & bool(compressors), offsets, offsets[1:]):
                best, score = _classify(data[start:end].tobytes(), compressors) if known else (None, 0.0)
                names.append("und" if best is None else languages.names[best])
                scores.append(score)
            columns = [*batch.columns[: 1 + keep_text], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    # The text travels once, beside the other columns.
    others = [name for name in docs.columns if name != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    carried = [field for field in rows.schema if keep_text or field.name != "text"]
    schema = T.StructType([*carried, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    found = rows.mapInArrow(identify, schema)
    return found.withColumn("rejected", (F.col("lang_pred") == "und") | (F.col("score") < least_margin))


def in_known_languages(docs: DataFrame, languages: Languages, least_margin: float = 0.005) -> DataFrame:
    """``docs`` without those that :func:`identify_languages` rejects."""
    kept = identify_languages(docs, languages, least_margin).where("not rejected")
    return kept.select(*(F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))
