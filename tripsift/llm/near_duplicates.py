"""Near-duplicate documents by bottom-k sketches.

One hash function orders all shingles.  A document's sketch is the ``k``
smallest hashes of its shingle set.  Two similar documents share most of the
sketch of their union, so:

1. inverted lists of the retained values bring together documents that share a
   rare one;
2. the sketch of the union estimates the similarity, and clearly different
   pairs go;
3. the remaining pairs are compared on their whole shingle sets.

Lists can be long: thousands of edited copies, or a passage that a third of the
corpus quotes.  Documents with the same shingle set count as one.  Lists with the
same most central document are joined, since they hold the same copies.  The
members of a list are compared in blocks, in separate tasks, and only what joins
them to components leaves a task, so neither memory nor output grows with the
square of a list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.llm.components import connected_components
from tripsift.llm.meetings import KEYS, lowest_linked, meetings, whole_meetings
from tripsift.llm.storage import Workspace
from tripsift.llm.words import WHITE_SPACE, find_words, shingles, slices
from tripsift.operators.joins import broadcast_if_bounded


@dataclass(frozen=True)
class Similarity:
    """What counts as near-duplicate, and how large sketches are."""

    #: Words of a shingle.
    shingle_words: int = 5
    #: Least Jaccard similarity, in percent, of two linked documents.
    percent: int = 80
    #: Values a sketch retains.
    sketch_size: int = 32
    #: Of a union's sketch, so many values at least belong to both documents.  Of
    #: 32 values with similarity 0.8, 26 do on average and fewer than 13 with a
    #: probability of about 2e-7.
    shared_values: int = 13
    #: Documents of a long list that are compared with as many others at a time.
    block: int = 512


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    words = find_words(texts, WHITE_SPACE)
    hashes, bounds = words.hashes(), words.bounds.tolist()
    for first, last in zip(bounds, bounds[1:]):
        yield np.unique(shingles(hashes[first:last], size))


def sketches(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (two numbers that name the shingle set) and ``sketch``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, keys, kept = [], [], []
            for found in _shingle_sets(batch.column(1), like.shingle_words):
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                kept.append(found[: like.sketch_size].view(np.int64))
            names = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
            ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            values = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept)))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), *map(pa.array, names.T.copy()), values]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key_a", "key_b", "sketch"])

    schema = "doc_id long, n_shingles long, key_a long, key_b long, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def _postings(nodes: DataFrame, like: Similarity, space: Workspace) -> DataFrame:
    """The inverted lists: ``value``, ``node``, ``weight`` (how common the node's values are).

    Documents that share at least t sketch values share one among the rarest
    m - t + 1 of those m values that occur elsewhere.  Only these are listed, so
    a passage that very many documents quote makes no list unless a document
    consists of little else.
    """
    values = nodes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("n_docs")).where("n_docs > 1")
    least = F.least(F.lit(like.shared_values), F.ceil(F.col("n_shingles") * like.percent / 100)).cast("int")
    return space.save(
        values.join(common, "value")
        .groupBy("node", "n_shingles")
        .agg(F.array_sort(F.collect_list(F.struct("n_docs", "value"))).alias("shared"))
        .select("node", "shared", (F.size("shared") - least + 1).alias("n_listed"))
        .where("n_listed > 0")
        .select(
            "node",
            F.aggregate("shared", F.lit(0.0), lambda total, x: total + F.log2(x["n_docs"])).alias("weight"),
            F.explode(F.slice("shared", F.lit(1), F.col("n_listed"))["value"]).alias("value"),
        )
    )


def _maybe_alike(sketches: np.ndarray, a: np.ndarray, b: np.ndarray, like: Similarity) -> np.ndarray:
    """Whether the sketch of the union lets each pair of documents be linked.

    Rows of ``sketches`` are filled up with distinct numbers that no hash takes part in.
    """
    union = np.sort(np.concatenate([sketches[a], sketches[b]], axis=1), axis=1)
    repeats = union[:, 1:] == union[:, :-1]
    # How many different values there are up to each place.
    rank = np.cumsum(~repeats, axis=1) + 1
    size = np.minimum(rank[:, -1] - (sketches[a] >= _FILL).sum(axis=1) - (sketches[b] >= _FILL).sum(axis=1), like.sketch_size)
    both = (repeats & (rank <= size[:, None])).sum(axis=1)
    return both * like.sketch_size >= size * like.shared_values


def _overlaps(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact sizes of the intersections of pairs of sets."""
    if len(a) < 8 * len(sets):
        return np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(a, b)], np.int64)
    # Many pairs of few sets: count by matrix products over the shingles that sets share.
    owner = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        total += has @ has.T
    return total[a, b].astype(np.int64)


#: Sketches shorter than others are filled up with numbers from here on.
_FILL = np.uint64((1 << 64) - (1 << 32))


def _comparer(like: Similarity):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_meetings(batches):
            one, two = group.column(1)[0].as_py(), group.column(2)[0].as_py()
            side, nodes = group.column(3).to_numpy(), group.column(4).to_numpy()
            sets = list(_shingle_sets(group.column(5), like.shingle_words))
            sizes = np.array([len(found) for found in sets])
            sketches = (_FILL + np.arange(len(sets) * like.sketch_size, dtype=np.uint64)).reshape(len(sets), -1)
            for row, found in zip(sketches, sets):
                row[: len(found)] = found[: like.sketch_size]
            left, right = np.flatnonzero(side == one), np.flatnonzero(side == two)
            linked = []
            for i in left.tolist():
                b = right[right > i] if one == two else right
                # Sets of too different sizes cannot be similar enough.
                b = b[100 * np.minimum(sizes[b], sizes[i]) >= like.percent * np.maximum(sizes[b], sizes[i])]
                a = np.full(len(b), i)
                linked.append(np.stack([a, b])[:, _maybe_alike(sketches, a, b, like)])
            a, b = np.concatenate(linked, axis=1) if linked else (left, left)
            both = _overlaps(sets, a, b)
            similar = (both > 0) & (100 * both >= like.percent * (sizes[a] + sizes[b] - both))
            lowest = lowest_linked(nodes, a[similar], b[similar])
            moved = lowest != nodes
            yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(lowest[moved])], ["a", "b"])

    return compare


def near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Groups of near-duplicate documents.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id that links reach, its own included) and ``kept`` (whether that is the
    document itself).

    A null text, or one without words, has no shingles and links with nothing.  A
    text of fewer words than a shingle is one shingle.  Rows that share a doc_id
    count as one document.  A row without doc_id cannot be named, so it links
    with nothing, has a null component and is kept.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    rows = space.save(sketches(docs, like))
    named = rows.where("doc_id is not null and n_shingles > 0")
    # One node for each distinct shingle set; copies link with its smallest doc_id.
    sets = named.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("node"))
    same = named.join(sets, ["key_a", "key_b"])
    nodes = same.where("doc_id = node").select("node", "n_shingles", "sketch").distinct()
    copies = same.where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))

    lists = _postings(nodes, like, space)
    # An original has more of its group's common values than any edited copy of it.
    hubs = lists.groupBy("value").agg(F.max(F.struct("weight", "node"))["node"].alias("key"))
    members = space.save(lists.join(hubs, "value").select("key", "node").distinct())
    # Most documents are in no list, and their texts should not travel.
    listed = broadcast_if_bounded(members.select("node").distinct())
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(listed, "node", "left_semi")
    compared = meetings(members, like.block).join(texts, "node").select(*KEYS, "side", "node", "text")
    links = compared.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(_comparer(like), "a long, b long")
    parts = connected_components(links.unionAll(copies), space)
    return rows.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest doc_id.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    found = near_duplicates(docs, like)
    extra = space.save(found.where("not kept").select("doc_id").distinct())
    return docs.join(extra, "doc_id", "left_anti")
