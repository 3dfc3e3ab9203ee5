"""Near-duplicate embeddings by cross-polytope hashing.

A fast pseudo-random rotation (three rounds of sign flips and a Hadamard
transform) turns a vector, and the axis nearest to the result is its hash: close
vectors mostly meet at the same axis.  Two such hashes name a bucket of a table.
In each table a vector also enters the bucket of its next-nearest axis, which
finds pairs that a boundary separates.  Vectors that share a bucket are compared
exactly.

Equal vectors count as one with a weight.  A crowded bucket is split into blocks
that are compared with each other in separate tasks.  Pairs are counted where
they meet first and are never listed.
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
from tripsift.llm.words import mix


@dataclass(frozen=True)
class Hashing:
    """How vectors are hashed and compared."""

    #: Least cosine of two linked vectors.
    cosine: float = 0.98
    #: With cosine 0.98 in 64 dimensions one table finds about three of four pairs.
    tables: int = 8
    seed: int = 1
    #: Vectors of a crowded bucket that are compared with as many others at a time.
    block: int = 1024


def _unit_vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of each vector length and their vectors scaled to length 1; leaves out unusable ones."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        vectors = values.astype(np.float64).reshape(-1, size)
        largest = np.abs(vectors).max(axis=1)
        usable = np.isfinite(largest) & (largest > 0)
        vectors = vectors[usable] / largest[usable, None]
        yield rows[usable], vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """``vectors``, filled up with zeros to a power of two, after a pseudo-random rotation."""
    n, size = vectors.shape
    width = 1 << (size - 1).bit_length()
    turned = np.zeros((n, width))
    turned[:, :size] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        turned *= flip
        half = 1
        while half < width:
            pairs = turned.reshape(n, -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
    return turned / width**1.5


def _nearest_axes(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest signed axis of each vector, the next, and by how much it is further."""
    rows = np.arange(len(turned))
    lengths = np.abs(turned)
    first = lengths.argmax(axis=1)
    most = lengths[rows, first]
    lengths[rows, first] = -1
    second = lengths.argmax(axis=1)
    signed = [2 * axis + (turned[rows, axis] < 0) for axis in (first, second)]
    return signed[0], signed[1], most - lengths[rows, second]


def _buckets(vectors: np.ndarray, labels: np.ndarray, how: Hashing) -> np.ndarray:
    """Two buckets a table for each vector; a bucket's leading bits tell its table."""
    out = []
    for table in range(how.tables):
        (one, one_next, gap), (two, two_next, other_gap) = (
            _nearest_axes(_rotated(vectors, how.seed * 1000 + 2 * table + i)) for i in range(2)
        )
        switch = gap < other_gap
        probes = (one, two), (np.where(switch, one_next, one), np.where(switch, two, two_next))
        for a, b in probes:
            place = mix(mix(labels.astype(np.uint64) + np.uint64(vectors.shape[1] << 32)) ^ (a << 32 | b).astype(np.uint64))
            out.append((place >> np.uint64(8)).astype(np.int64) | table << 56)
    return np.stack(out, axis=1)


def _hasher(how: Hashing):
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, embeddings = batch.columns
            labelled = labels.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False)
            numbers = labels.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for rows, vectors in _unit_vectors(embeddings):
                rows, vectors = rows[labelled[rows]], vectors[labelled[rows]]
                if not len(rows):
                    continue
                names = b"".join(
                    hashlib.blake2b(v.tobytes() + n.tobytes(), digest_size=16).digest() for v, n in zip(vectors, numbers[rows])
                )
                names = np.frombuffer(names, np.int64).reshape(-1, 2)
                keys = _buckets(vectors, numbers[rows], how)
                lists = [_lists(x) for x in (vectors, keys)]
                columns = [ids.take(pa.array(rows)), *map(pa.array, names.T.copy()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "key_a", "key_b", "vector", "buckets"])

    return hash_vectors


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(matrix.ravel()))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _comparer(how: Hashing):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_meetings(batches):
            bucket, one, two = (group.column(i)[0].as_py() for i in range(3))
            block, nodes, copies = (group.column(i).to_numpy() for i in range(3, 6))
            vectors, keys = _matrix(group.column(6)), _matrix(group.column(7)).reshape(len(nodes), how.tables, 2)
            left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
            a, b = np.nonzero(vectors[left] @ vectors[right].T >= how.cosine)
            a, b = left[a], right[b]
            if one == two:
                a, b = a[a < b], b[a < b]
            # A pair may meet in several buckets: it counts in the lowest.
            lowest = np.full(len(a), np.iinfo(np.int64).max)
            for table in range(how.tables):
                for i in range(2):
                    shared = (keys[a, table, i, None] == keys[b, table]).any(axis=1)
                    lowest = np.where(shared, np.minimum(lowest, keys[a, table, i]), lowest)
            a, b = a[lowest == bucket], b[lowest == bucket]
            if not len(a):
                continue
            links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
            near = lowest_linked(nodes, a, b)
            linked = links > 0
            columns = [nodes[linked], links[linked].astype(np.int64), near[linked]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["node", "n_links", "near"])

    return compare


def near_vectors(embeddings: DataFrame, how: Hashing = Hashing()) -> DataFrame:
    """Links and groups of near-duplicate vectors with the same label.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors whose
    cosine reaches the threshold), ``component_id`` (the smallest vec_id that links
    reach, its own included) and ``kept`` (whether that is the vector itself).

    Vectors link with nothing if they are null, empty or zero or hold a null or
    non-finite value, and so do rows without a label or vec_id.  Vectors of
    different lengths do not link.  A row without vec_id has a null component and
    is kept.  Rows that share a vec_id count as one vector with the links of all.
    """
    space = Workspace(embeddings.sparkSession, "near-vectors")
    columns = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    schema = "vec_id long, key_a long, key_b long, vector array<double>, buckets array<long>"
    hashed = space.save(columns.mapInArrow(_hasher(how), schema))
    # Equal vectors: one node with a weight.
    names = ["key_a", "key_b"]
    nodes = hashed.groupBy(*names).agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    members = space.save(hashed.select("vec_id", *names).join(nodes, names).select("vec_id", "node", "copies"))
    nodes = hashed.join(nodes, names).where("vec_id = node").select("node", "copies", "vector", "buckets").dropDuplicates(["node"])
    nodes = space.save(nodes)

    placed = nodes.select(F.explode(F.array_distinct("buckets")).alias("key"), "node")
    rows = meetings(placed, how.block).join(nodes, "node").select(*KEYS, "side", "node", "copies", "vector", "buckets")
    found = rows.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(_comparer(how), "node long, n_links long, near long")
    found = space.save(found)

    links = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    edges = found.select(F.col("node").alias("a"), F.col("near").alias("b"))
    edges = edges.unionAll(members.select(F.col("vec_id").alias("a"), F.col("node").alias("b")))
    parts = connected_components(edges, space).withColumnRenamed("node", "vec_id")
    counts = members.join(links, "node", "left").groupBy("vec_id").agg(
        F.sum(F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    rows = columns.select("vec_id").join(counts, "vec_id", "left").join(parts, "vec_id", "left")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
