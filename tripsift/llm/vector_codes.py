"""Vectors compressed to one byte for each part, with codebooks learned from them.

Components become whole numbers, and vectors are cut into equal parts.  Each part
has its own codebook, learned by Lloyd's rounds: parts go to their nearest entry,
and entries move to the mean of their parts.

A round compares a tree over the parts with a tree over the entries.  Nodes keep
the box around their members.  The distances between two boxes rule out entries
for all parts of a node at once; when one entry is left, the node goes to it whole
and adds its stored sum.  Only parts in leaves where several entries remain are
compared one by one.  All of it is exact, so the result does not depend on how
the vectors are stored or dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.llm.storage import Workspace

#: Vectors keep this many steps for each unit.
STEPS = 1024
#: Parts compared one by one where several entries remain.
_LEAF = 64


@dataclass(frozen=True)
class Codebooks:
    """Entries of each part's codebook, as whole numbers: parts x entries x components."""

    entries: np.ndarray

    def listed(self) -> str:
        """All components by part, entry and position, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


class _Tree:
    """A balanced tree over points, whose nodes are slices of ``order``."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        self.start, self.end, self.left = [0], [len(points)], []
        low, high = [], []
        for node in range(2 * len(points)):
            if node == len(self.start):
                break
            start, end = self.start[node], self.end[node]
            members = points[self.order[start:end]]
            low.append(members.min(axis=0))
            high.append(members.max(axis=0))
            if end - start <= leaf:
                self.left.append(-1)
                continue
            half = (end - start) // 2
            widest = (high[-1] - low[-1]).argmax()
            self.order[start:end] = self.order[start:end][np.argpartition(members[:, widest], half)]
            self.left.append(len(self.start))
            self.start += [start, start + half]
            self.end += [start + half, end]
        self.low, self.high = np.array(low), np.array(high)
        self.sums = np.concatenate([np.zeros_like(points[:1]), np.cumsum(points[self.order], axis=0)])


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (the first of several), and for each entry the number and sum of its points."""
    chosen = np.zeros(len(points), dtype=np.int64)
    counts, sums = np.zeros(len(entries), dtype=np.int64), np.zeros_like(entries)
    if not len(points):
        return chosen, counts, sums
    tree, book = _Tree(points, _LEAF), _Tree(entries, 1)
    children = np.array(book.left)
    # Whole numbers below 2^53 are exact in doubles, which multiply much faster.
    most = max(np.abs(points).max(), np.abs(entries).max())
    number = np.float64 if 4 * points.shape[1] * int(most) ** 2 < 2**53 else np.int64
    exact_points, exact_entries = points.astype(number), entries.astype(number)
    squares = (exact_entries**2).sum(axis=1)
    waiting = [(0, np.array([0]))]
    while waiting:
        node, among = waiting.pop()
        low, high = tree.low[node], tree.high[node]
        apart = np.maximum(np.maximum(book.low[among] - high, low - book.high[among]), 0)
        across = np.maximum(book.high[among] - low, high - book.low[among])
        among = among[(apart**2).sum(axis=1) <= (across**2).sum(axis=1).min()]
        start, end = tree.start[node], tree.end[node]
        if len(among) == 1 and children[among[0]] < 0:
            entry = book.order[book.start[among[0]]]
            chosen[tree.order[start:end]] = entry
            counts[entry] += end - start
            sums[entry] += tree.sums[end] - tree.sums[start]
        elif tree.left[node] < 0:
            members = tree.order[start:end]
            left = np.sort(np.concatenate([book.order[book.start[i] : book.end[i]] for i in among]))
            distances = squares[left] - 2 * (exact_points[members] @ exact_entries[left].T)
            chosen[members] = nearest = left[distances.argmin(axis=1)]
            np.add.at(counts, nearest, 1)
            np.add.at(sums, nearest, points[members])
        else:
            inner = children[among] >= 0
            among = np.concatenate([among[~inner], children[among[inner]], children[among[inner]] + 1])
            waiting += [(tree.left[node], among), (tree.left[node] + 1, among)]
    return chosen, counts, sums


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Parts x vectors x components; refuses numbers whose squared distances could overflow 64 bits."""
    numbers = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if numbers.size and 4 * len(numbers) // len(vectors) * int(np.abs(numbers).max()) ** 2 >= 2**63:
        raise ValueError("the components are too large to be coded exactly")
    return numbers.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def whole_vectors(space: Workspace, vectors: DataFrame, vector: str, parts: int) -> DataFrame:
    """Usable rows of ``vectors`` with ``vector`` in whole steps, as a stored table.

    Vectors that are null or hold a null or non-finite component are left out.
    If lengths differ or cannot be cut into equal parts, zeros fill up the end.
    """
    finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    kept = vectors.where(F.col(vector).isNotNull() & finite)
    longest = kept.agg(F.coalesce(F.max(F.size(vector)), F.lit(0))).first()[0]
    width = parts * max(1, -(-longest // parts))
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS))
    filled = F.concat(steps, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))
    return space.save(kept.withColumn(vector, filled))


def learn_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks:
    """Codebooks for rows of :func:`whole_vectors`.

    They start as the vectors with the smallest ``key`` (null comes last), and an
    entry that no part is nearest to stays as it is.  Means are rounded down.
    Only the codebooks reach the driver; their size is fixed.
    """
    first = vectors.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).select(vector).collect()
    books = np.array([row[0] for row in first], dtype=np.int64)
    books = books.reshape(len(first), parts, -1 if len(first) else 1).transpose(1, 0, 2).copy()

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], dtype=np.int64), np.zeros_like(books)
        for batch in batches:
            for part, points in enumerate(_parts(batch.column(0), parts)):
                _, more, added = _nearest(points, books[part])
                counts[part] += more
                sums[part] += added
        # Position 0 holds the count, and the others the sum of each component.
        cells = np.concatenate([counts[..., None], sums], axis=2)
        used = np.broadcast_to(counts[..., None] > 0, cells.shape)
        yield pa.RecordBatch.from_arrays([*(pa.array(axis.astype(np.int32)) for axis in np.nonzero(used)), pa.array(cells[used])], ["part", "entry", "position", "total"])

    for _ in range(rounds if len(first) else 0):
        found = vectors.select(vector).mapInArrow(totals, "part int, entry int, position int, total long")
        found = found.groupBy("part", "entry", "position").agg(F.sum("total")).collect()
        cells = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        part, entry, position, total = np.array(found, dtype=np.int64).T
        cells[part, entry, position] = total
        used = cells[..., 0] > 0
        books[used] = cells[used][:, 1:] // cells[used][:, :1]
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, vector: str, codebooks: Codebooks) -> DataFrame:
    """Rows of :func:`whole_vectors` with ``vector`` replaced by ``code`` and ``error``.

    ``code`` has two hexadecimal digits for the entry of each part, and ``error`` is
    the squared distance between the vector and what the code stands for.
    """
    books = codebooks.entries
    others = [name for name in vectors.columns if name not in (vector, "code", "error")]
    kept = vectors.select(*others, vector)
    schema = kept.drop(vector).withColumn("code", F.lit("")).withColumn("error", F.lit(0).cast("long")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], 0
            for points, book in zip(_parts(batch.column(len(others)), len(books)), books):
                chosen = _nearest(points, book)[0]
                codes.append(chosen)
                errors = errors + ((points - book[chosen]) ** 2).sum(axis=1)
            texts = [bytes(row).hex() for row in np.stack(codes, axis=1).tolist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], pa.array(texts, pa.string()), pa.array(errors, pa.int64())], schema.names)

    return kept.mapInArrow(encode, schema)
