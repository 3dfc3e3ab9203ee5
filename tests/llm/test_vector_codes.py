"""Vector codes against plain rounds that compare every part with every entry."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tripsift.llm.queries import coded_vectors
from tripsift.llm.vector_codes import _nearest

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def expected(rows):
    """Codes, errors and codebooks by definition."""
    usable = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    usable.sort(key=lambda r: r[0])
    vectors = np.floor(np.array([r[1] for r in usable], dtype=np.float32).astype(float) * 1024).astype(int)
    parts = vectors.reshape(len(usable), 4, -1).transpose(1, 0, 2)
    books = parts[:, :256].copy()

    def assign():
        return [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books)]

    for _ in range(4):
        for part, distances in enumerate(assign()):
            nearest = distances.argmin(axis=1)
            for entry in set(nearest.tolist()):
                books[part, entry] = parts[part][nearest == entry].sum(axis=0) // (nearest == entry).sum()
    distances = np.array(assign())
    codes = distances.argmin(axis=2).T
    errors = distances.min(axis=2).sum(axis=0)
    labels = Counter()
    for row, error in zip(usable, errors.tolist()):
        labels[row[2]] += error
    listed = sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return {r[0]: (bytes(c.tolist()).hex(), e, labels[r[2]], listed) for r, c, e in zip(usable, codes, errors.tolist())}


@pytest.mark.parametrize("count", [0, 3, 900])
def test_codes_equal_plain_rounds(spark, scratch, count):
    # Invented vectors: loose clusters, one crowd of copies, and unusable ones.
    random = np.random.default_rng(count)
    centers = random.normal(size=(20, 16))
    vectors = (centers[random.integers(0, 20, count)] + random.normal(scale=0.05, size=(count, 16))).astype(np.float32)
    vectors[count // 2 : count // 2 + 300] = vectors[:1]
    rows = [(int(i), v.tolist(), None if i % 7 == 0 else int(i % 3), "x") for i, v in zip(random.permutation(count), vectors)]
    bad = [(5000, None, 1, "x"), (5001, [None] * 16, 1, "x"), (5002, [float("nan")] + [0.0] * 15, 1, "x"), (5003, [float("-inf")] * 16, None, "x")]
    spark.createDataFrame(rows + bad, SCHEMA).repartition(4).write.parquet(f"{scratch}/embeddings.parquet")
    found = coded_vectors(spark, scratch).collect()
    assert len(found) == count
    assert {r.vec_id: tuple(r)[1:] for r in found} == (expected(rows + bad) if count else {})


def test_trees_find_the_nearest_entry():
    random = np.random.default_rng(1)
    for spread in (1, 20, 3000, 2**28):
        entries = random.integers(-spread, spread + 1, (200, 3))
        points = entries[random.integers(0, 200, 2000)] + random.integers(-2, 3, (2000, 3))
        chosen, counts, sums = _nearest(points, entries)
        distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (chosen == distances.argmin(axis=1)).all()
        assert (counts == np.bincount(chosen, minlength=200)).all()
        assert (sums[chosen[0]] == points[chosen == chosen[0]].sum(axis=0)).all()


def test_lengths_that_differ_are_filled_with_zeros(spark, scratch):
    rows = [(1, [0.5] * 6, None, "x"), (2, [0.5] * 6 + [0.0, 0.0], None, "x"), (3, [], None, "x"), (None, [1.0], None, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    found = {r.vec_id: (r.code, r.error) for r in coded_vectors(spark, scratch).collect()}
    assert found[1] == found[2] and found[3] != found[1] and len(found) == 4
    assert all(error == 0 for _, error in found.values())
