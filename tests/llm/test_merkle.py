"""The dataset manifest against a plain computation of the same trees."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tripsift.llm.merkle import with_proofs
from tripsift.llm.queries import checked_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, found_text string, root string"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(leaves):
    """The top of a tree and, for each leaf, the digests before and after it on every level."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            first = place - place % 16
            paths[i].append(("".join(level[first:place]), "".join(level[place + 1 : first + 16])))
            at[i] = place // 16
        level = [digest(*level[i : i + 16]) for i in range(0, len(level), 16)]
    return (level[0] if level else None), paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: r[0])
        trees[source] = own, *tree([leaf(r, r[4]) for r in own])
    root, above = tree([trees[s][1] for s in sources])
    out = {}
    for source, upper in zip(sources, above):
        own, subroot, paths = trees[source]
        for row, path in zip(own, paths):
            path = path + upper
            folded = leaf(row, row[5])
            for before, after in path:
                folded = digest(before, folded, after)
            out[row[0]] = leaf(row, row[4]), subroot, root, digest(*(b + a for b, a in path)), folded, folded == root
    return out


@pytest.mark.parametrize("count", [0, 1, 17, 700])
def test_manifest_equals_plain_trees(spark, count):
    # Invented rows: one large source, many small ones, nulls, empty and changed texts.
    rows = []
    for i in range(count):
        source = [None, "é", "z", ""][i % 4] if i % 3 == 0 else "big" if i % 3 == 1 else f"s{i % 40}"
        text = [None, "", "Text \U0001f600", "x" * i][i % 4]
        rows.append((i * 7919 % 10007, source, None if i % 5 == 0 else "en", i, text, "changed" if i % 11 == 0 else text, "extra"))
    found = checked_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == count
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(rows)
    assert all(r.verified == (i % 11 != 0) for i, r in enumerate(sorted(found, key=lambda r: [x[0] for x in rows].index(r.doc_id))))


def test_repeated_rows_and_clashing_columns(spark):
    # Two equal rows are two leaves; columns named like results are replaced.
    rows = spark.createDataFrame([(1, "a", "p")] * 2 + [(2, None, "p")], "id long, grp string, path string").withColumn("leaf", F.sha2("path", 256))
    found = with_proofs(rows, "grp", ["id"], "leaf")
    assert found.columns == ["id", "grp", "leaf", "subroot", "root", "path"]
    assert sorted((r.id, len(r.path)) for r in found.collect()) == [(1, 2), (1, 2), (2, 1)]
    assert found.select("root").distinct().count() == 1
