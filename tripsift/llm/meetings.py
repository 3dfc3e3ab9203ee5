"""Comparing all members of a group with each other when a group may be very large."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A meeting: the group's key, and the two blocks that meet.
KEYS = ["key", "one", "two"]


def meetings(members: DataFrame, block: int) -> DataFrame:
    """Deal the members of each group (``key``, ``node``) into blocks of about ``block``, and let all pairs of blocks meet.

    Returns ``key``, ``one``, ``two``, ``side`` (the member's own block) and
    ``node``.  Any two members of a group meet in one row set of :data:`KEYS`, which
    never exceeds about two blocks.  Groups of one member are left out.
    """
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = sizes.select("key", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("side")
    dealt = members.join(sizes, "key").select("key", "node", "blocks", side)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("key", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two"), "side", "node")


def whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One batch for each meeting; rows arrive sorted by :data:`KEYS`, which are their first columns."""
    held: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        return held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([column.to_numpy() for column in batch.columns[: len(KEYS)]])
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        if held and any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(len(KEYS))):
            edges = np.concatenate([[0], edges])
        start = 0
        for edge in edges.tolist():
            if edge > start:
                held.append(batch.slice(start, edge - start))
            yield joined()
            held.clear()
            start = edge
        held.append(batch.slice(start))
    if held:
        yield joined()


def lowest_linked(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node the smallest one that links (positions ``a`` and ``b``) reach: all that a component needs to know."""
    lowest = nodes.copy()
    while True:
        before = lowest.copy()
        low = np.minimum(lowest[a], lowest[b])
        np.minimum.at(lowest, a, low)
        np.minimum.at(lowest, b, low)
        if (lowest == before).all():
            return lowest
