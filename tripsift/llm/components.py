"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsift.llm.storage import Workspace


def _shuffled(column: str, turn: int) -> Column:
    """A value that orders nodes at random, differently each round."""
    return F.struct(F.xxhash64(F.lit(turn), column).alias("rank"), F.col(column).alias("node"))


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """The component of every node that ``links`` (columns ``a`` and ``b``) mention.

    Returns ``node`` and ``component_id``, the smallest node of its component.
    Null ends and links of a node to itself are ignored.

    Each round every node moves to its lowest neighbour in a random order, and
    the links move along, so the number of nodes that still have links shrinks
    by a constant factor whatever the graph's shape.  All steps are joins and
    minima that combine before the shuffle, so a node with very many links is
    never gathered anywhere.
    """
    edges = space.save(
        links.where("a is not null and b is not null and a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    roots = None
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = space.save(
            both.groupBy("a")
            .agg(F.min(_shuffled("b", turn)).alias("low"))
            .select(F.col("a").alias("node"), F.least("low", _shuffled("a", turn))["node"].alias("to"))
        )
        if roots is None:
            roots = moves.withColumnRenamed("to", "root")
        else:
            step = moves.select(F.col("node").alias("root"), "to")
            moved = roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
            old, roots = roots, space.save(moved)
            if turn > 2:
                space.drop(old)
        ends = [moves.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab"]
        moved = edges.join(ends[0], "a").join(ends[1], "b").where("a_to <> b_to")
        old, edges = edges, space.save(
            moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct()
        )
        space.drop(old)
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    names = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    return roots.join(names, "root").select("node", "component_id")
