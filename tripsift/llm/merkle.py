"""A manifest of a dataset: one digest that vouches for every row, and a proof for each.

Rows are the leaves of a Merkle tree for each group, and the groups' tops are the
leaves of a last tree, whose top is the digest of the dataset.  A level is built
by spreading the children of each parent over columns, one for each slot.  All of
them together make the parent's digest; all but one are that child's siblings.
With these, from the leaf to the top, anyone can check a row against the digest
of the dataset without the other rows.

Digests are SHA-256 as lowercase hexadecimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsift.llm.numbering import number_in_order
from tripsift.llm.storage import Workspace
from tripsift.operators.joins import broadcast_if_bounded


_NO_STEPS = "CAST(array() AS array<struct<before:string,after:string>>)"


def row_digest(*fields: Column) -> Column:
    """The digest of one row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(path: Column) -> Column:
    """The digest of all siblings on the way from a leaf to the top."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The top that follows from ``leaf`` and its siblings; another than the dataset's if the row was changed."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The level above ``nodes``, with the children of each parent in columns."""
    slots = [F.first(F.when(F.col("place") % fanout == s, F.col("node")), ignorenulls=True).alias(f"slot_{s}") for s in range(fanout)]
    parents = nodes.groupBy("tree", F.expr(f"place div {fanout}").alias("place"), F.expr(f"(n + {fanout - 1}) div {fanout}").alias("n"))
    return parents.agg(*slots).withColumn("digest", F.sha2(F.concat_ws("", *(f"slot_{s}.digest" for s in range(fanout))), 256))


def _children(parents: DataFrame, fanout: int, *keep: str) -> DataFrame:
    """Each child with the path from it to the top: its siblings, then those of the parents above."""
    digests = [f"slot_{s}.digest" for s in range(fanout)]
    slots = [
        F.struct(
            F.lit(s).alias("slot"),
            F.col(f"slot_{s}").alias("node"),
            F.concat_ws("", *digests[:s]).alias("before"),
            F.concat_ws("", *digests[s + 1 :]).alias("after"),
        )
        for s in range(fanout)
    ]
    filled = F.filter(F.array(*slots), lambda slot: slot["node"].isNotNull())
    children = parents.select("tree", "place", "path", *keep, F.explode(filled).alias("child"))
    path = F.concat(F.array(F.struct("child.before", "child.after")), "path")
    return children.select("tree", (F.col("place") * fanout + F.col("child.slot")).alias("place"), "child.node", path.alias("path"), *keep)


def _climb(space: Workspace, nodes: DataFrame, largest: int, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes``, from below, and the top digest of each tree."""
    levels, tops = [], nodes.where("n = 1").select("tree", "node.digest")
    while largest > 1:
        parents = space.save(_parents(nodes.where("n > 1"), fanout))
        levels.append(parents)
        tops = tops.unionByName(parents.where("n = 1").select("tree", "digest"))
        nodes = parents.select("tree", "place", "n", F.struct("digest").alias("node"))
        largest = -(-largest // fanout)
    return levels, tops


def _descend(levels: list[DataFrame], fanout: int) -> DataFrame:
    """The lowest of ``levels`` with the path from each parent to the top of its tree."""
    lowest = levels[-1].withColumn("path", F.expr(_NO_STEPS))
    for parents in reversed(levels[:-1]):
        above = _children(lowest, fanout).select("tree", "place", "path")
        lowest = parents.join(above, ["tree", "place"], "left").withColumn("path", F.coalesce("path", F.expr(_NO_STEPS)))
    return lowest


def with_proofs(rows: DataFrame, group: str, order: list[str], leaf: str, fanout: int = 16) -> DataFrame:
    """``rows`` with ``subroot`` (top of its group), ``root`` (digest of the dataset) and ``path``.

    ``leaf`` names the column of row digests.  The leaves of a group ascend by
    ``order``, and groups by ``group``, null first.  Every ``fanout`` consecutive
    nodes have a parent, until one is left; a lone leaf is the top of its group.
    ``path`` lists for each level the digests ``before`` and ``after`` the row's own.

    Columns of ``rows`` with one of these three names are replaced.  An empty
    table gives no rows.  Rows that agree in ``order`` follow each other by their
    digests.  All columns of ``rows`` are shuffled, so leave texts out.
    """
    space = Workspace(rows.sparkSession, "manifest")
    places = [f"order_{i}" for i in range(len(order))]
    keyed = rows.select(
        F.col(group).alias("group"),
        *(F.col(name).alias(place) for name, place in zip(order, places)),
        F.col(leaf).alias("digest"),
        F.struct(*(name for name in rows.columns if name not in ("subroot", "root", "path"))).alias("row"),
    )
    # Saved, so that finding ranges for sorting does not digest the rows once more.
    numbered = number_in_order(space, space.save(keyed), ["group", *places, "digest"])
    groups = space.save(numbered.groupBy("group").agg(F.min("row_number").alias("first"), F.count(F.lit(1)).alias("n")))
    groups = space.save(number_in_order(space, groups, ["group"]).withColumnRenamed("row_number", "tree"))
    count, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()

    owner = broadcast_if_bounded(groups.withColumnRenamed("group", "of"))
    nodes = numbered.join(owner, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("row_number") - F.col("first")).alias("place"), "n", F.struct("digest", "row").alias("node")
    )
    levels, tops = _climb(space, nodes, largest, fanout)
    tops = space.save(tops)
    subroots = tops.select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("n"), F.struct("digest", "tree").alias("node")
    )
    upper, root = _climb(space, subroots, count, fanout)
    top = root.first()
    joint = _children(_descend(upper, fanout), fanout) if upper else subroots.withColumn("path", F.expr(_NO_STEPS))
    joint = joint.select(
        "node.tree", F.col("node.digest").alias("subroot"), F.lit(top and top["digest"]).alias("root"), F.col("path").alias("above")
    )
    joint = broadcast_if_bounded(space.save(joint))

    ends = ["subroot", "root", "above"]
    lone = nodes.where("n = 1").join(joint, "tree").select("node", F.col("above").alias("path"), "subroot", "root")
    found = lone
    if levels:
        parents = _descend(levels, fanout).join(joint, "tree")
        children = _children(parents, fanout, *ends).withColumn("path", F.concat("path", "above"))
        found = children.select(*lone.columns).unionByName(lone)
    return found.select("node.row.*", "subroot", "root", "path")
