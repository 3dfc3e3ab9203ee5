"""Mixing sources to target weights, to the word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsift.llm.numbering import number_rows
from tripsift.llm.storage import Workspace
from tripsift.operators.joins import broadcast_if_bounded

#: Words that one exact search fills, and documents of each length that it may take back from their share.
#: The next search is wider; it follows only if no choice so far comes as close to the budget as any could.
_SEARCHES = ((1 << 14, 0), (1 << 17, 4), (1 << 20, 32), (1 << 23, 1 << 23))
#: Leading bits of a document's chance that deal documents of one source and size into parts for numbering.
_PART_BITS = 6


def count_words(text: str = "text") -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], most_copies: int) -> DataFrame:
    """Words to take from each source.

    Takes ``source`` and ``source_size``, one row a source, and adds ``target``.
    Weights repeat over the sources in code-point order, null last.  Targets add
    up to all sizes.  None exceeds ``most_copies`` times its source; what such a
    source cannot supply is shared among the others by weight.

    One task orders the sources, so they should be named crawls or collections.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    most = F.col("source_size") * most_copies
    # Sources run dry in the order of supply per weight.  With those before a
    # source dry, the others get ``level`` words per weight.  The first source
    # with enough supply for its level has the level that holds.
    by_supply = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    dry = F.coalesce(F.sum(most).over(by_supply.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_supply.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - dry) / sharing
    levels = weighted.withColumn("level", level).withColumn("order", F.row_number().over(by_supply))
    enough = F.when(F.col("level") * F.col("weight") <= most, F.struct("order", "level"))
    holds = F.min(enough).over(everything)["level"]
    target = F.least(most.cast("double"), F.coalesce(holds * F.col("weight"), most.cast("double")))
    return levels.select("source", "source_size", target.alias("target"))


def _search(lengths: np.ndarray, counts: np.ndarray, picked: np.ndarray, budget: int, words: int) -> np.ndarray:
    """``picked`` with more documents, so that their words come as close to ``budget`` as possible.

    The longest documents fill all but the last ``words`` words; a bounded knapsack
    over the documents left finds the best choice for those.
    """
    picked = picked.copy()
    left = budget - int(np.dot(lengths, picked))
    for i in np.argsort(-lengths):
        if left <= words:
            break
        length = int(lengths[i])
        more = min(int(counts[i] - picked[i]), left // length, -(-(left - words) // length))
        picked[i] += more
        left -= more * length
    if left > words:
        return picked

    # Bit s of ``sums`` tells whether some choice so far has s words.  The best may go over by less than one document.
    spare = counts - picked
    most = left + int(lengths[spare > 0].max(initial=0))
    sums, steps, mask = 1, [], (1 << most + 1) - 1
    for i in np.argsort(lengths):
        more, times = int(spare[i]), 1
        while more > 0 and lengths[i] * times <= most and not sums >> left & 1:
            times = min(times, more)
            steps.append((i, times, sums))
            sums |= sums << int(lengths[i]) * times & mask
            more, times = more - times, times * 2
    best = (sums & (2 << left) - 1).bit_length() - 1
    over = sums >> left + 1
    if over and (over & -over).bit_length() < left - best:
        best = left + (over & -over).bit_length()
    for i, times, before in reversed(steps):
        if not before >> best & 1:
            picked[i] += times
            best -= int(lengths[i]) * times
    return picked


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to ``budget``.

    Every length first gives its share, and a bounded knapsack fills the rest.  If
    that misses the budget, the search is widened, in the end to all documents of
    sources with up to 8 million words (counted in the lengths' common divisor).
    """
    total = int(np.dot(lengths.astype(object), counts.astype(object)))
    if not total:
        return np.zeros(len(lengths), dtype=np.int64)
    unit = int(np.gcd.reduce(lengths))
    lengths, goal = lengths // unit, budget // unit + (2 * (budget % unit) > unit)
    share = np.array([int(n) * budget // total for n in counts], dtype=np.int64)
    best, missed = share, None
    for words, returned in _SEARCHES:
        picked = _search(lengths, counts, np.maximum(np.minimum(share, counts) - returned, 0), goal, words)
        miss = abs(goal - int(np.dot(lengths, picked)))
        if missed is None or miss < missed:
            best, missed = picked, miss
        if not missed:
            break
    return best


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    picked = fit_budget(lengths["size"].to_numpy(), lengths["n_docs"].to_numpy(), int(lengths["budget"].iloc[0]))
    return lengths[["source_key", "size", "n_docs"]].assign(picked=picked)


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_copies: int = 3, seed: int = 0
) -> DataFrame:
    """``docs`` with the number of ``copies`` of each document that the mix takes.

    Needs ``doc_id``, ``source`` and ``text``.  Other columns stay; added columns
    replace any of the same name.  A document's ``size`` is its number of words.
    :func:`source_targets` sets the words wanted from each source.  Its documents
    are repeated as a whole as often as that allows.  The rest is filled exactly:
    documents are counted by size, :func:`fit_budget` decides how many of each
    size to take once more, and a seeded hash of doc_id chooses which.

    Adds ``size``, ``source_size``, ``target`` and ``copies``.  Documents without
    words are never taken.  Documents of one source and size that share a doc_id
    are taken together.
    """
    space = Workspace(docs.sparkSession, "mixing")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")
    chance = F.xxhash64(F.lit(seed), "doc_id").alias("chance")
    sized = space.save(docs.select(key, "source", count_words().alias("size"), chance))
    histogram = sized.groupBy("source_key", "source", "size").agg(F.count(F.lit(1)).alias("n_docs"))
    histogram = space.save(histogram)
    sizes = histogram.groupBy("source_key", "source").agg(F.sum(F.col("size") * F.col("n_docs")).alias("source_size"))
    targets = source_targets(sizes.drop("source_key"), weights, most_copies)
    full = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(most_copies)))
    targets = space.save(targets.select(key, "source_size", "target", F.coalesce(full, F.lit(0)).alias("full")))

    budget = F.round(F.col("target") - F.col("full") * F.col("source_size")).cast("long").alias("budget")
    fitted = space.save(
        histogram.where("size > 0")
        .join(targets, "source_key")
        .select("source_key", "size", "n_docs", budget)
        .groupBy("source_key")
        .applyInPandas(_fit_source, "source_key string, size long, n_docs long, picked long")
    )
    # Of a size that is taken in part, the documents up to some chance are taken.
    some = sized.join(fitted.where("picked > 0 and picked < n_docs"), ["source_key", "size"])
    some = some.select("source_key", "size", "picked", "chance")
    numbered = number_rows(some, ["source_key", "size"], F.shiftright("chance", 64 - _PART_BITS), ["chance"])
    last = numbered.where("row_number = picked - 1").select("source_key", "size", F.col("chance").alias("last"))
    everyone = F.when(F.col("picked") == F.col("n_docs"), F.lit((1 << 63) - 1))
    extra = fitted.join(last, ["source_key", "size"], "left").select("source_key", "size", F.coalesce(everyone, "last").alias("last"))

    rows = docs.select(F.struct("*").alias("row"), key, count_words().alias("size"), chance)
    rows = rows.join(broadcast_if_bounded(targets), "source_key").join(
        broadcast_if_bounded(space.save(extra)), ["source_key", "size"], "left"
    )
    once_more = F.coalesce((F.col("chance") <= F.col("last")).cast("int"), F.lit(0))
    copies = F.when(F.col("size") > 0, F.col("full") + once_more).otherwise(0).cast("int").alias("copies")
    added = ["size", "source_size", "target"]
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in [*added, "copies"]]
    return rows.select(*kept, *added, copies)


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as :func:`mix_sources` takes it."""
    row = F.struct(*docs.columns).alias("row")
    mixed = mix_sources(docs.select("doc_id", "source", "text", row), weights, most_copies, seed)
    taken = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select("row.*")
