"""Reproducible shuffling of a corpus into shards of equal row counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsift.llm.numbering import number_rows

_ROUNDS = 4
#: Rows numbered by one task at most, on average.
_ROWS_PER_TASK = 1_000_000


def _sides(n: int) -> tuple[int, int]:
    """Sides a and b, close to each other, of a grid with at least n cells and few more."""
    best = None
    a = math.isqrt(max(n - 1, 0)) + 1
    while best is None or best[0] * best[1] - n > 8:
        b = -(-n // a) or 1
        if best is None or a * b < best[0] * best[1]:
            best = a, b
        a += 1
    return best


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of row ``number`` in a fixed random order of rows 0 to n - 1.

    A Feistel network permutes the cells of a grid with slightly more than n
    cells: each round shifts one coordinate by a hash of the other.  A row that
    lands beyond n - 1 walks on along its cycle until it is back inside; there
    are ``a * b - n`` cells outside, so it takes that many further steps at most.
    """
    a, b = _sides(n)

    def step(cell: Column) -> Column:
        # floor(x / b) on whole numbers, without a detour through doubles.
        left, right = (cell - cell % b) / b, cell % b
        left = left.cast("long")
        for turn in range(_ROUNDS):
            if turn % 2:
                right = (right + F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), left), F.lit(b))) % b
            else:
                left = (left + F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), right), F.lit(a))) % a
        return left * b + right

    place = step(number)
    if a * b > n:
        walk = F.sequence(F.lit(1), F.lit(a * b - n))
        place = F.aggregate(walk, place, lambda cell, _: F.when(cell >= n, step(cell)).otherwise(cell))
    return place


def shuffle_into_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, without gaps).

    Rows are numbered over the whole table in an order that the columns
    ``order`` fix, and a seeded permutation of the numbers deals them out like
    cards.  Shards therefore differ by one row at most.  The same rows and seed
    give the same result however the table is stored, provided that ``order``
    tells rows apart; rows that agree in it may swap places.
    """
    n = rows.count()
    part = F.pmod(F.xxhash64(*order), F.lit(max(16, n // _ROWS_PER_TASK)))
    numbered = number_rows(rows, [], part, order)
    place = permuted(F.col("row_number"), n, seed)
    return numbered.withColumn("_place", place).select(
        *rows.columns,
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor((F.col("_place") - F.col("_place") % shards) / shards).alias("slot"),
    )
