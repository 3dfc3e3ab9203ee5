"""Running values along each key's rows in time, without gathering a key in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _added(carried: Column, within: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.coalesce(carried, zero) + F.coalesce(within, zero)


# How the value of earlier chunks and that of earlier rows in the same chunk make one.
_JOINED = {F.sum: _added, F.max: F.greatest}


def before(
    rows: DataFrame, key: str, chunk: str, order: list[str | Column], measures: dict[str, tuple[Callable[..., Column], str]]
) -> DataFrame:
    """``rows`` plus, for each measure, its value over all earlier rows of the same ``key``.

    ``measures`` maps a new column to ``F.sum`` or ``F.max`` and the column it is taken
    over.  ``chunk`` (a day, say) must ascend with ``order``.  Only the totals of
    whole chunks pass through one window for each key; rows are sorted within
    their chunk.  So a key with very many rows is spread over as many tasks as it
    has chunks.
    """
    past = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, chunk).agg(*(take(column).alias(f"_{name}") for name, (take, column) in measures.items()))
    earlier = past.partitionBy(key).orderBy(chunk)
    carried = totals.select(key, chunk, *(take(f"_{name}").over(earlier).alias(f"_{name}") for name, (take, _) in measures.items()))
    within = past.partitionBy(key, chunk).orderBy(*order)
    placed = rows.withColumns({name: take(column).over(within) for name, (take, column) in measures.items()})
    joined = placed.join(carried, [key, chunk])
    values = [_JOINED[take](F.col(f"_{name}"), F.col(name)).alias(name) for name, (take, _) in measures.items()]
    return joined.select(*rows.columns, *values)
