"""Size-checked broadcast for lookup joins.

A lookup is broadcast only after its row count has been measured and found under
a limit.  Beyond the limit the join is left to Spark's shuffle join, where
adaptive execution splits skewed partitions (a hot taxi or airport cell).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup may hold and still be broadcast.  Lookups here are narrow (an id,
# or a cell plus two labels), so a million rows stays within tens of megabytes.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_rows(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    A plain count: each task counts its own rows and only the per-task counts
    are moved, so the check costs one pass over the lookup however large it is
    (a row limit would instead funnel up to ``limit`` rows from every partition
    into one task).
    """
    return df.count() <= limit


def broadcast_if_bounded(df: DataFrame, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its measured size is within ``limit`` rows."""
    return F.broadcast(df) if bounded_rows(df, limit) else df


def bounded_rows_each(frames: dict[str, DataFrame], limit: int) -> dict[str, bool]:
    """:func:`bounded_rows` for several DataFrames, measured in one Spark job.

    The inputs are tagged, unioned and counted per tag with partial aggregation,
    so one small job decides every broadcast of a query.
    """
    parts = [df.select(F.lit(name).alias("_lookup")) for name, df in frames.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionAll(part)
    counts = {row["_lookup"]: row["n"] for row in union.groupBy("_lookup").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: counts.get(name, 0) <= limit for name in frames}
