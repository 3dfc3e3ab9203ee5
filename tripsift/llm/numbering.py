"""Row numbers within groups of any size, or over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsift.llm.storage import Workspace


def number_rows(df: DataFrame, groups: list[str], part: Column, order: list[str]) -> DataFrame:
    """``df`` with ``row_number``: the place of each row in its group, from 0, by ``part`` and then ``order``.

    ``part`` deals each group into pieces that one task can sort.  Parts are
    numbered side by side, and each begins where the parts before it end.  Rows
    that agree in ``part`` and ``order`` follow each other in no particular order.
    """
    counts = df.select(*groups, part.alias("_part")).groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*groups, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order))
    numbered = df.select("*", part.alias("_part")).withColumn("_place", within)
    return numbered.join(starts, [*groups, "_part"]).select(
        *(numbered[name] for name in df.columns), (F.col("_start") + F.col("_place") - 1).alias("row_number")
    )


def number_in_order(space: Workspace, df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with ``row_number``: the place of each row in the whole table, from 0, sorted by ``order``.

    The rows are dealt out by ranges of ``order`` and sorted where they land, so
    a value that most rows share is spread over tasks by the columns after it.
    """
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = space.save(dealt.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")))
    # One row for each partition.
    parts = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    return dealt.join(F.broadcast(starts), "_part").select(*df.columns, (F.col("_place") + F.col("_start")).alias("row_number"))
