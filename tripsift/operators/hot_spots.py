"""Places and days where pickups cluster far beyond chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsift.functions.time import pickup_date
from tripsift.operators.nearest import has_position

_AXES = ("cell_x", "cell_y", "pickup_date")


def pickup_hot_spots(selected: DataFrame, k: int = 50, cells_per_degree: int = 100) -> DataFrame:
    """The ``k`` most significant cells of a grid over longitude, latitude and date, ties included.

    A cell's ``score`` compares the pickups in its block (itself and all neighbours in
    space and time) with the mean of the whole grid, in standard deviations
    (Getis-Ord Gi*).  The grid spans all pickups.  Its empty cells count but are never
    made, except those next to a pickup, the only ones that can score above 0.
    """
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    placed = selected.where(has_position(lat, lon)).select(
        F.floor(lon * cells_per_degree).cast("int").alias("cell_x"),
        F.floor(lat * cells_per_degree).cast("int").alias("cell_y"),
        pickup_date(F.col("tpep_pickup_datetime")).alias("pickup_date"),
    )
    cells = placed.groupBy(*_AXES).agg(F.count(F.lit(1)).alias("pickups")).checkpoint()
    ends = [end(axis).alias(f"{name}_{axis}") for axis in _AXES for name, end in (("first", F.min), ("last", F.max))]
    grid = cells.agg(F.sum("pickups").alias("total"), F.sum(F.col("pickups") ** 2).alias("squares"), *ends).first()
    if grid["total"] is None:
        return cells.select(*_AXES, F.col("pickups").alias("number_of_pickups"), F.lit(0.0).alias("score"), F.lit(0).alias("place"))
    n = 1
    for axis in _AXES:
        span = grid[f"last_{axis}"] - grid[f"first_{axis}"]
        n *= (span if isinstance(span, int) else span.days) + 1
    mean = grid["total"] / n
    deviation = max(0.0, grid["squares"] / n - mean**2) ** 0.5

    steps = F.array(*(F.struct(*(F.lit(s).alias(f"step_{i}") for i, s in enumerate(step))) for step in _block()))
    near = cells.select(*_AXES, "pickups", F.inline(steps)).select(
        (F.col("cell_x") + F.col("step_0")).alias("cell_x"),
        (F.col("cell_y") + F.col("step_1")).alias("cell_y"),
        F.date_add("pickup_date", F.col("step_2")).alias("pickup_date"),
        "pickups",
        F.when((F.col("step_0") == 0) & (F.col("step_1") == 0) & (F.col("step_2") == 0), F.col("pickups")).otherwise(0).alias("own"),
    )
    size = F.lit(1)
    for axis in _AXES:
        first, last = F.lit(grid[f"first_{axis}"]), F.lit(grid[f"last_{axis}"])
        near = near.where(F.col(axis).between(first, last))
        size = size * (1 + (F.col(axis) > first).cast("int") + (F.col(axis) < last).cast("int"))
    blocks = near.groupBy(*_AXES).agg(F.sum("own").alias("number_of_pickups"), F.sum("pickups").alias("inside")).withColumn("size", size.cast("double"))
    spread = F.lit(deviation) * F.sqrt((n * F.col("size") - F.col("size") * F.col("size")) / F.lit(float(max(n - 1, 1))))
    scored = blocks.where(spread > 0).withColumn("score", (F.col("inside") - mean * F.col("size")) / spread)
    scored = scored.where(F.col("score") > 0).select(*_AXES, "number_of_pickups", "score").checkpoint()
    # Only what ties with the last place or lies above it is ranked.
    cut = scored.select("score").orderBy(F.desc("score")).limit(k).agg(F.min("score")).first()[0]
    best = scored.where(F.col("score") >= F.lit(cut))
    return best.withColumn("place", F.rank().over(Window.orderBy(F.desc("score"))))


def _block() -> list[tuple[int, int, int]]:
    steps = (-1, 0, 1)
    return [(x, y, day) for x in steps for y in steps for day in steps]
