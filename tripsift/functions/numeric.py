"""Distance bins and exact, half-away-from-zero rounded means and sums.

Money and distances arrive as doubles carrying a fixed number of decimals (two).
A floating mean depends on summation order, so the reports instead sum the values
as integer units (cents) - an exact, order-independent 64-bit sum that Spark
aggregates partially on each task - and round the quotient with integer
arithmetic.  The result equals rounding the exact rational mean half away from
zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def finite_positive(col: Column) -> Column:
    """True for a finite number above 0.

    In Spark NaN sorts above +infinity, so ``col < inf`` rejects both NaN and
    infinity; NULL gives NULL, which a filter treats as false.  Both comparisons
    push down to the Parquet scan.
    """
    return (col > 0) & (col < F.lit(INFINITY))


def distance_bin(col: Column) -> Column:
    """Whole-mile bin: distance rounded half away from zero (0.5 -> 1, 2.5 -> 3)."""
    return F.round(col, 0).try_cast("long")


def scaled_units(col: Column, scale: int = 2) -> Column:
    """``col`` as an exact count of 10^-scale units (cents for scale 2)."""
    return F.round(col * F.lit(10**scale), 0).try_cast("long")


def mean_parts(col: Column, scale: int = 2, name: str = "v") -> list[Column]:
    """Aggregate expressions (unit sum, count) feeding :func:`exact_mean`.

    Both count the same values: the non-NULL finite ones.
    """
    units = scaled_units(col, scale)
    return [
        F.sum(units).alias(f"_{name}_units"),
        F.count(units).alias(f"_{name}_n"),
    ]


def exact_mean(name: str = "v", scale: int = 2, places: int = 2) -> Column:
    """Rounded exact mean from the columns made by :func:`mean_parts`.

    With S the unit sum and n the count, the mean is S / (n * 10^scale).  Rounded
    half away from zero to ``places`` decimals it is
    sign(S) * ((2|S| * 10^places + n * 10^scale) div (2 n 10^scale)) / 10^places,
    where ``div`` is exact integral division on 38-digit decimals.  NULL when n is 0.
    This runs once per group, after the aggregation.
    """
    s = f"CAST(`_{name}_units` AS DECIMAL(38,0))"
    n = f"CAST(`_{name}_n` AS DECIMAL(38,0))"
    unit, place = 10**scale, 10**places
    quotient = f"(2 * abs({s}) * {place} + {n} * {unit}) div (2 * {n} * {unit})"
    return F.expr(
        f"CASE WHEN `_{name}_n` > 0 "
        f"THEN sign({s}) * CAST({quotient} AS DOUBLE) / {float(place)!r} END"
    )


def exact_sum(col: Column, scale: int = 2) -> Column:
    """Aggregate: exact sum of ``col`` at ``scale`` decimals, as a double; NULL if none."""
    return (F.sum(scaled_units(col, scale)).cast("double") / F.lit(float(10**scale)))
