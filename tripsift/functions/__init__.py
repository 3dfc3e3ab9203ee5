"""Column expressions shared by the operators; all are Spark built-ins (no UDFs)."""

from tripsift.functions.cells import normalized_cell
from tripsift.functions.ids import forget_entry_id
from tripsift.functions.numeric import (
    distance_bin,
    exact_mean,
    exact_sum,
    finite_positive,
    mean_parts,
    scaled_units,
)
from tripsift.functions.time import hour_of_day, pickup_date, weekday_iso, wall_clock_micros

__all__ = [
    "distance_bin",
    "exact_mean",
    "exact_sum",
    "finite_positive",
    "forget_entry_id",
    "hour_of_day",
    "mean_parts",
    "normalized_cell",
    "pickup_date",
    "scaled_units",
    "wall_clock_micros",
    "weekday_iso",
]
