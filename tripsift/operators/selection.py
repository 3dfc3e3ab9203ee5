"""Trip selection: valid distance, pickup date window, forget-list exclusion.

Filters keep the input's columns and their order and never project, so every
later stage sees the 22 trip columns unchanged.  Repeated rows stay repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.functions.numeric import finite_positive
from tripsift.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded

# The report window: pickups from 2015-01-15 through 2015-02-15, both days whole.
DEFAULT_START = dt.date(2015, 1, 15)
DEFAULT_END = dt.date(2015, 2, 15)

PICKUP = "tpep_pickup_datetime"


def valid_distance(trips: DataFrame) -> Column:
    return finite_positive(trips["trip_distance"])


def valid_trips(trips: DataFrame) -> DataFrame:
    """Trips whose ``trip_distance`` is a finite number above 0.

    NULL, NaN, infinite, zero and negative distances are dropped.
    """
    return trips.where(valid_distance(trips))


def pickup_in_window(trips: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> Column:
    """True when the wall-clock pickup date lies from ``start`` to ``end`` inclusive.

    Written as a half-open range on the timestamp itself (``start 00:00`` <= t <
    ``end + 1 day 00:00``) with bounds of the column's own type, so the predicate
    pushes into the Parquet scan and, for wall-clock timestamps, does not depend on
    the session time zone.
    """
    ts_type = trips.schema[PICKUP].dataType
    if not isinstance(ts_type, (T.TimestampNTZType, T.TimestampType)):
        ts_type = T.TimestampNTZType()
    lo = F.lit(start).cast(ts_type)
    hi = F.lit(end + dt.timedelta(days=1)).cast(ts_type)
    ts = trips[PICKUP]
    return (ts >= lo) & (ts < hi)


def trips_in_window(trips: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Valid trips picked up from ``start`` to ``end``, both whole days included."""
    return trips.where(valid_distance(trips) & pickup_in_window(trips, start, end))


def forget_lookup(forget_ids: DataFrame) -> DataFrame:
    """The valid ids of a forget list as the anti join's lookup side."""
    return forget_ids.select(F.col("taxi_id").alias("_forget_taxi_id")).where(F.col("_forget_taxi_id").isNotNull())


def exclude_forgotten(
    trips: DataFrame,
    forget_ids: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Remove every trip whose ``taxi_id`` is on the forget list.

    ``forget_ids`` holds valid ids in an int column ``taxi_id`` (see
    ``tripsift.sources.parse_forget_list``).  The exclusion is an anti join with
    NOT EXISTS semantics: a trip with NULL ``taxi_id`` stays, and repeated ids have
    no further effect.  The id list is broadcast when its measured size is within
    ``broadcast_rows``; otherwise the anti join shuffles and adaptive execution
    splits partitions of heavily active taxis.  ``broadcast`` passes a size
    decision already measured; when None the list is measured here.
    """
    ids = forget_lookup(forget_ids)
    if broadcast is None:
        ids = broadcast_if_bounded(ids, broadcast_rows)
    elif broadcast:
        ids = F.broadcast(ids)
    return trips.join(ids, trips["taxi_id"] == ids["_forget_taxi_id"], "left_anti")


def select_trips(
    trips: DataFrame,
    forget_ids: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """The trips every report starts from: valid, in the window, not forgotten."""
    return exclude_forgotten(trips_in_window(trips, start, end), forget_ids, broadcast_rows, broadcast)


def forgotten_flag(
    trips: DataFrame, forget_ids: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """``trips`` plus a boolean ``_forgotten`` column, without removing any row.

    A left join against the distinct id list, so no trip is multiplied.  Used by
    one-pass audits that count every selection rule in a single scan.
    """
    ids = forget_ids.select(F.col("taxi_id").alias("_forget_taxi_id")).where(F.col("_forget_taxi_id").isNotNull())
    ids = broadcast_if_bounded(ids.distinct(), broadcast_rows)
    joined = trips.join(ids, trips["taxi_id"] == ids["_forget_taxi_id"], "left")
    return joined.withColumn("_forgotten", F.col("_forget_taxi_id").isNotNull()).drop("_forget_taxi_id")


# Reasons a trip fails validation, in the order they are checked.
QUARANTINE_REASONS = ["null_distance", "not_finite_distance", "non_positive_distance", "outside_window"]


def quarantine_reason(trips: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> Column:
    """The first validation rule a trip fails, or NULL when it passes."""
    d = trips["trip_distance"]
    return (
        F.when(d.isNull(), F.lit("null_distance"))
        .when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit("not_finite_distance"))
        .when(d <= 0, F.lit("non_positive_distance"))
        .when(~F.coalesce(pickup_in_window(trips, start, end), F.lit(False)), F.lit("outside_window"))
    )


def quarantine_invalid_trips(
    trips: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Trips that fail validation, with the 22 columns unchanged and a ``reason``.

    Together with :func:`trips_in_window` this partitions the input: every row is
    either selected by the window or set aside here, exactly once.
    """
    return trips.withColumn("reason", quarantine_reason(trips, start, end)).where(F.col("reason").isNotNull())
