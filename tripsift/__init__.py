"""tripsift: taxi-trip selection, zone labelling and reporting on Apache Spark.

Every transformation is a lazy DataFrame-to-DataFrame function built from Spark's
own expressions, so Catalyst can push filters into the Parquet scan, prune columns
and pick join strategies.  I/O lives in ``tripsift.sources``; whole jobs live in
``tripsift.plans``; streaming variants live in ``tripsift.streaming``.
"""

from tripsift.schemas import (
    BOTH_LABELLED_SCHEMA,
    DROPOFF_LABELLED_SCHEMA,
    FORGET_LIST_SCHEMA,
    PICKUP_LABELLED_SCHEMA,
    TRIP_SCHEMA,
    ZONES_SCHEMA,
    conform,
)

__all__ = [
    "BOTH_LABELLED_SCHEMA",
    "DROPOFF_LABELLED_SCHEMA",
    "FORGET_LIST_SCHEMA",
    "PICKUP_LABELLED_SCHEMA",
    "TRIP_SCHEMA",
    "ZONES_SCHEMA",
    "conform",
]
