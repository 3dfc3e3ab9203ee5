"""Wall-clock date parts of trip timestamps.

Trip times are ``timestamp_ntz``: local wall-clock values with no zone.  Spark's
date functions read them as stored, so dates and hours do not depend on the
session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pickup_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def hour_of_day(ts: Column) -> Column:
    """Hour 0 to 23 of a wall-clock timestamp."""
    return F.hour(ts)


def weekday_iso(date: Column) -> Column:
    """Weekday number, 1 for Monday through 7 for Sunday."""
    return F.weekday(date) + F.lit(1)


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp, zone-free."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def hour_start(ts: Column) -> Column:
    """The wall-clock hour a timestamp falls in, as ``timestamp_ntz`` (zone-free)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
