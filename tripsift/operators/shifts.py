"""What taxis do over time: working shifts, empty runs between trips, overlapping trips.

A taxi's trips are never paired with each other.  Shifts and overlaps follow from
running values over the trips in time order, and the next pickup from one pass
backwards in time.  All of them work day by day, so that a taxi id shared by very
many trips does not end up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsift.functions.numeric import scaled_units
from tripsift.functions.time import wall_clock_micros
from tripsift.operators.joins import broadcast_if_bounded
from tripsift.operators.quality import dedup_trips
from tripsift.operators.running import before
from tripsift.schemas import TRIP_COLUMNS
from tripsift.sources.readers import zones_lookup

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"

# The longest idle time within a shift, and the longest wait for the next passenger.
DEFAULT_GAP = dt.timedelta(hours=4)

MICROS_PER_MINUTE = 60_000_000


def _minutes(micros: Column) -> Column:
    return micros.cast("double") / F.lit(float(MICROS_PER_MINUTE))


def shift_trips(selected: DataFrame) -> DataFrame:
    """The trips that shifts are made of: a known taxi, and a dropoff not before the pickup."""
    known = selected.where(F.col("taxi_id").isNotNull() & (F.col(DROPOFF) >= F.col(PICKUP)))
    cents = scaled_units(F.col("total_amount")).alias("cents")
    return known.select("taxi_id", F.col(PICKUP).alias("start"), F.col(DROPOFF).alias("end"), F.lit(1).cast("long").alias("trips"), cents)


def taxi_shifts(selected: DataFrame, gap: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """One row per taxi and shift: bounds, trips, takings and minutes with a trip under way.

    A shift ends when the taxi then stays idle for longer than ``gap``.  Trips may
    overlap; time that several share counts once.  ``total_amount`` is the exact
    sum, NULL if no trip has an amount.
    """
    return finish_shifts(join_shifts(shift_trips(selected), gap))


def join_shifts(stretches: DataFrame, gap: dt.timedelta = DEFAULT_GAP, key: str = "taxi_id") -> DataFrame:
    """Shifts made of busy stretches: rows of :func:`shift_trips`, of :func:`stretches_of`, or both.

    Takings are in ``cents`` and busy time in microseconds.  ``stretches`` lists when
    the taxi was busy, without overlaps.  Another ``key`` joins what it has in common.
    """
    timed = stretches.withColumn("day", F.to_date("start"))
    reached = before(timed, key, "day", ["start", "end"], {"reach": (F.max, "end")})
    first = F.col("reach").isNull()
    # A stretch adds the time after the latest end so far.
    start = F.greatest("start", "reach")
    added = F.when(first | (F.col("end") > F.col("reach")), F.struct(start.alias("start"), "end"))
    marked = reached.withColumn("opens", F.when(first | (F.col("start") > F.col("reach") + F.lit(gap)), F.col("start")))
    marked = marked.withColumn("added", added).withColumn("busy", wall_clock_micros(F.col("added.end")) - wall_clock_micros(F.col("added.start")))
    sofar = Window.partitionBy(key, "day").orderBy("start")
    # What comes before a day's first new shift belongs to the shift of an earlier day.
    pieces = marked.withColumn("shift_start", F.max("opens").over(sofar)).groupBy(key, "day", "shift_start")
    sums = [F.sum(name).alias(name) for name in ("trips", "cents", "busy")]
    pieces = pieces.agg(F.max("end").alias("end"), *sums, F.collect_list("added").alias("stretches"))
    by_day = Window.partitionBy(key).orderBy("day", F.col("shift_start").asc_nulls_first())
    whole = pieces.withColumn("shift_start", F.max("shift_start").over(by_day)).groupBy(key, "shift_start")
    return whole.agg(F.max("end").alias("shift_end"), *sums, F.flatten(F.collect_list("stretches")).alias("stretches"))


def stretches_of(shifts: DataFrame) -> DataFrame:
    """Shifts taken apart again, so that :func:`join_shifts` can join them with more trips."""
    listed = shifts.select("taxi_id", "trips", "cents", F.posexplode(F.array_sort("stretches")).alias("place", "part"))
    # The first stretch speaks for all trips of its shift.
    weights = [F.when(F.col("place") == 0, F.col(name)).otherwise(F.lit(other).cast("long")).alias(name) for name, other in (("trips", 0), ("cents", None))]
    return listed.select("taxi_id", "part.start", "part.end", *weights)


def finish_shifts(joined: DataFrame) -> DataFrame:
    """Rows of :func:`join_shifts` with takings in dollars and busy time in minutes."""
    return joined.select(
        "taxi_id",
        "shift_start",
        "shift_end",
        F.col("trips").alias("number_of_trips"),
        (F.col("cents").cast("double") / F.lit(100.0)).alias("total_amount"),
        _minutes(F.col("busy")).alias("busy_minutes"),
    )


def next_pickup_flows(selected: DataFrame, zones: DataFrame, longest_wait: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """Empty runs and their mean wait from each dropoff zone to the taxi's next pickup zone.

    A trip's next pickup is the earliest of the same taxi at or after its dropoff,
    at most ``longest_wait`` (up to a day) later.  If several trips are picked up at
    that time, each makes a run.  Repeated deliveries count once.  A cell listed
    under several zones counts for each.
    """
    if longest_wait > dt.timedelta(days=1):
        raise ValueError("longest_wait may be a day at most")
    trips = dedup_trips(selected.where(F.col("taxi_id").isNotNull() & (F.col(DROPOFF) > F.col(PICKUP))))
    trips = trips.select("taxi_id", PICKUP, DROPOFF, "pickup_h3_index", "dropoff_h3_index").checkpoint()
    count = F.count(F.lit(1))
    pickups = trips.groupBy("taxi_id", F.col(PICKUP).alias("next"), "pickup_h3_index").agg(count.alias("pickups"))
    dropoffs = trips.groupBy("taxi_id", F.col(DROPOFF).alias("at"), "dropoff_h3_index").agg(count.alias("dropoffs"))

    # A pickup can end the wait of its own day and, soon after midnight, of the day before.
    waits = F.array_distinct(F.array(F.to_date("next"), F.to_date(F.col("next") - F.lit(longest_wait))))
    offered = pickups.select("taxi_id", F.explode(waits).alias("day"), F.col("next").alias("at"), "next").distinct()
    events = dropoffs.withColumn("day", F.to_date("at")).unionByName(offered, allowMissingColumns=True)
    later = Window.partitionBy("taxi_id", "day").orderBy(F.desc("at"))
    ended = events.withColumn("next", F.min("next").over(later)).where(F.col("dropoffs").isNotNull())
    ended = ended.where(F.col("next") <= F.col("at") + F.lit(longest_wait))

    runs = F.col("dropoffs") * F.col("pickups")
    wait = wall_clock_micros(F.col("next")) - wall_clock_micros(F.col("at"))
    by_cell = ended.join(pickups, ["taxi_id", "next"]).groupBy("dropoff_h3_index", "pickup_h3_index")
    by_cell = by_cell.agg(F.sum(runs).alias("runs"), F.sum(runs * wait).alias("wait"))
    named = broadcast_if_bounded(zones_lookup(zones).where(F.col("zone").isNotNull()).select("h3_index", "zone"))
    for end, label in (("dropoff", "dropoff_zone"), ("pickup", "next_pickup_zone")):
        by_cell = by_cell.join(named.withColumnsRenamed({"h3_index": f"{end}_h3_index", "zone": label}), f"{end}_h3_index")
    return by_cell.groupBy("dropoff_zone", "next_pickup_zone").agg(
        F.sum("runs").alias("empty_runs"), _minutes(F.sum("wait") / F.sum("runs")).alias("average_wait_minutes")
    )


def _overlaps(trips: DataFrame) -> DataFrame:
    """For each taxi, pickup and dropoff time: how many other trips overlap one with these times.

    These are the trips picked up before its dropoff, without those dropped off by
    its pickup and without itself.  Both numbers are running counts over all pickups
    and dropoffs in time order.
    """
    times = trips.groupBy("taxi_id", PICKUP, DROPOFF).agg(F.count(F.lit(1)).alias("trips"))
    none = F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("kind"), F.col("trips").alias("begun"), none.alias("over")),
        F.struct(F.col(DROPOFF).alias("at"), F.lit(0).alias("kind"), none.alias("begun"), F.col("trips").alias("over")),
    )
    events = times.select("taxi_id", PICKUP, DROPOFF, F.inline(ends)).withColumn("day", F.to_date("at"))
    # Dropoffs come before pickups of the same moment, so trips that only touch do not overlap.
    counted = before(events, "taxi_id", "day", ["at", "kind"], {"_begun": (F.sum, "begun"), "_over": (F.sum, "over")})
    share = F.when(F.col("kind") == 0, F.col("_begun")).otherwise(-F.col("_over"))
    found = counted.groupBy("taxi_id", PICKUP, DROPOFF).agg((F.sum(share) - 1).alias("overlaps"))
    return found.where(F.col("overlaps") > 0)


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Trips made while the same taxi was on another trip, with the number of such trips.

    Repeated deliveries count as one trip.  The first count includes them and needs
    only ids and times; whole rows are read and compared just for the trips it finds.
    """
    times = ["taxi_id", PICKUP, DROPOFF]
    timed = trips.where(F.col("taxi_id").isNotNull() & (F.col(DROPOFF) > F.col(PICKUP)))
    suspects = dedup_trips(timed.join(_overlaps(timed), times, "left_semi").select(*trips.columns)).checkpoint()
    return suspects.join(_overlaps(suspects), times).select(*trips.columns, "overlaps")


def shared_ride_potential(located: DataFrame, apart: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """For each route, its trips and the most pairs of them that could have shared a ride.

    Two trips of a route can share if their pickups are at most ``apart``, and each
    shares with one other at most.  In a series of trips where each can share with
    the next, every second one finds a partner, so the lengths of the series tell the
    number of pairs.  Repeated deliveries count once.
    """
    route = ["pickup_zone", "dropoff_zone"]
    trips = located.dropDuplicates([*TRIP_COLUMNS, *route])
    pickups = trips.groupBy(F.struct(*route).alias("route"), F.col(PICKUP).alias("start")).agg(F.count(F.lit(1)).alias("trips"))
    pickups = pickups.select("route", "start", F.col("start").alias("end"), "trips", F.lit(None).cast("long").alias("cents"))
    series = join_shifts(pickups, apart, "route").select("route.*", "trips")
    pairs = F.sum(F.expr("trips div 2")).alias("shared_rides")
    return series.groupBy(*route).agg(F.sum("trips").alias("number_of_trips"), pairs)
