"""The trip reports: aggregations, rankings and hour-of-day profiles.

Each report takes the stage it is defined over (selected, pickup-labelled,
dropoff-labelled, fully labelled trips) and returns a small aggregated DataFrame.
Aggregations run partially on every task before the shuffle, which absorbs hot
keys (one borough, one airport cell).  Rankings use ``rank()`` with a filter on the
rank, which Spark plans as a per-partition group limit ahead of the shuffle.
Means are exact and rounded half away from zero (see
``tripsift.functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsift.functions.numeric import distance_bin, exact_mean, exact_sum, mean_parts, scaled_units
from tripsift.functions.time import hour_of_day, pickup_date, weekday_iso
from tripsift.operators.joins import broadcast_if_bounded

PICKUP = "tpep_pickup_datetime"


def _count() -> F.Column:
    return F.count(F.lit(1))


def fare_by_distance(located: DataFrame) -> DataFrame:
    """Mean total fare and trip count per whole-mile distance bin, ordered by bin.

    Bins round half away from zero; there is no cap, so huge distances form their
    own bins.  ``number_of_trips`` counts rows, NULL fares included;
    ``average_total_fare`` is the exact mean of the non-NULL fares (2 decimals).
    """
    return (
        located.groupBy(distance_bin(F.col("trip_distance")).alias("trip_distance"))
        .agg(_count().alias("number_of_trips"), *mean_parts(F.col("total_amount"), name="fare"))
        .select("trip_distance", exact_mean("fare").alias("average_total_fare"), "number_of_trips")
        .orderBy("trip_distance")
    )


def longest_distance_bin(fares: DataFrame) -> DataFrame:
    """The row of the largest bin of :func:`fare_by_distance`; none when it is empty.

    Bins are unique, so this is a top-1 without ties, planned as a bounded
    take-ordered rather than a full sort.
    """
    return fares.where(F.col("trip_distance").isNotNull()).orderBy(F.desc("trip_distance")).limit(1)


def pickups_by(pickup_labelled: DataFrame, level: str = "zone") -> DataFrame:
    """Count of pickup-labelled rows per non-NULL pickup ``level`` (zone or borough)."""
    key = f"pickup_{level}"
    return (
        pickup_labelled.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(level))
        .agg(_count().alias("number_of_pickups"))
    )


def dropoff_stats_by(dropoff_labelled: DataFrame, level: str = "zone") -> DataFrame:
    """Dropoff count, mean total fare and mean distance per non-NULL dropoff ``level``."""
    key = f"dropoff_{level}"
    return (
        dropoff_labelled.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(level))
        .agg(
            _count().alias("number_of_dropoffs"),
            *mean_parts(F.col("total_amount"), name="fare"),
            *mean_parts(F.col("trip_distance"), name="dist"),
        )
        .select(
            level,
            "number_of_dropoffs",
            exact_mean("fare").alias("average_total_fare"),
            exact_mean("dist").alias("average_trip_distance"),
        )
    )


def route_counts(both_labelled: DataFrame, include_unmatched: bool = True) -> DataFrame:
    """Rows per (pickup_zone, dropoff_zone); any unmatched end pools into (NULL, NULL).

    Zone names are kept whole, hyphens included.  With ``include_unmatched=False``
    the pooled row is left out.
    """
    either_null = F.col("pickup_zone").isNull() | F.col("dropoff_zone").isNull()
    routes = both_labelled.select(
        F.when(~either_null, F.col("pickup_zone")).alias("pickup_zone"),
        F.when(~either_null, F.col("dropoff_zone")).alias("dropoff_zone"),
    )
    if not include_unmatched:
        routes = routes.where(F.col("pickup_zone").isNotNull())
    return routes.groupBy("pickup_zone", "dropoff_zone").agg(_count().alias("number_of_dropoffs"))


def top_destinations(routes: DataFrame, k: int = 5) -> DataFrame:
    """Within each pickup zone, the routes ranked k or better by count, ties kept.

    ``rank`` shares a rank among ties and leaves gaps (3, 2, 2, 2, 1, 1 rank
    1, 2, 2, 2, 5, 5).  The NULL pickup zone forms its own group.
    """
    by_count = Window.partitionBy("pickup_zone").orderBy(F.desc("number_of_dropoffs"))
    return (
        routes.withColumn("rank", F.rank().over(by_count))
        .where(F.col("rank") <= k)
        .select("pickup_zone", "dropoff_zone", "number_of_dropoffs", "rank")
    )


def route_labels(routes: DataFrame) -> DataFrame:
    """Route counts plus a display label 'pickup-dropoff' (NULL for the pooled row)."""
    label = F.concat(F.col("pickup_zone"), F.lit("-"), F.col("dropoff_zone"))
    return routes.select("pickup_zone", "dropoff_zone", label.alias("route_label"), "number_of_dropoffs")


def trips_by_date_hour(selected: DataFrame) -> DataFrame:
    """Selected trips per wall-clock pickup date and hour; empty hours get no row."""
    ts = F.col(PICKUP)
    return selected.groupBy(
        pickup_date(ts).alias("pickup_date"), hour_of_day(ts).alias("hour")
    ).agg(_count().alias("number_of_trips"))


def average_trips_by_hour(by_date_hour: DataFrame) -> DataFrame:
    """Mean trips per hour of day over the dates having trips then, ordered by hour.

    Dates without trips in an hour are not zeros: 4, none and 2 average to 3.0.
    Rounded half away from zero to 4 decimals.
    """
    return (
        by_date_hour.groupBy(F.col("hour").alias("hour_of_day"))
        .agg(*mean_parts(F.col("number_of_trips"), scale=0, name="trips"))
        .select("hour_of_day", exact_mean("trips", scale=0, places=4).alias("average_trips"))
        .orderBy("hour_of_day")
    )


def average_trips_by_weekday_hour(by_date_hour: DataFrame) -> DataFrame:
    """Mean trips per ISO weekday (1 Monday .. 7 Sunday) and hour, absent dates not zeros."""
    return (
        by_date_hour.groupBy(weekday_iso(F.col("pickup_date")).alias("weekday"), "hour")
        .agg(*mean_parts(F.col("number_of_trips"), scale=0, name="trips"))
        .select("weekday", "hour", exact_mean("trips", scale=0, places=4).alias("average_trips"))
    )


def shortest_trips(labelled: DataFrame, k: int = 20) -> DataFrame:
    """Rows whose place (1 + rows with a strictly smaller distance) is at most k.

    Rows tied at the cut are all kept.  The cut is the k-th smallest distance,
    found by a bounded top-k (each task keeps k rows); the rows are then kept by a
    parallel filter on it, so however many rows tie at the cut, none of them has
    to pass through a single task.
    """
    distance = F.col("trip_distance")
    known = labelled.where(distance.isNotNull())
    cut = known.select(distance).orderBy(distance.asc()).limit(k).agg(F.max(distance)).scalar()
    return known.where(distance <= cut)


def pickups_by_zone_and_hour(pickup_labelled: DataFrame) -> DataFrame:
    """Pickup-labelled rows per non-NULL pickup zone and wall-clock hour."""
    return (
        pickup_labelled.where(F.col("pickup_zone").isNotNull())
        .groupBy(F.col("pickup_zone").alias("zone"), hour_of_day(F.col(PICKUP)).alias("hour"))
        .agg(_count().alias("number_of_pickups"))
    )


def average_trips_by_hour_by_borough(pickup_labelled: DataFrame) -> DataFrame:
    """Per pickup borough and hour, mean pickups over the dates having any then."""
    ts = F.col(PICKUP)
    per_date = (
        pickup_labelled.where(F.col("pickup_borough").isNotNull())
        .groupBy(F.col("pickup_borough").alias("borough"), pickup_date(ts).alias("d"), hour_of_day(ts).alias("hour_of_day"))
        .agg(_count().alias("n"))
    )
    return (
        per_date.groupBy("borough", "hour_of_day")
        .agg(*mean_parts(F.col("n"), scale=0, name="trips"))
        .select("borough", "hour_of_day", exact_mean("trips", scale=0, places=4).alias("average_trips"))
    )


def _stats(grouped, *keys: str, count_name: str = "number_of_trips") -> DataFrame:
    return grouped.agg(
        _count().alias(count_name),
        *mean_parts(F.col("total_amount"), name="fare"),
        *mean_parts(F.col("trip_distance"), name="dist"),
    ).select(
        *keys,
        count_name,
        exact_mean("fare").alias("average_total_fare"),
        exact_mean("dist").alias("average_trip_distance"),
    )


def borough_flow_matrix(both_labelled: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per (pickup borough, dropoff borough)."""
    rows = both_labelled.where(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
    return _stats(rows.groupBy("pickup_borough", "dropoff_borough"), "pickup_borough", "dropoff_borough")


def route_fare_stats(located: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per (pickup zone, dropoff zone) route."""
    return _stats(located.groupBy("pickup_zone", "dropoff_zone"), "pickup_zone", "dropoff_zone")


def top_pickup_zones_by_borough(pickup_labelled: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest pickup zones in each borough, ranked with ties and gaps."""
    pairs = (
        pickup_labelled.where(F.col("pickup_zone").isNotNull() & F.col("pickup_borough").isNotNull())
        .groupBy(F.col("pickup_borough").alias("borough"), F.col("pickup_zone").alias("zone"))
        .agg(_count().alias("number_of_pickups"))
    )
    by_count = Window.partitionBy("borough").orderBy(F.desc("number_of_pickups"))
    return pairs.withColumn("rank", F.rank().over(by_count)).where(F.col("rank") <= k)


def fare_by_distance_by_borough(located: DataFrame) -> DataFrame:
    """:func:`fare_by_distance` computed separately per pickup borough."""
    return (
        located.groupBy(
            F.col("pickup_borough").alias("borough"), distance_bin(F.col("trip_distance")).alias("trip_distance")
        )
        .agg(_count().alias("number_of_trips"), *mean_parts(F.col("total_amount"), name="fare"))
        .select("borough", "trip_distance", exact_mean("fare").alias("average_total_fare"), "number_of_trips")
    )


def zone_net_flow(pickup_labelled: DataFrame, dropoff_labelled: DataFrame) -> DataFrame:
    """Pickups, dropoffs and pickups minus dropoffs per zone found at either end."""
    ups = pickups_by(pickup_labelled, "zone")
    downs = (
        dropoff_labelled.where(F.col("dropoff_zone").isNotNull())
        .groupBy(F.col("dropoff_zone").alias("zone"))
        .agg(_count().alias("number_of_dropoffs"))
    )
    both = ups.join(downs, "zone", "full_outer")
    pickups = F.coalesce(F.col("number_of_pickups"), F.lit(0).cast("long"))
    dropoffs = F.coalesce(F.col("number_of_dropoffs"), F.lit(0).cast("long"))
    return both.select(
        "zone",
        pickups.alias("number_of_pickups"),
        dropoffs.alias("number_of_dropoffs"),
        (pickups - dropoffs).alias("net_flow"),
    )


def daily_trip_summary(selected: DataFrame) -> DataFrame:
    """Per pickup date: trips, distinct active taxis, mean fare and mean distance."""
    grouped = selected.groupBy(pickup_date(F.col(PICKUP)).alias("pickup_date"))
    return grouped.agg(
        _count().alias("number_of_trips"),
        F.count_distinct("taxi_id").alias("number_of_taxis"),
        *mean_parts(F.col("total_amount"), name="fare"),
        *mean_parts(F.col("trip_distance"), name="dist"),
    ).select(
        "pickup_date",
        "number_of_trips",
        "number_of_taxis",
        exact_mean("fare").alias("average_total_fare"),
        exact_mean("dist").alias("average_trip_distance"),
    )


def taxi_activity(selected: DataFrame) -> DataFrame:
    """Per taxi: trips, exact total distance and takings, first and last pickup."""
    return (
        selected.where(F.col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(
            _count().alias("number_of_trips"),
            exact_sum(F.col("trip_distance")).alias("total_distance"),
            exact_sum(F.col("total_amount")).alias("total_amount"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )


def top_taxis_by_revenue(activity: DataFrame, k: int = 10) -> DataFrame:
    """The k taxis with the largest takings, ranked with ties and gaps."""
    order = Window.orderBy(F.desc("total_amount"))
    return (
        activity.where(F.col("total_amount").isNotNull())
        .withColumn("rank", F.rank().over(order))
        .where(F.col("rank") <= k)
        .select("taxi_id", "total_amount", "number_of_trips", "rank")
    )


def forget_list_effect(in_window: DataFrame, forget_ids: DataFrame) -> DataFrame:
    """Per valid forget-list id, how many in-window trips it removes (0 if none).

    Trips are first narrowed to listed taxis by a broadcast-able semi join and
    counted with partial aggregation; only then are the counts attached to the ids.
    """
    ids = forget_ids.select("taxi_id").where(F.col("taxi_id").isNotNull()).distinct()
    listed = broadcast_if_bounded(ids)
    removed = (
        in_window.join(listed, "taxi_id", "left_semi").groupBy("taxi_id").agg(_count().alias("trips_removed"))
    )
    return ids.join(removed, "taxi_id", "left").select(
        "taxi_id", F.coalesce(F.col("trips_removed"), F.lit(0).cast("long")).alias("trips_removed")
    )


def trip_duration_by_hour(pickup_labelled: DataFrame) -> DataFrame:
    """Per pickup borough and hour: trips with a positive duration and their mean minutes.

    Duration is dropoff minus pickup, both wall-clock; rows whose dropoff does not
    come after the pickup are left out.  The mean is exact (durations summed as
    whole microseconds) and rounded half away from zero to 2 decimals of a minute.
    """
    pick, drop = F.col(PICKUP), F.col("tpep_dropoff_datetime")
    micros = F.timestamp_diff("MICROSECOND", pick, drop)
    rows = pickup_labelled.where(F.col("pickup_borough").isNotNull() & (drop > pick))
    minute = 60 * 1_000_000
    return (
        rows.groupBy(F.col("pickup_borough").alias("borough"), hour_of_day(pick).alias("hour"))
        .agg(F.count(F.lit(1)).alias("number_of_trips"), F.sum(micros).alias("_dur_units"), F.count(micros).alias("_dur_n"))
        .select(
            "borough",
            "hour",
            "number_of_trips",
            F.expr(
                "CASE WHEN _dur_n > 0 THEN CAST((2 * CAST(_dur_units AS DECIMAL(38,0)) * 100 + _dur_n * "
                f"{minute}) div (2 * _dur_n * {minute}) AS DOUBLE) / 100.0 END"
            ).alias("average_minutes"),
        )
    )


def tip_share_by_payment_type(selected: DataFrame) -> DataFrame:
    """Per payment type: trips with a positive fare and tips as a share of their fares.

    The share is total tips over total fares, both summed exactly in cents, rounded
    half away from zero to 4 decimals; NULL tips count as no tip.
    """
    rows = selected.where(F.col("fare_amount") > 0)
    return (
        rows.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("number_of_trips"),
            F.sum(F.coalesce(scaled_units(F.col("tip_amount")), F.lit(0).cast("long"))).alias("_tips"),
            F.sum(scaled_units(F.col("fare_amount"))).alias("_fares"),
        )
        .select(
            "payment_type",
            "number_of_trips",
            F.expr(
                "CASE WHEN _fares > 0 THEN sign(_tips) * CAST((2 * abs(CAST(_tips AS DECIMAL(38,0))) * 10000 + _fares) "
                "div (2 * _fares) AS DOUBLE) / 10000.0 END"
            ).alias("tip_share"),
        )
    )


def passenger_load_by_zone(pickup_labelled: DataFrame) -> DataFrame:
    """Per pickup zone: trips, trips with no or unknown passenger count, mean load.

    ``average_passengers`` is the exact mean of passenger_count over trips that
    report at least one passenger, rounded half away from zero to 2 decimals;
    NULL when none do.
    """
    count = F.col("passenger_count")
    reported = F.when(count > 0, count)
    zero = F.lit(0).cast("long")
    return (
        pickup_labelled.where(F.col("pickup_zone").isNotNull())
        .groupBy(F.col("pickup_zone").alias("zone"))
        .agg(
            F.count(F.lit(1)).alias("number_of_trips"),
            F.sum(F.when(count == 0, F.lit(1).cast("long")).otherwise(zero)).alias("zero_passenger_trips"),
            F.sum(F.when(count.isNull(), F.lit(1).cast("long")).otherwise(zero)).alias("unknown_passenger_trips"),
            *mean_parts(reported, scale=0, name="load"),
        )
        .select(
            "zone",
            "number_of_trips",
            "zero_passenger_trips",
            "unknown_passenger_trips",
            exact_mean("load", scale=0, places=2).alias("average_passengers"),
        )
    )
