"""Outlier trimming, a fare model and a demand forecast.

The iterative distance-cap search runs on a compact histogram of the located
distances (one row per distinct distance), so each round is a small aggregation
rather than a rescan of the trips.  The model and forecast use Spark MLlib and
plain aggregations.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.functions.numeric import scaled_units
from tripsift.functions.time import hour_of_day, pickup_date, weekday_iso
from tripsift.operators.reports import fare_by_distance


def _distance_histogram(located: DataFrame) -> DataFrame:
    return located.groupBy("trip_distance").agg(F.count(F.lit(1)).alias("c")).withColumn(
        "u", scaled_units(F.col("trip_distance")).cast("decimal(38,0)")
    )


def _checkpointed_histogram(located: DataFrame) -> DataFrame:
    """The histogram, written once to the session's checkpoint folder.

    Every trimming round reads it; the checkpoint cuts its lineage, so a lost
    executor costs a re-read of the small histogram, not a rerun of the trip joins.
    """
    return _distance_histogram(located).checkpoint(eager=True)


def _search_cap(histogram: DataFrame, sigmas: float) -> tuple[float | None, int, float | None]:
    """Run the trimming rounds on a (distance, count) histogram.

    Returns (cap of the last round, rounds, bound) where ``bound`` is the smallest
    cap so far: rows only ever leave, so the kept rows are those at most ``bound``.
    One small aggregation per round: the rows a round keeps are exactly the rows
    the next round measures, so a round whose count equals the previous one shows
    that the previous cap removed nothing.
    """
    cap: float | None = None
    bound: float | None = None
    rounds = 0
    previous_n = None
    c = F.col("c").cast("decimal(38,0)")
    while True:
        kept = histogram if bound is None else histogram.where(F.col("trip_distance") <= F.lit(bound))
        row = kept.agg(
            F.sum(c).alias("n"), F.sum(c * F.col("u")).alias("s1"), F.sum(c * F.col("u") * F.col("u")).alias("s2")
        ).first()
        n = int(row["n"] or 0)
        if n == 0 or n == previous_n:
            return cap, rounds, bound
        mean = Fraction(int(row["s1"]), n)
        var = Fraction(int(row["s2"]), n) - mean * mean
        cap = (float(mean) + sigmas * math.sqrt(max(float(var), 0.0))) / 100.0
        bound = cap if bound is None else min(bound, cap)
        rounds += 1
        previous_n = n


def distance_cap_search(located: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Trip-distance cap from repeated mean + 3-sigma trimming of located trips.

    Start with all rows; each round computes cap = mean + 3 * population standard
    deviation of the kept distances and keeps rows at most cap; the search stops
    when a round removes nothing.  One row: cap, rounds, kept_trips,
    dropped_trips; none for empty input.  Sums are exact (distances in hundredths).
    """
    histogram = _checkpointed_histogram(located)
    cap, rounds, bound = _search_cap(histogram, sigmas)
    if cap is None:
        return located.limit(0).select(
            F.lit(None).cast("double").alias("cap"),
            F.lit(None).cast("int").alias("rounds"),
            F.lit(None).cast("long").alias("kept_trips"),
            F.lit(None).cast("long").alias("dropped_trips"),
        )
    kept = F.col("trip_distance") <= F.lit(bound)
    zero = F.lit(0).cast("long")
    return histogram.agg(
        F.lit(cap).alias("cap"),
        F.lit(rounds).cast("int").alias("rounds"),
        F.sum(F.when(kept, F.col("c")).otherwise(zero)).cast("long").alias("kept_trips"),
        F.sum(F.when(kept, zero).otherwise(F.col("c"))).cast("long").alias("dropped_trips"),
    )


def distance_cap(located: DataFrame, sigmas: float = 3.0) -> float | None:
    """The cap found by :func:`distance_cap_search`, or None for empty input."""
    return _search_cap(_checkpointed_histogram(located), sigmas)[0]


def fare_by_distance_capped(located: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """The fare-by-distance report over located trips within the searched distance cap."""
    cap = distance_cap(located, sigmas)
    if cap is None:
        return fare_by_distance(located)
    return fare_by_distance(located.where(F.col("trip_distance") <= F.lit(cap)))


# Distances at which the fare per mile may change.  Beyond the last, a longer
# distance (often a broken meter) does not raise the estimate.
FARE_KNOTS = (0, 1, 2, 5, 10, 20, 50, 100)


def fare_model_rows(located: DataFrame) -> DataFrame:
    """The model's input: every located trip whose total fare is a finite number."""
    fare = F.col("total_amount")
    known = fare.isNotNull() & ~F.isnan(fare) & (F.abs(fare) != F.lit(float("inf")))
    return located.where(known).select(
        "trip_distance", hour_of_day(F.col("tpep_pickup_datetime")).alias("pickup_hour"), "pickup_zone", "dropoff_zone", "total_amount"
    )


def fit_fare_model(rows: DataFrame):
    """A linear model of ``total_amount``, fitted on rows of :func:`fare_model_rows`.

    Features are the miles driven within each pair of neighbouring ``FARE_KNOTS``,
    the pickup hour and both zones; a zone that the rows lack gets a slot of its own.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    miles = [f"miles_{low}" for low in FARE_KNOTS[:-1]]
    parts = [
        f"least(greatest(trip_distance - {low}, 0D), {high - low}D) AS {name}"
        for name, low, high in zip(miles, FARE_KNOTS, FARE_KNOTS[1:])
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__"),
        StringIndexer(inputCols=["pickup_zone", "dropoff_zone"], outputCols=["pz_i", "dz_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["pz_i", "dz_i", "pickup_hour"], outputCols=["pz_v", "dz_v", "hour_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*miles, "hour_v", "pz_v", "dz_v"], outputCol="features"),
        LinearRegression(labelCol="total_amount", predictionCol="predicted_fare", regParam=0.01, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages).fit(rows)


def fare_estimate_model(located: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Fares of held-out trips as a model of all other trips predicts them.

    Every located trip with a known fare is used, refunds and very long rides
    included: a random ``test_fraction`` is held out, the rest trains the model.
    Returns the held-out rows of :func:`fare_model_rows` with ``predicted_fare``,
    which is NULL when there is no trip to learn from.
    """
    # Saved once: fitting reads the rows several times, and a saved input keeps the
    # random split stable if a task is retried.
    rows = fare_model_rows(located).checkpoint(eager=True)
    train, test = rows.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    if train.isEmpty():
        return test.withColumn("predicted_fare", F.lit(None).cast("double"))
    return fit_fare_model(train).transform(test).select(*rows.columns, "predicted_fare")


def demand_forecast_by_zone_hour(pickup_labelled: DataFrame, zones: DataFrame, recent_days: int = 7) -> DataFrame:
    """Next-day pickups per zone and hour from the history of labelled pickups.

    The forecast day is the day after the last pickup date.  For each zone and hour
    it averages two means over the history, in which a day without pickups counts
    as zero: the mean over past days of the same weekday, and the mean over the
    last ``recent_days`` days.  Returns one row for each named zone of ``zones`` and
    each of the 24 hours; those without history forecast zero.  Without any pickup
    ``forecast_date`` is NULL.
    """
    rows = pickup_labelled.where(F.col("pickup_zone").isNotNull())
    ts = F.col("tpep_pickup_datetime")
    # Counts per zone, date and hour (bounded by zones x days x 24), saved once so
    # the scalar steps below do not rerun the selection and labelling.
    daily = (
        rows.groupBy(F.col("pickup_zone").alias("zone"), pickup_date(ts).alias("d"), hour_of_day(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    days = daily.select("d").distinct()
    last_day = days.agg(F.max("d")).scalar()
    target = F.date_add(last_day, 1)
    recent_start = F.date_sub(last_day, recent_days - 1)
    same_weekday = weekday_iso(F.col("d")) == weekday_iso(target)
    recent = F.col("d") >= recent_start
    n_same = days.where(same_weekday).agg(F.count(F.lit(1))).scalar()
    n_recent = days.where(recent).agg(F.count(F.lit(1))).scalar()
    sums = daily.groupBy("zone", "hour").agg(
        F.sum(F.when(same_weekday, F.col("n")).otherwise(0)).alias("same_sum"),
        F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("recent_sum"),
    )
    known = zones.where(F.col("zone").isNotNull()).select("zone").distinct()
    grid = known.select("zone", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    past = grid.join(sums, ["zone", "hour"], "left").fillna(0, ["same_sum", "recent_sum"])
    same_mean = F.when(n_same > 0, F.col("same_sum") / n_same)
    recent_mean = F.when(n_recent > 0, F.col("recent_sum") / n_recent)
    forecast = F.coalesce((same_mean + recent_mean) / F.lit(2.0), same_mean, recent_mean, F.lit(0.0))
    return past.select(
        "zone", "hour", target.alias("forecast_date"), F.round(forecast, 4).alias("forecast_pickups")
    )
