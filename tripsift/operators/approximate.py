"""Bounded-memory estimates: distinct taxis, fare and duration quantiles, heavy routes.

All of them keep a fixed-size summary per group and per task, merge summaries
across tasks after the shuffle, and never gather a group's rows in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.functions.numeric import distance_bin
from tripsift.functions.time import wall_clock_micros

# Sketch size for distinct counts: 2^14 registers, relative standard error about
# 0.8%.  Below a few thousand distinct values the sketch stores exact hashes, so
# small counts come back exact.
HLL_LG_K = 14

# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_taxis_by_zone(pickup_labelled: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct taxis picking up in each zone, from mergeable HLL sketches."""
    rows = pickup_labelled.where(F.col("pickup_zone").isNotNull() & F.col("taxi_id").isNotNull())
    return rows.groupBy(F.col("pickup_zone").alias("zone")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("taxi_id"), lg_k)).alias("approx_taxis")
    )


def approx_fare_quantiles_by_bin(located: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per distance bin: exact trip count and approximate median and 90th-percentile fare.

    Each returned fare is a fare of the bin whose rank is within n / accuracy of
    the requested rank.
    """
    rows = located.where(F.col("total_amount").isNotNull())
    quantiles = F.percentile_approx(F.col("total_amount"), [0.5, 0.9], accuracy)
    return (
        rows.groupBy(distance_bin(F.col("trip_distance")).alias("trip_distance"))
        .agg(F.count(F.lit(1)).alias("number_of_trips"), quantiles.alias("_q"))
        .select(
            "trip_distance",
            "number_of_trips",
            F.col("_q")[0].alias("median_fare"),
            F.col("_q")[1].alias("p90_fare"),
        )
    )


def approx_duration_quantiles_by_borough(pickup_labelled: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup borough: exact trip count and approximate median and 90th-percentile minutes.

    Only trips whose dropoff comes after the pickup count.  Each returned duration is
    one of the borough's whose rank is within n / accuracy of the requested rank.
    """
    lasted = wall_clock_micros(F.col("tpep_dropoff_datetime")) - wall_clock_micros(F.col("tpep_pickup_datetime"))
    rows = pickup_labelled.where(F.col("pickup_borough").isNotNull()).withColumn("_lasted", lasted).where(F.col("_lasted") > 0)
    found = rows.groupBy(F.col("pickup_borough").alias("borough")).agg(
        F.count(F.lit(1)).alias("number_of_trips"), F.percentile_approx("_lasted", [0.5, 0.9], accuracy).alias("_q")
    )
    minutes = [(F.col("_q")[i] / F.lit(60e6)).alias(name) for i, name in enumerate(("median_minutes", "p90_minutes"))]
    return found.select("borough", "number_of_trips", *minutes)


# Partial sketches are merged in so many tasks before the last one merges theirs.
MERGE_TASKS = 64


def approx_top_routes(located: DataFrame, support: float = 0.002, error: float = 0.0005) -> DataFrame:
    """Routes carrying at least ``support`` of the N located trips, found in bounded memory.

    A frequent-items sketch with 3.5 / ``error`` counters overestimates a route by at
    most ``error * N`` and never underestimates it.  A route is reported when its
    estimate reaches ``support * N``: every route at ``support`` or above appears, and
    none below ``support - error`` does.
    """
    most = math.floor(1.0 / (support - error)) + 1
    tracked = max(math.ceil(3.5 / error), most)
    routes = located.select(
        F.to_json(F.struct("pickup_zone", "dropoff_zone")).alias("route"),
        (F.spark_partition_id() % MERGE_TASKS).alias("part"),
    )
    partial = routes.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(route, {tracked})").alias("sketch")
    )
    merged = partial.agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    found = merged.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("found"))
    route = F.from_json("found.item", "pickup_zone string, dropoff_zone string")
    return found.where(F.col("found.count") >= F.lit(support) * F.col("n")).select(
        route["pickup_zone"].alias("pickup_zone"),
        route["dropoff_zone"].alias("dropoff_zone"),
        F.col("found.count").alias("approx_trips"),
    )
