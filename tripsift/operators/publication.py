"""Statistics that can be published without telling what any one taxi did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsift.functions.numeric import exact_mean, mean_parts
from tripsift.functions.time import hour_of_day, pickup_date

PICKUP = "tpep_pickup_datetime"

# Columns of each round's groups, from fine to coarse; each round's are among those before.
ROUNDS = (
    ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough", "pickup_date", "hour"],
    ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough", "pickup_date"],
    ["pickup_borough", "dropoff_borough", "pickup_date"],
)

_SUMS = ["trips", "_fare_units", "_fare_n"]


def publish_route_statistics(located: DataFrame, least_taxis: int = 5) -> tuple[DataFrame, DataFrame]:
    """Trips and mean fares of groups that cover at least ``least_taxis`` taxis, and what is withheld.

    Trips are grouped by route, date and hour first.  Groups with too few taxis are
    grouped again without the hour, and then by boroughs and date only.  Columns
    that a group does not tell apart are NULL.  The second result has one row,
    ``rows_withheld``: the rows that no published group covers.

    Rows are added up for each taxi first, so a busy route stays small.
    """
    named = located.withColumns({"pickup_date": pickup_date(F.col(PICKUP)), "hour": hour_of_day(F.col(PICKUP))})
    rest = named.groupBy(*ROUNDS[0], "taxi_id").agg(F.count(F.lit(1)).alias("trips"), *mean_parts(F.col("total_amount"), name="fare"))
    published = None
    for keys in ROUNDS:
        taxis = rest.groupBy(*keys, "taxi_id").agg(*(F.sum(name).alias(name) for name in _SUMS)) if keys is not ROUNDS[0] else rest
        # Each taxi has one row in a group, and unknown ones do not count.
        counted = taxis.withColumn("taxis", F.count("taxi_id").over(Window.partitionBy(*keys))).checkpoint()
        groups = counted.where(F.col("taxis") >= least_taxis).groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _SUMS))
        published = groups if published is None else published.unionByName(groups, allowMissingColumns=True)
        rest = counted.where(F.col("taxis") < least_taxis)
    withheld = rest.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("rows_withheld"))
    return published.select(*ROUNDS[0], F.col("trips").alias("number_of_trips"), exact_mean("fare").alias("average_total_fare")), withheld
