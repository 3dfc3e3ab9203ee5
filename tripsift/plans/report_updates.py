"""Reports that are kept up to date and compared, figure by figure.

Every report is made of sums that can be added up later.  For each delivery of
trips these sums are stored once, and the reports follow from the sums of all
deliveries, so no trip is read twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsift.functions.numeric import distance_bin, exact_mean, mean_parts
from tripsift.operators import reports, selection
from tripsift.plans.inputs import TripInputs
from tripsift.plans.report_job import REPORT_COLUMNS
from tripsift.plans.stages import Stages, build_stages
from tripsift.sources.sinks import write_report_csv, write_table

# Key columns of the written reports; the other columns are figures.
REPORT_KEYS = {
    "fare_by_distance": ["trip_distance"],
    "pickups_by_zone": ["zone"],
    "pickups_by_borough": ["borough"],
    "dropoff_stats_by_zone": ["zone"],
    "dropoff_stats_by_borough": ["borough"],
    "top_destinations": ["pickup_zone", "dropoff_zone"],
}

_SUMS = ["trips", "_fare_units", "_fare_n", "_dist_units", "_dist_n"]
_STATE = "report string, key_1 string, key_2 string, " + ", ".join(f"{name} long" for name in _SUMS)


def report_figures(written: dict[str, DataFrame]) -> DataFrame:
    """One row per figure: ``report``, ``key_1``, ``key_2`` (both as text), ``measure`` and ``value``."""
    figures = None
    for name, report in written.items():
        keys = [F.col(key).cast("string") for key in REPORT_KEYS[name]] + [F.lit(None).cast("string")]
        measures = [column for column in report.columns if column not in REPORT_KEYS[name]]
        each = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
        rows = report.select(F.lit(name).alias("report"), keys[0].alias("key_1"), keys[1].alias("key_2"), F.inline(each))
        figures = rows if figures is None else figures.unionByName(rows)
    return figures


def report_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every figure that differs between the reports of two runs, with both values.

    A figure that one run lacks is NULL there, and NULL does not differ from NULL.
    """
    key = ["report", "key_1", "key_2", "measure"]
    a, b = report_figures(old).alias("a"), report_figures(new).alias("b")
    same = F.lit(True)
    for name in key:
        same = same & F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
    found = a.join(b, same, "full").where(~F.col("a.value").eqNullSafe(F.col("b.value")))
    # The report is never NULL where a run has the figure.
    named = [F.when(F.col("a.report").isNotNull(), F.col(f"a.{name}")).otherwise(F.col(f"b.{name}")).alias(name) for name in key]
    return found.select(*named, F.col("a.value").alias("old_value"), F.col("b.value").alias("new_value"))


def _sums(rows: DataFrame, report: str, key_1: Column, key_2: Column | None = None) -> DataFrame:
    keys = [key_1.cast("string").alias("key_1"), (F.lit(None) if key_2 is None else key_2).cast("string").alias("key_2")]
    sums = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"), *mean_parts(F.col("total_amount"), name="fare"), *mean_parts(F.col("trip_distance"), name="dist")
    )
    return sums.select(F.lit(report).alias("report"), "key_1", "key_2", *_SUMS)


def _delivery_sums(stages: Stages) -> DataFrame:
    """What a delivery adds to every figure of the reports."""
    known = F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull()
    parts = [
        _sums(stages.located, "fare_by_distance", distance_bin(F.col("trip_distance"))),
        _sums(stages.both_labelled, "top_destinations", F.when(known, F.col("pickup_zone")), F.when(known, F.col("dropoff_zone"))),
    ]
    for level in ("zone", "borough"):
        for report, labelled, end in (("pickups_by", stages.pickup_labelled, "pickup"), ("dropoff_stats_by", stages.dropoff_labelled, "dropoff")):
            name = F.col(f"{end}_{level}")
            parts.append(_sums(labelled.where(name.isNotNull()), f"{report}_{level}", name))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


def reports_from_sums(sums: DataFrame, k: int = 5) -> dict[str, DataFrame]:
    """The six reports from the stored sums of any number of deliveries."""
    total = sums.groupBy("report", "key_1", "key_2").agg(*(F.sum(name).alias(name) for name in _SUMS))

    def of(report: str) -> DataFrame:
        return total.where(F.col("report") == report)

    fare, distance = exact_mean("fare").alias("average_total_fare"), exact_mean("dist").alias("average_trip_distance")
    bins = of("fare_by_distance").select(F.col("key_1").cast("long").alias("trip_distance"), fare, F.col("trips").alias("number_of_trips"))
    routes = of("top_destinations").select(
        F.col("key_1").alias("pickup_zone"), F.col("key_2").alias("dropoff_zone"), F.col("trips").alias("number_of_dropoffs")
    )
    made = {"fare_by_distance": bins}
    for level in ("zone", "borough"):
        key = F.col("key_1").alias(level)
        made[f"pickups_by_{level}"] = of(f"pickups_by_{level}").select(key, F.col("trips").alias("number_of_pickups"))
    for level in ("zone", "borough"):
        key = F.col("key_1").alias(level)
        made[f"dropoff_stats_by_{level}"] = of(f"dropoff_stats_by_{level}").select(key, F.col("trips").alias("number_of_dropoffs"), fare, distance)
    return made | {"top_destinations": reports.top_destinations(routes, k)}


def update_reports(
    spark: SparkSession,
    delivered: TripInputs,
    delivery: str,
    state_dir: str,
    output_dirs: dict[str, str],
    start: dt.date = selection.DEFAULT_START,
    end: dt.date = selection.DEFAULT_END,
    k: int = 5,
) -> dict[str, DataFrame]:
    """Add a delivery to the six written reports, and return them.

    The trips of ``delivered`` are read once; what they add is stored in
    ``state_dir`` under the name ``delivery``.  A delivery that is repeated after a
    stop replaces what it stored, so it counts once.  The forget list and the zones
    must be those of the deliveries before.
    """
    trips = selection.select_trips(delivered.trips, delivered.forget.ids, start, end).select(*REPORT_COLUMNS).persist()
    try:
        write_table(_delivery_sums(build_stages(delivered, selected=trips)).coalesce(1), f"{state_dir.rstrip('/')}/delivery={delivery}")
    finally:
        trips.unpersist()
    made = reports_from_sums(spark.read.schema(_STATE).parquet(state_dir), k)
    for name, report in made.items():
        write_report_csv(report, output_dirs[name], order_by=["trip_distance"] if name == "fare_by_distance" else None)
    return made
