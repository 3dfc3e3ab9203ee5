"""The whole batch job: read, select, label and write the six reports.

The selection is projected to the five columns the reports read and persisted
once (memory, spilling to disk), so the trips are scanned once for all reports;
it is released when the job ends, whether it succeeds or fails.  Each report is
written through Spark's overwrite commit into its own folder as a single CSV
file, so a rerun after a stop leaves exactly the files an uninterrupted run
would.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsift.operators import reports, selection
from tripsift.plans.inputs import TripInputs
from tripsift.plans.stages import build_stages
from tripsift.sources.sinks import write_report_csv, write_table

# The written reports, in the order the job writes them.
WRITTEN_REPORTS = (
    "fare_by_distance",
    "pickups_by_zone",
    "pickups_by_borough",
    "dropoff_stats_by_zone",
    "dropoff_stats_by_borough",
    "top_destinations",
)

REPORT_COLUMNS = ["trip_distance", "total_amount", "tpep_pickup_datetime", "pickup_h3_index", "dropoff_h3_index"]


@dataclass(frozen=True)
class ReportRun:
    """What a run produced: per written report its row count, plus the two unwritten results."""

    written: DataFrame
    longest_distance_bin: DataFrame
    average_trips_by_hour: DataFrame


def report_frames(inputs: TripInputs, selected: DataFrame, k: int) -> dict[str, tuple[DataFrame, list[str] | None]]:
    """The six written reports over selected trips, each with the columns its file is sorted by."""
    stages = build_stages(inputs, selected=selected)
    routes = reports.route_counts(stages.both_labelled)
    return {
        "fare_by_distance": (reports.fare_by_distance(stages.located), ["trip_distance"]),
        "pickups_by_zone": (reports.pickups_by(stages.pickup_labelled, "zone"), None),
        "pickups_by_borough": (reports.pickups_by(stages.pickup_labelled, "borough"), None),
        "dropoff_stats_by_zone": (reports.dropoff_stats_by(stages.dropoff_labelled, "zone"), None),
        "dropoff_stats_by_borough": (reports.dropoff_stats_by(stages.dropoff_labelled, "borough"), None),
        "top_destinations": (reports.top_destinations(routes, k), None),
    }


def _computed(report: DataFrame) -> DataFrame:
    """A report of a few rows, computed now: one distance bin, or one row an hour of the day."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def _written_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``row_count``: the data rows (header excluded) of the CSV files in ``path``."""
    rows = spark.read.option("header", True).option("multiLine", True).schema("_first string").csv(path)
    return rows.agg(F.count(F.lit(1)).alias("row_count"))


def run_reports(
    spark: SparkSession,
    inputs: TripInputs,
    output_dirs: dict[str, str],
    start: dt.date = selection.DEFAULT_START,
    end: dt.date = selection.DEFAULT_END,
    k: int = 5,
    malformed_forget_dir: str | None = None,
    only: tuple[str, ...] | None = None,
) -> ReportRun:
    """Compute every report, write the six written ones, and summarize what was written.

    ``output_dirs`` maps each name in ``WRITTEN_REPORTS`` to its folder, whose
    contents are replaced.  Malformed forget-list entries are written to
    ``malformed_forget_dir`` when given.  ``only`` restricts the written reports to a
    subset (used to resume or rebuild part of a run).
    """
    names = only or WRITTEN_REPORTS
    missing = [n for n in names if n not in output_dirs]
    if missing:
        raise ValueError(f"no output folder for {missing}")
    if malformed_forget_dir:
        write_table(inputs.forget.malformed, malformed_forget_dir, fmt="csv")

    selected = selection.select_trips(inputs.trips, inputs.forget.ids, start, end).select(*REPORT_COLUMNS)
    selected = selected.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frames = report_frames(inputs, selected, k)
        for name in names:
            frame, order = frames[name]
            write_report_csv(frame, output_dirs[name], order_by=order)
        longest = _computed(reports.longest_distance_bin(frames["fare_by_distance"][0]))
        hourly = _computed(reports.average_trips_by_hour(reports.trips_by_date_hour(selected)))
    finally:
        selected.unpersist()
    written = None
    for name in names:
        counted = _written_rows(spark, output_dirs[name]).select(F.lit(name).alias("report"), "row_count")
        written = counted if written is None else written.unionByName(counted)
    return ReportRun(written=written, longest_distance_bin=longest, average_trips_by_hour=hourly)


def stage_filtered_trips(inputs: TripInputs, path: str, start: dt.date = selection.DEFAULT_START, end: dt.date = selection.DEFAULT_END) -> None:
    """Write the selected trips (22 columns, repeats kept) as a Parquet staged table."""
    write_table(selection.select_trips(inputs.trips, inputs.forget.ids, start, end), path)


def stage_labelled_trips(spark: SparkSession, inputs: TripInputs, paths: dict[str, str]) -> DataFrame:
    """Write pickup-, dropoff- and fully labelled trips; return the rows each table holds.

    ``paths`` maps 'pickup_labelled', 'dropoff_labelled' and 'both_labelled' to
    folders whose contents are replaced.
    """
    stages = build_stages(inputs)
    frames = {
        "pickup_labelled": stages.pickup_labelled,
        "dropoff_labelled": stages.dropoff_labelled,
        "both_labelled": stages.both_labelled,
    }
    counts = None
    for name, frame in frames.items():
        write_table(frame, paths[name])
        counted = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count"))
        counted = counted.select(F.lit(name).alias("table"), "row_count")
        counts = counted if counts is None else counts.unionByName(counted)
    return counts

