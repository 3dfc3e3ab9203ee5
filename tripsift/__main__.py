"""Command line for the whole report job.

    spark-submit --py-files tripsift.zip tripsift/__main__.py \\
        --trips /data/trips --zones /data/zones.csv --zones-format csv \\
        --forget /data/forget.csv --forget-format csv --out /data/reports

Writes one folder per report under ``--out`` (``fare_by_distance``,
``pickups_by_zone``, ``pickups_by_borough``, ``dropoff_stats_by_zone``,
``dropoff_stats_by_borough``, ``top_destinations``) plus
``malformed_forget_list``, and prints the rows written per report.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from tripsift.plans.inputs import TripInputs
from tripsift.plans.report_job import WRITTEN_REPORTS, run_reports
from tripsift.session import configure
from tripsift.sources.readers import read_lookup, parse_forget_list, read_trips_parquet, read_zones
from tripsift.schemas import FORGET_LIST_SCHEMA, ZONES_SCHEMA


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripsift", description="Select and label taxi trips; write the reports.")
    parser.add_argument("--trips", required=True, help="trip Parquet files")
    parser.add_argument("--zones", required=True, help="zone lookup")
    parser.add_argument("--zones-format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--forget", required=True, help="forget list")
    parser.add_argument("--forget-format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--out", required=True, help="folder receiving one sub-folder per report")
    parser.add_argument("--start", default="2015-01-15", type=dt.date.fromisoformat)
    parser.add_argument("--end", default="2015-02-15", type=dt.date.fromisoformat)
    parser.add_argument("--top", default=5, type=int, help="destinations kept per pickup zone")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName("tripsift-reports")).getOrCreate()
    zones_raw = read_lookup(spark, args.zones, ZONES_SCHEMA, args.zones_format)
    forget_raw = read_lookup(spark, args.forget, FORGET_LIST_SCHEMA, args.forget_format, check_header=True)
    inputs = TripInputs(
        trips=read_trips_parquet(spark, args.trips, valid_only=False),
        zones_raw=zones_raw,
        zones=read_zones(spark, args.zones, args.zones_format),
        forget_raw=forget_raw,
        forget=parse_forget_list(forget_raw),
    )
    out = args.out.rstrip("/")
    run = run_reports(
        spark,
        inputs,
        {name: f"{out}/{name}" for name in WRITTEN_REPORTS},
        start=args.start,
        end=args.end,
        k=args.top,
        malformed_forget_dir=f"{out}/malformed_forget_list",
    )
    for row in run.written.collect():
        print(f"{row.report}\t{row.row_count}")
    for name in ("longest_distance_bin", "average_trips_by_hour"):
        for row in getattr(run, name).collect():
            print(name, *row, sep="\t")


if __name__ == "__main__":
    main()
