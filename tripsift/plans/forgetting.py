"""Carrying out forget requests in everything that earlier runs have written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripsift.operators import selection
from tripsift.plans.erasure import current_version, erase_forgotten_taxis, read_versioned_table
from tripsift.plans.inputs import TripInputs
from tripsift.plans.report_job import run_reports
from tripsift.sources.folders import exists
from tripsift.sources.sinks import write_table


def _reported(spark: SparkSession, trips_root: str) -> int | None:
    """The version of the stored trips that the reports were last made from, if known."""
    mark = f"{trips_root.rstrip('/')}/_reported"
    if not exists(spark, f"{mark}/_SUCCESS"):
        return None
    return spark.read.schema("version long").parquet(mark).first()["version"]


def forget_taxis_everywhere(
    spark: SparkSession,
    tables: dict[str, str],
    inputs: TripInputs,
    report_dirs: dict[str, str],
    start: dt.date = selection.DEFAULT_START,
    end: dt.date = selection.DEFAULT_END,
    k: int = 5,
) -> DataFrame:
    """Remove the listed taxis from stored tables and reports; one row per table.

    ``tables`` maps names to the roots of versioned tables with a ``taxi_id``, of
    which ``trips`` holds the trips that the reports are made from.  ``inputs``
    gives the forget list and the zones; its trips are not read.  The result has
    ``table``, ``rows_removed`` (by this run) and ``rows_left``.

    The job may stop anywhere and be run again.  Each table is committed by itself,
    and finished ones have nothing left to remove.  The reports come last and are
    replaced unless they were already made from the present trips.
    """
    counts = []
    for name, root in tables.items():
        removed = erase_forgotten_taxis(spark, root, inputs.forget.ids)
        counts.append((name, removed, current_version(spark, root)["row_count"]))
    version = current_version(spark, tables["trips"])["version"]
    if _reported(spark, tables["trips"]) != version:
        trips = read_versioned_table(spark, tables["trips"])
        kept = TripInputs(trips, inputs.zones_raw, inputs.zones, inputs.forget_raw, inputs.forget)
        run_reports(spark, kept, report_dirs, start, end, k)
        write_table(spark.createDataFrame([(version,)], "version long").coalesce(1), f"{tables['trips'].rstrip('/')}/_reported")
    return spark.createDataFrame(counts, "table string, rows_removed long, rows_left long")
