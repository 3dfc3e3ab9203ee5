"""Physical plan checks: pushdown, pruning, broadcast lookups, group limits, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from tripsift.operators import reports
from tripsift.plans.inputs import load_inputs
from tripsift.plans.stages import build_stages


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    return build_stages(load_inputs(spark, f"{data_dir}/sf0.001"))


def test_filters_reach_the_parquet_scan(stages):
    plan = plan_of(stages.selected)
    assert "PushedFilters: [IsNotNull(trip_distance), IsNotNull(tpep_pickup_datetime), GreaterThan(trip_distance,0.0)" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2015-01-15T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2015-02-16T00:00)" in plan


def test_report_reads_only_needed_columns(stages):
    plan = plan_of(reports.fare_by_distance(stages.located))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "trip_distance" in line]
    read_schema = schemas[0]
    assert "vendor_id" not in read_schema and "pickup_longitude" not in read_schema
    assert "trip_distance" in read_schema and "total_amount" in read_schema


def test_lookups_are_broadcast_and_trips_not_shuffled_before_aggregation(stages):
    plan = plan_of(stages.located)
    joins = [line for line in plan.splitlines() if line.startswith("(") and "Join" in line]
    assert len(joins) == 3 and all("BroadcastHashJoin" in line for line in joins)
    assert "SortMergeJoin" not in plan


def test_ranking_uses_group_limit(stages):
    plan = plan_of(reports.top_destinations(reports.route_counts(stages.both_labelled)))
    assert "WindowGroupLimit" in plan
    plan = plan_of(reports.shortest_trips(stages.both_labelled))
    assert "TakeOrderedAndProject" in plan and "Window" not in plan


def test_no_python_evaluation_in_reports(stages):
    for df in (
        reports.fare_by_distance(stages.located),
        reports.dropoff_stats_by(stages.dropoff_labelled, "zone"),
        reports.average_trips_by_hour(reports.trips_by_date_hour(stages.selected)),
    ):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_heavy_routes_and_reconciliation_stay_in_the_engine(stages):
    from tripsift.operators import approximate, quality

    plan = plan_of(approximate.approx_top_routes(stages.located))
    assert "Python" not in plan and "MapInPandas" not in plan
    plan = plan_of(quality.report_reconciliation(stages.pickup_labelled, stages.dropoff_labelled, stages.located))
    assert 1 <= sum("ReadSchema:" in line and "trip_distance" in line for line in plan.splitlines()) <= 3


def test_repeats_are_found_without_shuffling_all_trips(spark, data_dir):
    from tripsift.operators import quality

    plan = plan_of(quality.repeated_trip_report(load_inputs(spark, f"{data_dir}/sf0.001").trips))
    assert "BroadcastHashJoin LeftSemi" in plan


def test_large_lookup_falls_back_to_shuffle_join(spark, data_dir):
    from tripsift.operators import labelling, selection

    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labelled = labelling.label_pickups(selection.valid_trips(inputs.trips), inputs.zones, broadcast_rows=10)
        assert "BroadcastHashJoin" not in plan_of(labelled)
        assert labelled.count() == labelling.label_pickups(selection.valid_trips(inputs.trips), inputs.zones).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_size_checks_count_every_lookup_in_one_job(spark):
    from tripsift.operators.joins import bounded_rows, bounded_rows_each

    small, big = spark.range(5), spark.range(50)
    assert bounded_rows_each({"small": small, "big": big, "empty": spark.range(0)}, 10) == {
        "small": True,
        "big": False,
        "empty": True,
    }
    assert bounded_rows(small, 5) and not bounded_rows(big, 49)
