"""Small made-up inputs with the rows that each check or summary returns for them, worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from tests.conftest import cell_hex, forget_df, trip, trips_df, zones_df
from tripsift.operators import labelling, quality, reports, selection
from tripsift.schemas import ZONES_SCHEMA
from tripsift.sources.readers import parse_forget_list

A, B = "626740323063701503", "626740323063701504"
PICKUP = "tpep_pickup_datetime"


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_invalid_trips_are_set_aside_with_their_first_reason(spark):
    late = dt.datetime(2015, 2, 16)
    distances = [None, math.nan, math.inf, 0.0, -1.0, 2.0]
    trips = [trip(taxi_id=i, trip_distance=d) for i, d in enumerate(distances)]
    trips += [trip(taxi_id=6, **{PICKUP: late}), trip(taxi_id=7, **{PICKUP: None}), trip(taxi_id=8, trip_distance=0.0, **{PICKUP: late})]
    df = trips_df(spark, trips)
    got = selection.quarantine_invalid_trips(df)
    assert {(r.taxi_id, r.reason) for r in got.collect()} == {
        (0, "null_distance"),
        (1, "not_finite_distance"),
        (2, "not_finite_distance"),
        (3, "non_positive_distance"),
        (4, "non_positive_distance"),
        (6, "outside_window"),
        (7, "outside_window"),
        (8, "non_positive_distance"),
    }
    assert [r.taxi_id for r in selection.trips_in_window(df).collect()] == [5]


def test_repeated_trips_are_listed_once_with_their_copies(spark):
    odd = trip(trip_distance=math.nan, taxi_id=None)
    trips = [trip(), trip(), trip(), odd, odd, trip(taxi_id=1), trip(extra=0.0), trip(extra=-0.0)]
    got = quality.repeated_trip_report(trips_df(spark, trips)).select("taxi_id", "extra", "copies")
    assert rows_of(got) == Counter([(11128, 1.0, 3), (None, 1.0, 2), (11128, 0.0, 2)])
    counts = {r.issue: r.row_count for r in quality.validate_inputs(trips_df(spark, trips), spark.createDataFrame([], ZONES_SCHEMA), forget_df(spark, [])).collect()}
    assert counts["repeated_row"] == 4 and counts["bad_distance"] == 2 and counts["null_taxi_id"] == 2


def test_repeats_are_found_when_their_hashes_are_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(quality, "MOST_REPEATED", 0)
    got = quality.repeated_trip_report(trips_df(spark, [trip(), trip(), trip(taxi_id=1)])).select("taxi_id", "copies")
    assert rows_of(got) == Counter([(11128, 2)])


def test_cells_listed_twice_conflict_when_their_labels_differ(spark):
    zones = [(A, "X", "M", 1), (f" {A} ", "X", "M", 1), (B, "Y", None, 2), (B, "y", None, 2), (B, "Y", None, 2), ("7", "Z", "M", 3), ("bad", "Z", "M", 3), (None, "Z", "M", 3)]
    got = quality.zone_cell_conflicts(spark.createDataFrame(zones, ZONES_SCHEMA))
    assert rows_of(got) == Counter([(cell_hex(A), 2, 1, False), (cell_hex(B), 3, 2, True)])


def test_match_rates_and_unmatched_cells_count_each_trip_once(spark):
    zones = zones_df(spark, [(A, "X", "M", 1), (A, "X2", "M", 2)])
    a, other = cell_hex(A), cell_hex(B)
    next_day = {PICKUP: dt.datetime(2015, 2, 13)}
    trips = trips_df(
        spark,
        [
            trip(pickup_h3_index=a, dropoff_h3_index=a),
            trip(pickup_h3_index=a, dropoff_h3_index=other),
            trip(pickup_h3_index="", dropoff_h3_index=None),
            trip(pickup_h3_index=a.upper(), dropoff_h3_index=other, **next_day),
        ],
    )
    assert rows_of(quality.match_rate_by_date(trips, zones)) == Counter(
        [(dt.date(2015, 2, 12), 3, 2, 1, 1), (dt.date(2015, 2, 13), 1, 0, 0, 0)]
    )
    assert rows_of(quality.unmatched_cells(trips, zones)) == Counter([("pickup", a.upper(), 1), ("dropoff", other, 2)])


def test_net_flow_keeps_zones_found_at_one_end_only(spark):
    zones = zones_df(spark, [(A, "X", "M", 1), (B, "Y", "M", 2)])
    a, b = cell_hex(A), cell_hex(B)
    trips = trips_df(spark, [trip(pickup_h3_index=a, dropoff_h3_index=b)] * 2 + [trip(pickup_h3_index="", dropoff_h3_index=b)])
    got = reports.zone_net_flow(labelling.label_pickups(trips, zones), labelling.label_dropoffs(trips, zones))
    assert rows_of(got) == Counter([("X", 2, 0, 2), ("Y", 0, 3, -3)])


def test_taxi_activity_sums_exactly_and_keeps_refunds(spark):
    early, late = dt.datetime(2015, 1, 20, 1), dt.datetime(2015, 1, 21, 2)
    trips = [
        trip(taxi_id=1, trip_distance=0.1, total_amount=10.1, **{PICKUP: late}),
        trip(taxi_id=1, trip_distance=0.2, total_amount=-0.2, **{PICKUP: early}),
        trip(taxi_id=2, trip_distance=1.0, total_amount=None, **{PICKUP: early}),
        trip(taxi_id=None),
    ]
    assert rows_of(reports.taxi_activity(trips_df(spark, trips))) == Counter(
        [(1, 2, 0.3, 9.9, early, late), (2, 1, 1.0, None, early, early)]
    )


def test_forget_list_effect_lists_taxis_without_trips(spark):
    ids = parse_forget_list(forget_df(spark, ["1", " 1", "01", "5", "x", None])).ids
    trips = trips_df(spark, [trip(taxi_id=1), trip(taxi_id=1), trip(taxi_id=2), trip(taxi_id=None)])
    assert rows_of(reports.forget_list_effect(trips, ids)) == Counter([(1, 2), (5, 0)])


def test_report_totals_are_compared_by_area_and_bin(spark):
    zones = zones_df(spark, [(A, "X", None, 1), (B, "Y", "M", 2)])
    a, b = cell_hex(A), cell_hex(B)
    trips = trips_df(spark, [trip(pickup_h3_index=a, dropoff_h3_index=b), trip(pickup_h3_index=b, dropoff_h3_index=b)])
    ups, downs = labelling.label_pickups(trips, zones), labelling.label_dropoffs(trips, zones)
    got = quality.report_reconciliation(ups, downs, trips)
    assert rows_of(got) == Counter(
        [("pickups_zone_vs_borough", 2, 1, False), ("dropoffs_zone_vs_borough", 2, 2, True), ("fare_bins_vs_located", 2, 2, True)]
    )
    assert {tuple(r)[1:] for r in quality.report_reconciliation(ups.limit(0), downs.limit(0), trips.limit(0)).collect()} == {(0, 0, True)}
