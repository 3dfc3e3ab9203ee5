"""Semantics of selection, labelling and reports, on small rows built by each test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import cell_hex, forget_df, trip, trips_df, zones_df
from tripsift.functions.cells import normalized_cell
from tripsift.operators import labelling, reports, selection
from tripsift.schemas import TRIP_COLUMNS
from tripsift.sources.readers import parse_forget_list

PICK_CELL = "626740323063701503"
DROP_CELL = "626740323066277887"


def ids_of(spark, raw):
    return parse_forget_list(forget_df(spark, raw)).ids


def test_cell_ids_convert_to_lowercase_hex(spark):
    rows = [("626740350040485887",), ("626740350041087999",), (" 626740350040485887 ",), ("\t42",)]
    df = spark.createDataFrame(rows, "h3_index string").select(normalized_cell(F.col("h3_index")).alias("c"))
    assert [r.c for r in df.collect()] == ["8b2a1071a912fff", "8b2a1071a9a5fff", "8b2a1071a912fff", "2a"]


def test_malformed_cell_ids_become_null_without_error(spark):
    # Made-up malformed cell ids.
    junk = ["12x", "abc", "6.2674E17", "12345678901234567890123", "-5", "", None, "0x1f", "9223372036854775808"]
    df = spark.createDataFrame([(j,) for j in junk], "h3_index string")
    assert [r.c for r in df.select(normalized_cell(F.col("h3_index")).alias("c")).collect()] == [None] * len(junk)


def test_largest_cell_id_converts(spark):
    df = spark.createDataFrame([("9223372036854775807",)], "h3_index string")
    assert df.select(normalized_cell(F.col("h3_index"))).first()[0] == "7fffffffffffffff"


def test_forget_list_removes_listed_taxi(spark):
    trips = trips_df(spark, [trip(taxi_id=11128), trip(taxi_id=11120), trip(taxi_id=11138)])
    kept = selection.exclude_forgotten(trips, ids_of(spark, ["11120"]))
    assert sorted(r.taxi_id for r in kept.collect()) == [11128, 11138]


def test_forget_list_null_and_repeated_entries(spark):
    trips = trips_df(spark, [trip(taxi_id=1), trip(taxi_id=2), trip(taxi_id=None)])
    # Made-up forget-list entries: repeats, NULL, padding and junk.
    kept = selection.exclude_forgotten(trips, ids_of(spark, ["2", "2", None, " 2\t", "x2", "12.0", "99999999999"]))
    assert sorted((r.taxi_id for r in kept.collect()), key=lambda v: (v is None, v)) == [1, None]


def test_forget_list_sets_malformed_entries_aside(spark):
    parsed = parse_forget_list(forget_df(spark, ["7", " 7 ", "x2", "n/a", "x2", None, "2147483648"]))
    assert [r.taxi_id for r in parsed.ids.collect()] == [7]
    aside = {r.raw_taxi_id: r.entries for r in parsed.malformed.collect()}
    assert aside == {"x2": 2, "n/a": 1, "2147483648": 1}


def test_distance_filter_drops_unusable_values(spark):
    distances = [-1.0, 0.0, None, float("nan"), float("inf"), float("-inf"), 0.01]
    trips = trips_df(spark, [trip(trip_distance=d) for d in distances])
    assert [r.trip_distance for r in selection.valid_trips(trips).collect()] == [0.01]


def test_window_edges_are_inclusive_to_the_microsecond(spark):
    times = [
        dt.datetime(2015, 1, 15, 0, 0, 0),
        dt.datetime(2015, 2, 15, 23, 59, 59, 999999),
        dt.datetime(2015, 1, 14, 23, 59, 59, 999999),
        dt.datetime(2015, 2, 16, 0, 0, 0),
    ]
    trips = trips_df(spark, [trip(tpep_pickup_datetime=t) for t in times])
    kept = [r.tpep_pickup_datetime for r in selection.trips_in_window(trips).collect()]
    assert sorted(kept) == times[:2]


def test_selection_keeps_columns_order_and_repeats(spark):
    rows = [trip(), trip(), trip(taxi_id=5)]
    trips = trips_df(spark, rows).select(*TRIP_COLUMNS, F.lit("x").alias("note"))
    selected = selection.select_trips(trips, ids_of(spark, ["5"]))
    assert selected.columns == TRIP_COLUMNS + ["note"]
    assert selected.count() == 2
    again = selection.select_trips(selected, ids_of(spark, ["5"]))
    assert again.count() == 2


def test_repeated_cells_fan_out(spark):
    p, d = cell_hex(PICK_CELL), cell_hex(DROP_CELL)
    zones = zones_df(
        spark,
        [(PICK_CELL, "A", "X", 1), (PICK_CELL, "A2", "X", 2), (DROP_CELL, "B", "Y", 3), (DROP_CELL, "B", "Y", 3)],
    )
    trips = trips_df(spark, [trip(pickup_h3_index=p, dropoff_h3_index=d)])
    assert labelling.label_pickups(trips, zones).count() == 2
    assert labelling.label_both_ends(trips, zones).count() == 4


def test_unmatched_and_empty_cells_keep_one_row(spark):
    zones = zones_df(spark, [(PICK_CELL, "A", "X", 1), ("abc", "Bad", "Z", 9), (None, None, None, None)])
    trips = trips_df(spark, [trip(pickup_h3_index=""), trip(pickup_h3_index=None), trip(pickup_h3_index="ffff")])
    labelled = labelling.label_pickups(trips, zones).collect()
    assert len(labelled) == 3 and all(r.pickup_zone is None for r in labelled)
    assert labelling.label_pickups(trips, zones).columns == TRIP_COLUMNS + ["pickup_zone", "pickup_borough"]


def test_hyphenated_zone_names_stay_whole(spark):
    p, d = cell_hex(PICK_CELL), cell_hex(DROP_CELL)
    zones = zones_df(spark, [(PICK_CELL, "Co-Op City", "Bronx", 51), (DROP_CELL, "Corona", "Queens", 56)])
    trips = trips_df(spark, [trip(pickup_h3_index=p, dropoff_h3_index=d)])
    routes = reports.route_counts(labelling.label_both_ends(trips, zones))
    assert [tuple(r) for r in routes.collect()] == [("Co-Op City", "Corona", 1)]
    labels = reports.route_labels(routes).first()
    assert labels.route_label == "Co-Op City-Corona"


def test_unmatched_ends_pool_into_one_null_route(spark):
    cols = "pickup_zone string, dropoff_zone string"
    labelled = spark.createDataFrame([("A", None), (None, "B"), (None, None), ("A", "B")], cols)
    routes = {tuple(r) for r in reports.route_counts(labelled).collect()}
    assert routes == {(None, None, 3), ("A", "B", 1)}
    top = {tuple(r) for r in reports.top_destinations(reports.route_counts(labelled)).collect()}
    assert (None, None, 3, 1) in top
    assert {tuple(r) for r in reports.route_counts(labelled, include_unmatched=False).collect()} == {("A", "B", 1)}


def test_top_destinations_rank_with_ties_and_gaps(spark):
    counts = [("Z", f"D{i}", n) for i, n in enumerate([3, 2, 2, 2, 1, 1, 0])]
    routes = spark.createDataFrame(counts, "pickup_zone string, dropoff_zone string, number_of_dropoffs long")
    ranks = sorted(r["rank"] for r in reports.top_destinations(routes, k=5).collect())
    assert ranks == [1, 2, 2, 2, 5, 5]


def test_bins_round_half_away_from_zero(spark):
    located = spark.createDataFrame(
        [(d, 10.0) for d in [0.49, 0.5, 1.49, 2.5]], "trip_distance double, total_amount double"
    )
    bins = [(r.trip_distance, r.number_of_trips) for r in reports.fare_by_distance(located).collect()]
    assert bins == [(0, 1), (1, 2), (3, 1)]


def test_exact_mean_rounds_half_away_from_zero(spark):
    located = spark.createDataFrame([(1.0, 1.00), (1.0, 1.01)], "trip_distance double, total_amount double")
    assert reports.fare_by_distance(located).first().average_total_fare == 1.01
    negated = spark.createDataFrame([(1.0, -1.00), (1.0, -1.01)], "trip_distance double, total_amount double")
    assert reports.fare_by_distance(negated).first().average_total_fare == -1.01


def test_null_fare_counts_but_is_left_out_of_mean(spark):
    cols = "dropoff_zone string, dropoff_borough string, total_amount double, trip_distance double"
    rows = spark.createDataFrame([("Z", "B", 10.0, 1.0), ("Z", "B", None, 2.0), ("Z", "B", 20.0, 3.0)], cols)
    stats = reports.dropoff_stats_by(rows, "zone").first()
    assert (stats.number_of_dropoffs, stats.average_total_fare, stats.average_trip_distance) == (3, 15.0, 2.0)
    only_null = spark.createDataFrame([("Z", "B", None, 1.0)], cols)
    assert reports.dropoff_stats_by(only_null, "zone").first().average_total_fare is None


def test_longest_bin_and_empty_input(spark):
    located = spark.createDataFrame([(1.0, 5.0), (2.0, 6.0), (900.0, 7.0)], "trip_distance double, total_amount double")
    assert reports.longest_distance_bin(reports.fare_by_distance(located)).first().trip_distance == 900
    assert reports.longest_distance_bin(reports.fare_by_distance(located.limit(0))).count() == 0


def test_hour_average_skips_dates_without_trips(spark):
    times = [dt.datetime(2015, 1, 20, 9, m) for m in range(4)] + [dt.datetime(2015, 1, 22, 9, m) for m in range(2)]
    trips = trips_df(spark, [trip(tpep_pickup_datetime=t) for t in times])
    hourly = reports.average_trips_by_hour(reports.trips_by_date_hour(trips)).collect()
    assert [(r.hour_of_day, r.average_trips) for r in hourly] == [(9, 3.0)]


def test_weekday_numbers_start_on_monday(spark):
    rows = spark.createDataFrame(
        [(dt.date(2015, 1, 19), 9, 4), (dt.date(2015, 1, 25), 9, 2)], "pickup_date date, hour int, number_of_trips long"
    )
    got = {(r.weekday, r.average_trips) for r in reports.average_trips_by_weekday_hour(rows).collect()}
    assert got == {(1, 4.0), (7, 2.0)}


def test_shortest_trips_keep_ties_at_the_cut(spark):
    trips = trips_df(spark, [trip(trip_distance=d) for d in [0.5, 0.7, 0.7, 0.7, 2.0]])
    got = sorted(r.trip_distance for r in reports.shortest_trips(trips, k=2).collect())
    assert got == [0.5, 0.7, 0.7, 0.7]


def test_top_taxis_rank_with_ties(spark):
    rows = spark.createDataFrame(
        [(1, 3, 50.0), (2, 1, 50.0), (3, 2, 40.0), (4, 1, None)],
        "taxi_id int, number_of_trips long, total_amount double",
    )
    got = {(r.taxi_id, r["rank"]) for r in reports.top_taxis_by_revenue(rows, k=2).collect()}
    assert got == {(1, 1), (2, 1)}


def test_trip_without_dropoff_match_counts_in_pickup_reports_only(spark):
    p = cell_hex(PICK_CELL)
    zones = zones_df(spark, [(PICK_CELL, "A", "X", 1)])
    trips = trips_df(spark, [trip(pickup_h3_index=p, dropoff_h3_index="ffff")])
    assert reports.pickups_by(labelling.label_pickups(trips, zones), "zone").count() == 1
    assert reports.dropoff_stats_by(labelling.label_dropoffs(trips, zones), "zone").count() == 0
    located = labelling.fully_located(labelling.label_both_ends(trips, zones))
    assert reports.fare_by_distance(located).count() == 0
    assert reports.trips_by_date_hour(trips).count() == 1


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from tripsift.plans.inputs import load_inputs
    from tripsift.plans.stages import build_stages

    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    one = reports.fare_by_distance(build_stages(inputs).located).collect()
    spread = selection.select_trips(inputs.trips.repartition(7), inputs.forget.ids)
    many = reports.fare_by_distance(build_stages(inputs, selected=spread).located).collect()
    assert one == many


@pytest.mark.parametrize("level", ["zone", "borough"])
def test_zone_and_borough_totals_agree(spark, data_dir, level):
    from tripsift.plans.inputs import load_inputs
    from tripsift.plans.stages import build_stages

    stages = build_stages(load_inputs(spark, f"{data_dir}/sf0.01"))
    total = reports.pickups_by(stages.pickup_labelled, level).agg(F.sum("number_of_pickups")).first()[0]
    key = f"pickup_{level}"
    assert total == stages.pickup_labelled.where(F.col(key).isNotNull()).count()


def test_unique_cells_preserve_row_count(spark, data_dir):
    from tripsift.plans.inputs import load_inputs
    from tripsift.sources.readers import zones_lookup

    inputs = load_inputs(spark, f"{data_dir}/sf0.01")
    unique = zones_lookup(inputs.zones).dropDuplicates(["h3_index"])
    selected = selection.select_trips(inputs.trips, inputs.forget.ids)
    assert labelling.label_both_ends(selected, unique).count() == selected.count()


def test_no_forgotten_taxi_survives(spark, data_dir):
    from tripsift.plans.inputs import load_inputs

    inputs = load_inputs(spark, f"{data_dir}/odd")
    selected = selection.select_trips(inputs.trips, inputs.forget.ids)
    assert selected.join(inputs.forget.ids, "taxi_id", "left_semi").count() == 0
    assert selection.select_trips(selected, inputs.forget.ids).count() == selected.count()


def test_shortest_trips_keep_a_large_tie(spark):
    trips = trips_df(spark, [trip(trip_distance=0.5) for _ in range(50)] + [trip(trip_distance=1.0)])
    assert reports.shortest_trips(trips.repartition(4), k=2).count() == 50
    assert reports.shortest_trips(trips.limit(0), k=2).count() == 0


def test_trip_duration_skips_non_positive_durations_and_rounds_half_up(spark):
    base = dt.datetime(2015, 1, 20, 9, 0)
    rows = [
        (base, base + dt.timedelta(minutes=1), "B"),
        (base, base + dt.timedelta(minutes=1, milliseconds=600), "B"),
        (base, base, "B"),
        (base, base - dt.timedelta(minutes=5), "B"),
        (base, base + dt.timedelta(minutes=9), None),
    ]
    labelled = spark.createDataFrame(
        rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pickup_borough string"
    )
    got = [tuple(r) for r in reports.trip_duration_by_hour(labelled).collect()]
    assert got == [("B", 9, 2, 1.01)]


def test_tip_share_uses_exact_sums(spark):
    rows = [(1, 10.0, 1.0), (1, 20.0, None), (1, 0.0, 5.0), (2, 10.0, -1.0), (3, -4.0, 1.0)]
    selected = spark.createDataFrame(rows, "payment_type int, fare_amount double, tip_amount double")
    got = {r.payment_type: (r.number_of_trips, r.tip_share) for r in reports.tip_share_by_payment_type(selected).collect()}
    assert got == {1: (2, 0.0333), 2: (1, -0.1)}


def test_stage_audit_counts_match_the_stages(spark):
    from tripsift.operators import quality

    p, d = cell_hex(PICK_CELL), cell_hex(DROP_CELL)
    zones = zones_df(
        spark,
        [(PICK_CELL, "A", "X", 1), (PICK_CELL, "A", "X", 1), (DROP_CELL, "B", "Y", 2), (DROP_CELL, "C", "Y", 3), ("bad", "Z", "Z", 9)],
    )
    rows = [
        trip(pickup_h3_index=p, dropoff_h3_index=d),
        trip(pickup_h3_index=p, dropoff_h3_index="none"),
        trip(pickup_h3_index=None, dropoff_h3_index=d, taxi_id=None),
        trip(trip_distance=float("nan")),
        trip(tpep_pickup_datetime=dt.datetime(2015, 3, 1)),
        trip(taxi_id=7),
    ]
    trips = trips_df(spark, rows)
    ids = ids_of(spark, ["7", "oops"])
    audit = {r.stage: r.row_count for r in quality.stage_audit(trips, ids, zones).collect()}
    selected = selection.select_trips(trips, ids)
    assert audit == {
        "trips": 6,
        "valid": selection.valid_trips(trips).count(),
        "in_window": selection.trips_in_window(trips).count(),
        "selected": selected.count(),
        "pickup_labelled": labelling.label_pickups(selected, zones).count(),
        "dropoff_labelled": labelling.label_dropoffs(selected, zones).count(),
        "both_labelled": labelling.label_both_ends(selected, zones).count(),
    }
    assert audit["both_labelled"] > audit["selected"]


def test_passenger_load_counts_zero_and_unknown_apart(spark):
    rows = [("Z", 1), ("Z", 2), ("Z", 2), ("Z", 0), ("Z", None), (None, 3), ("W", 0)]
    labelled = spark.createDataFrame(rows, "pickup_zone string, passenger_count int")
    got = {r.zone: tuple(r)[1:] for r in reports.passenger_load_by_zone(labelled).collect()}
    assert got == {"Z": (5, 1, 1, 1.67), "W": (1, 1, 0, None)}
