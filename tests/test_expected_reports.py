"""Reports and repairs on a few made-up trips, with the rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import math
from collections import Counter

import pytest

from tests.conftest import cell_hex, forget_df, trip, trips_df, zones_df
from tripsift.operators import approximate, hot_spots, labelling, publication, quality, reports, shifts
from tripsift.operators.zone_repair import repair_zone_lookup
from tripsift.plans import queries
from tripsift.plans.inputs import shared_folder
from tripsift.schemas import FORGET_LIST_SCHEMA, ZONES_SCHEMA

A, B, C = "11", "12", "13"
DAY = dt.datetime(2015, 2, 1)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def ride(hour: float, origin=A, target=B, **fields) -> dict:
    start = DAY + dt.timedelta(hours=hour)
    ends = {"pickup_h3_index": origin and cell_hex(origin), "dropoff_h3_index": target and cell_hex(target)}
    return trip(**{"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=15), **ends, **fields})


@pytest.fixture(scope="module")
def stages(spark):
    """Trips between two boroughs: Upton has a hyphenated and a plain zone, Downton one."""
    zones = zones_df(spark, [(A, "Up-Hill", "Upton", 1), (B, "Mill", "Upton", 2), (C, "Quay", "Downton", 3)])
    trips = trips_df(spark, [
        ride(8, A, B, total_amount=10.0, trip_distance=0.5, taxi_id=1),
        ride(8.5, A, B, total_amount=10.01, trip_distance=1.49, taxi_id=1),
        ride(8, A, C, total_amount=None, trip_distance=2.5, taxi_id=2),
        ride(32, A, None, total_amount=-3.0, trip_distance=1.0, taxi_id=None),
        ride(33, B, C, total_amount=7.0, trip_distance=1.0, taxi_id=3),
        ride(33, C, A, total_amount=1.0, trip_distance=4.0, taxi_id=3),
        ride(34, None, A, total_amount=2.0, trip_distance=4.0, taxi_id=3),
    ])
    both = labelling.label_both_ends(trips, zones, broadcast=True)
    return {"trips": trips, "pickups": labelling.label_pickups(trips, zones, broadcast=True), "both": both, "located": labelling.fully_located(both)}


def test_pickups_by_zone_hour_and_borough(stages):
    got = rows_of(reports.pickups_by_zone_and_hour(stages["pickups"]))
    assert got == Counter([("Up-Hill", 8, 4), ("Mill", 9, 1), ("Quay", 9, 1)])
    # Upton has three pickups at 8 on one day and one on the other.
    got = rows_of(reports.average_trips_by_hour_by_borough(stages["pickups"]))
    assert got == Counter([("Upton", 8, 2.0), ("Upton", 9, 1.0), ("Downton", 9, 1.0)])


def test_top_pickup_zones_share_ranks_and_leave_gaps(spark):
    counts = {"a": 3, "b": 2, "c": 2, "d": 1, "e": 1}
    rows = [(zone, "X") for zone, n in counts.items() for _ in range(n)] + [("f", "Y"), (None, "Y"), ("g", None)]
    got = reports.top_pickup_zones_by_borough(spark.createDataFrame(rows, "pickup_zone string, pickup_borough string"), k=3)
    assert rows_of(got) == Counter([("X", "a", 3, 1), ("X", "b", 2, 2), ("X", "c", 2, 2), ("Y", "f", 1, 1)])


def test_flows_routes_and_fares(stages):
    got = rows_of(reports.borough_flow_matrix(stages["both"]))
    assert got == Counter([("Upton", "Upton", 2, 10.01, 1.0), ("Upton", "Downton", 2, 7.0, 1.75), ("Downton", "Upton", 1, 1.0, 4.0)])
    got = rows_of(reports.route_fare_stats(stages["located"]))
    routes = [("Up-Hill", "Mill", 2, 10.01, 1.0), ("Up-Hill", "Quay", 1, None, 2.5), ("Mill", "Quay", 1, 7.0, 1.0), ("Quay", "Up-Hill", 1, 1.0, 4.0)]
    assert got == Counter(routes)
    got = rows_of(reports.fare_by_distance_by_borough(stages["located"]))
    assert got == Counter([("Upton", 1, 9.0, 3), ("Upton", 3, None, 1), ("Downton", 4, 1.0, 1)])


def test_days_and_time_anomalies(spark, stages):
    got = rows_of(reports.daily_trip_summary(stages["trips"]))
    assert got == Counter([(DAY.date(), 3, 2, 10.01, 1.5), (DAY.date() + dt.timedelta(1), 4, 1, 1.75, 2.5)])
    old = dt.datetime(2003, 1, 1)
    odd = [ride(8, tpep_dropoff_datetime=DAY), ride(0, tpep_dropoff_datetime=DAY), ride(0, tpep_dropoff_datetime=DAY), ride(8), ride(0, tpep_pickup_datetime=old)]
    assert rows_of(quality.timestamp_anomalies(trips_df(spark, odd))) == Counter([(2015, 4, 1, 2), (2003, 1, 0, 0)])


def test_identical_trips_are_kept_once(spark):
    odd = ride(1, trip_distance=math.nan, taxi_id=None)
    got = quality.dedup_trips(trips_df(spark, [odd, odd, ride(1), ride(1), ride(1, tip_amount=None)])).select("taxi_id", "tip_amount")
    assert rows_of(got) == Counter([(None, 3.08), (11128, 3.08), (11128, None)])


def test_unreadable_cells_and_entries(spark):
    # Deliberately malformed ids.
    bad = [("x", "Z", "B", 1), ("", "Z", "B", 1), (None, None, None, None), ("-1", "Z", "B", 1), ("-1", "Z", "B", 1), ("9223372036854775808", "Z", "B", 1)]
    zones = spark.createDataFrame([*bad, (" 7 ", "Z", "B", 1)], ZONES_SCHEMA)
    assert rows_of(quality.malformed_zone_cells(zones)) == Counter(bad)
    entries = forget_df(spark, ["7", "7", " 7", "07", "2147483648", "12.0", "", None, None])
    want = [("7", "valid", 7, 2), (" 7", "valid", 7, 1), ("07", "valid", 7, 1), ("2147483648", "malformed", None, 1), ("12.0", "malformed", None, 1)]
    assert rows_of(quality.forget_list_validation(entries)) == Counter([*want, ("", "malformed", None, 1), (None, "null", None, 2)])


def test_forget_list_scan_stores_malformed_entries(spark, scratch):
    # Made-up erasure requests, some of them deliberately malformed.
    spark.createDataFrame([("5",), (" x2",), (" x2",), ("n/a",), (None,)], FORGET_LIST_SCHEMA).write.parquet(f"{scratch}/forget_list.parquet")
    trips_df(spark, []).write.parquet(f"{scratch}/trips.parquet")
    spark.createDataFrame([], ZONES_SCHEMA).write.parquet(f"{scratch}/zones.parquet")
    folders = f"{shared_folder(spark).removeprefix('file:')}/tripsift-malformed_forget_list-*"
    before = set(glob.glob(folders))
    assert [r.taxi_id for r in queries.scan_forget_list(spark, scratch).collect()] == [5]
    (stored,) = set(glob.glob(folders)) - before
    kept = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).csv(stored)
    assert rows_of(kept) == Counter([(" x2", "2"), ("n/a", "1")])


def test_zone_repair(spark):
    zones = [
        (A, "Mill ", "Upton", 1), (f" {A}", "MILL", None, None), (B, "Mill", "Upton", 1), ("0x1", "MILL", "upton", 1),
        (C, "Quay", "Downton", 3), (C, "Pier", "Downton", 3), ("14", None, None, 4), ("14", None, None, None), (None, "Quay", "X", 5),
    ]
    lookup, aside = repair_zone_lookup(spark.createDataFrame(zones, ZONES_SCHEMA))
    # Two rows say "Mill" and two "MILL", so the first in code point order counts.
    assert rows_of(lookup) == Counter([(cell_hex(A), "MILL", "Upton", 1), (cell_hex(B), "MILL", "Upton", 1), (cell_hex("14"), None, None, 4)])
    malformed, disputed = [(*zones[3], "malformed cell"), (*zones[8], "malformed cell")], [(*row, "disputed cell") for row in zones[4:6]]
    assert rows_of(aside) == Counter(malformed + disputed)


def test_durations(spark, stages):
    got = approximate.approx_duration_quantiles_by_borough(stages["pickups"])
    assert rows_of(got) == Counter([("Upton", 5, 15.0, 15.0), ("Downton", 1, 15.0, 15.0)])


def located(spark, rides):
    zones = zones_df(spark, [(A, "Up-Hill", "Upton", 1), (B, "Mill", "Upton", 2), (C, "Quay", "Downton", 3)])
    return labelling.fully_located(labelling.label_both_ends(trips_df(spark, rides), zones, broadcast=True))


def test_published_statistics_cover_enough_taxis(spark):
    # Three taxis make an hour's group; two more hours of the route only do so together, and other routes by borough.
    rides = [ride(8, taxi_id=t, total_amount=t) for t in (1.0, 2.0, 3.0)] + [ride(8, taxi_id=None, total_amount=None)]
    rides += [ride(9, taxi_id=1), ride(9, taxi_id=1), ride(10, taxi_id=2), ride(11, taxi_id=3)]
    rides += [ride(9, B, A, taxi_id=1), ride(9, B, A, taxi_id=2), ride(9, B, B, taxi_id=3), ride(9, A, C, taxi_id=1)]
    rides = [{**r, "taxi_id": r["taxi_id"] and int(r["taxi_id"])} for r in rides]
    published, withheld = publication.publish_route_statistics(located(spark, rides), least_taxis=3)
    day = DAY.date()
    assert rows_of(published) == Counter([
        ("Up-Hill", "Upton", "Mill", "Upton", day, 8, 4, 2.0),
        ("Up-Hill", "Upton", "Mill", "Upton", day, None, 4, 15.38),
        (None, "Upton", None, "Upton", day, None, 3, 15.38),
    ])
    assert withheld.first().rows_withheld == 1


def test_shared_rides_take_every_second_trip_of_a_series(spark):
    minutes = [0, 4, 8, 12, 17, 22.5, 22.5, 60]
    rides = [ride(8 + m / 60, taxi_id=i) for i, m in enumerate(minutes)] + [ride(9, taxi_id=7), ride(9, B, B)]
    # 0 to 17 are a series of five, 22.5 twice is one of two; the trip at 60 came in two deliveries.
    assert rows_of(shifts.shared_ride_potential(located(spark, rides))) == Counter([("Up-Hill", "Mill", 8, 3), ("Mill", "Mill", 1, 0)])


def test_hot_spots(spark):
    def at(x, y, day):
        return ride(24 * day, pickup_longitude=(x + 0.5) / 100, pickup_latitude=(y + 0.5) / 100)

    # A grid of 10 x 1 x 1 cells: eight pickups in one corner and one in the other.  Two have no usable position.
    trips = [at(-5, 3, 0)] * 8 + [at(4, 3, 0), at(-0.5, -0.5, 0), at(0, 9500, 3)]
    got = hot_spots.pickup_hot_spots(trips_df(spark, trips)).collect()
    mean, deviation = 0.9, math.sqrt(6.5 - 0.81)
    first = (8 - 2 * mean) / (deviation * math.sqrt((20 - 4) / 9))
    second = (8 - 3 * mean) / (deviation * math.sqrt((30 - 9) / 9))
    assert [(r.cell_x, r.cell_y, r.number_of_pickups, r.place) for r in sorted(got, key=lambda r: r.place)] == [(-5, 3, 8, 1), (-4, 3, 0, 2)]
    assert sorted(r.score for r in got) == pytest.approx([second, first])
    assert hot_spots.pickup_hot_spots(trips_df(spark, trips[:8])).count() == 0
    assert hot_spots.pickup_hot_spots(trips_df(spark, [])).count() == 0
