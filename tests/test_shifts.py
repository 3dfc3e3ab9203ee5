"""Taxi shifts, empty runs and overlaps on rows worked out by hand, and shifts over a stream."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import trip, trips_df, zones_df
from tripsift.operators.shifts import next_pickup_flows, overlapping_trips, taxi_shifts
from tripsift.streaming import shift_stream

DAY = dt.datetime(2015, 2, 1)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def ride(start: float, end: float, taxi=1, **fields) -> dict:
    return trip(tpep_pickup_datetime=at(start), tpep_dropoff_datetime=at(end), taxi_id=taxi, **fields)


RIDES = [
    # Exactly four idle hours do not end a shift, a second more does; the trip across midnight goes on with it.
    ride(8, 9, total_amount=1.1), ride(13, 14, total_amount=None), ride(18 + 1 / 3600, 25, total_amount=2.25), ride(24.5, 24.75), ride(25.5, 26),
    # Overlapping trips, one within another, and a repeated row.
    ride(1, 3, 2, total_amount=None), ride(2, 2.5, 2, total_amount=None), ride(2, 4, 2, total_amount=None), ride(2, 4, 2, total_amount=None),
    # A trip without duration still holds a shift together; an unknown taxi and a backwards trip do not count.
    ride(0, 1, 3), ride(4.5, 4.5, 3), ride(8, 9, 3), ride(1, 2, None), ride(5, 4, 4),
]
SHIFTS = {
    (1, at(8), at(14), 2, 1.1, 120.0),
    # 18:00:01 to 1:00 is 419 minutes and 59 seconds, and half an hour follows.
    (1, at(18 + 1 / 3600), at(26), 3, 33.01, 449 + 59 / 60),
    (2, at(1), at(4), 4, None, 180.0),
    (3, at(0), at(9), 3, 46.14, 120.0),
}


def rounded(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=str)


def test_shifts_worked_out_by_hand(spark):
    assert rounded(taxi_shifts(trips_df(spark, RIDES).repartition(3)).collect()) == rounded(SHIFTS)


def test_repeated_batch_counts_once(spark, scratch):
    write = shift_stream._write_batch(scratch, dt.timedelta(hours=4))
    batches = [shift_stream.shifts.shift_trips(trips_df(spark, rides)) for rides in ([ride(0, 1), ride(8, 9)], [ride(4, 5)])]
    for i in (0, 0, 1, 1):
        write(batches[i], i)
    assert [tuple(r)[:4] for r in shift_stream.read_shifts(spark, scratch).collect()] == [(1, at(0), at(9), 3)]


def test_empty_runs_worked_out_by_hand(spark):
    zones = zones_df(spark, [("1", "A", "X", 1), ("2", "B", "X", 2), ("2", "B2", "X", 2), ("3", None, "X", 3)])

    def run(start, end, origin, target, taxi=1, **fields):
        return ride(start, end, taxi, pickup_h3_index=origin, dropoff_h3_index=target, **fields)

    trips = [
        run(22, 23, "1", "1"),
        # Two trips at the next pickup time, after midnight and exactly four hours later; one is delivered twice.
        run(27, 28, "2", "1"), run(27, 28, "1", "3"), run(27, 28, "1", "3"),
        # A pickup at the moment of the dropoff counts; one more than four hours later does not.
        run(28, 29, "1", "1"), run(33.01, 34, "1", "1"), run(23.5, 24, "1", "1", taxi=2),
    ]
    found = {tuple(r) for r in next_pickup_flows(trips_df(spark, trips), zones).collect()}
    assert found == {("A", "A", 2, 120.0), ("A", "B", 1, 240.0), ("A", "B2", 1, 240.0)}


def test_overlaps_worked_out_by_hand(spark):
    # Three that overlap in a chain over midnight, one that only touches, a repeated row and another taxi.
    trips = [ride(22, 23.5), ride(23, 25), ride(24, 26), ride(26, 27), ride(26, 27), ride(30, 31), ride(23, 25, 2), ride(24, 24, 1)]
    found = overlapping_trips(trips_df(spark, trips))
    assert found.columns == [*trips_df(spark, []).columns, "overlaps"]
    assert sorted((r.tpep_pickup_datetime, r.overlaps) for r in found.collect()) == [(at(22), 1), (at(23), 2), (at(24), 1)]
