"""Jobs that keep stored trips and reports: deliveries, forgetting, updates and comparisons."""

from __future__ import annotations

import datetime as dt
import glob
import os
from dataclasses import replace

import pytest

from tests.conftest import forget_df, trip, trips_df, zones_df
from tripsift.operators.selection import select_trips
from tripsift.plans import deliveries, erasure, forgetting
from tripsift.plans.deliveries import delivery_summary, load_delivery, stored_trips
from tripsift.plans.inputs import TripInputs, load_inputs
from tripsift.plans.report_job import WRITTEN_REPORTS, report_frames
from tripsift.plans.report_updates import report_changes, report_figures, update_reports
from tripsift.sources.readers import parse_forget_list

DAY = dt.datetime(2015, 2, 1, 8)


def on(day: int, **fields) -> dict:
    start = DAY + dt.timedelta(days=day)
    return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=9), **fields)


def summary(spark, root):
    return {r.pickup_date.day: (r.stored_trips, r.repeats_left_out) for r in delivery_summary(spark, root).collect()}


def data_files(root):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/trips/**/*.parquet", recursive=True)}


def test_deliveries_add_new_trips_to_their_dates(spark, scratch):
    nan = float("nan")
    first = trips_df(spark, [on(0), on(0), on(0, trip_distance=nan), on(1, taxi_id=None)])
    load_delivery(spark, first, scratch, "monday")
    assert summary(spark, scratch) == {1: (2, 1), 2: (1, 0)}
    before = data_files(scratch)
    # A late trip for the first day, repeats of stored ones, and a new day.
    second = trips_df(spark, [on(0, taxi_id=5), on(0, trip_distance=nan), on(0), on(2), on(2)])
    load_delivery(spark, second, scratch, "tuesday")
    want = {1: (3, 3), 2: (1, 0), 3: (1, 1)}
    assert summary(spark, scratch) == want
    after = data_files(scratch)
    assert before.items() <= after.items()
    assert not any("pickup_date=2015-02-02" in f for f in after.keys() - before.keys())
    load_delivery(spark, second, scratch, "tuesday")
    load_delivery(spark, trips_df(spark, []), scratch, "nothing")
    assert summary(spark, scratch) == want
    assert stored_trips(spark, scratch).count() == 5


@pytest.mark.parametrize("few", [0, 1000])
def test_repeats_are_left_out_however_many_there_are(spark, scratch, monkeypatch, few):
    monkeypatch.setattr(deliveries, "DEFAULT_BROADCAST_ROWS", few)
    first = [on(0), on(0), on(0, tip_amount=0.0), on(0, tip_amount=-0.0), on(1, taxi_id=None), on(1, taxi_id=None)]
    load_delivery(spark, trips_df(spark, first), scratch, "first")
    assert summary(spark, scratch) == {1: (2, 2), 2: (1, 1)}
    load_delivery(spark, trips_df(spark, [*first, on(0, taxi_id=5), on(0, taxi_id=5), on(2)]), scratch, "second")
    assert summary(spark, scratch) == {1: (3, 7), 2: (1, 3), 3: (1, 0)}


def test_equal_hashes_do_not_make_trips_equal(spark, scratch):
    # NULL leaves a row's hash as it is, so these two share theirs.
    twins = [on(0, extra=None, mta_tax=0.5), on(0, extra=0.5, mta_tax=None)]
    load_delivery(spark, trips_df(spark, twins[:1]), scratch, "first")
    load_delivery(spark, trips_df(spark, twins), scratch, "second")
    assert summary(spark, scratch) == {1: (2, 1)}


def test_a_load_keeps_no_copies_of_new_trips(spark, scratch):
    def kept() -> int:
        folder = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")).removeprefix("file:")
        return sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**/part-*", recursive=True))

    before = kept()
    load_delivery(spark, trips_df(spark, [on(0, taxi_id=i) for i in range(2000)]), scratch, "first")
    assert kept() - before < 20_000


def stored_taxis(spark, root) -> set:
    """Taxis in any file under ``root``, hidden and half-written ones included."""
    files = [f for f in glob.glob(f"{root}/**/*.parquet", recursive=True, include_hidden=True) if os.path.isfile(f)]
    found = set()
    for file in files:
        if "/_manifest/" not in file and "/_reported/" not in file:
            found |= {r.taxi_id for r in spark.read.option("ignoreCorruptFiles", False).parquet(*[file]).select("taxi_id").collect()}
    return found


def ids(spark, *taxis):
    return parse_forget_list(forget_df(spark, list(taxis)))


def test_erasure_reaches_versions_that_were_never_committed(spark, scratch, monkeypatch):
    erasure.create_versioned_table(spark, trips_df(spark, [on(0, taxi_id=t) for t in (1, 2, 3)]), scratch)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(erasure, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            erasure.erase_forgotten_taxis(spark, scratch, ids(spark, "1").ids)
    # The stopped run has left taxis 2 and 3 in a folder that no manifest names; another was cut off while writing.
    cut = f"{scratch}/v-cut/part-0.parquet"
    trips_df(spark, [on(0, taxi_id=2)]).write.parquet(f"{scratch}/v-cut/hidden")
    os.makedirs(f"{scratch}/v-cut/_temporary")
    os.rename(glob.glob(f"{scratch}/v-cut/hidden/*.parquet")[0], f"{scratch}/v-cut/_temporary/part-0.parquet")
    assert not os.path.exists(cut)
    assert erasure.erase_forgotten_taxis(spark, scratch, ids(spark, "1", "2").ids) == 2
    assert {r.taxi_id for r in erasure.read_versioned_table(spark, scratch).collect()} == {3}
    assert stored_taxis(spark, scratch) == {3}


@pytest.mark.parametrize("stop_at", ["_commit", "run_reports", None])
def test_forgetting_everywhere_survives_a_stop(spark, scratch, monkeypatch, stop_at):
    zones = zones_df(spark, [("1", "Zone", "Borough", 1)])
    trips = trips_df(spark, [on(i, taxi_id=t, pickup_h3_index="1", dropoff_h3_index="1") for i, t in enumerate((1, 2, 2, None))])
    nobody = TripInputs(trips, zones, zones, forget_df(spark, []), ids(spark))
    tables = {name: f"{scratch}/{name}" for name in ("trips", "selected")}
    for root in tables.values():
        erasure.create_versioned_table(spark, trips, root)
    outputs = {name: f"{scratch}/reports/{name}" for name in WRITTEN_REPORTS}
    inputs = replace(nobody, forget=ids(spark, "2"))

    def stop(*_, **__):
        raise KeyboardInterrupt

    def run():
        return {r.table: (r.rows_removed, r.rows_left) for r in forgetting.forget_taxis_everywhere(spark, tables, inputs, outputs).collect()}

    if stop_at:
        with monkeypatch.context() as patched:
            patched.setattr(erasure if stop_at == "_commit" else forgetting, stop_at, stop)
            with pytest.raises(KeyboardInterrupt):
                run()
    done = run()
    assert done == {name: (0 if stop_at == "run_reports" else 2, 2) for name in tables}
    assert stored_taxis(spark, scratch) == {1, None}
    written = spark.read.option("header", True).csv(outputs["pickups_by_zone"]).collect()
    assert [tuple(r) for r in written] == [("Zone", "2")]
    # Nothing is left to do, so the reports stay as they are too.
    with monkeypatch.context() as patched:
        patched.setattr(forgetting, "run_reports", stop)
        assert run() == {name: (0, 2) for name in tables}


def frames(inputs, trips):
    return {name: frame for name, (frame, _) in report_frames(inputs, select_trips(trips, inputs.forget.ids), 5).items()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_updated_reports_equal_a_whole_run(spark, data_dir, scratch, tables):
    inputs = load_inputs(spark, f"{data_dir}/{tables}")
    outputs = {name: f"{scratch}/{name}" for name in WRITTEN_REPORTS}
    halves = [inputs.trips.where("passenger_count <= 1"), inputs.trips.where("NOT coalesce(passenger_count <= 1, false)"), inputs.trips.limit(0)]
    for i, trips in enumerate(halves[:1] + halves):
        made = update_reports(spark, replace(inputs, trips=trips), str(max(i - 1, 0)), f"{scratch}/state", outputs)
    whole = frames(inputs, inputs.trips)
    assert sorted(report_figures(made).collect(), key=str) == sorted(report_figures(whole).collect(), key=str)
    assert {name: made[name].columns for name in made} == {name: whole[name].columns for name in whole}
    assert report_changes(made, whole).count() == 0
    lines = open(glob.glob(f"{outputs['fare_by_distance']}/part-*")[0]).read().splitlines()[1:]
    assert [int(line.split(",")[0]) for line in lines] == sorted(r.trip_distance for r in whole["fare_by_distance"].collect())


def test_changes_name_every_figure_that_differs(spark):
    def run(fares, zones):
        empty = {"pickups_by_zone": spark.createDataFrame(zones, "zone string, number_of_pickups long")}
        return {"fare_by_distance": spark.createDataFrame(fares, "trip_distance long, average_total_fare double, number_of_trips long")} | empty

    old, new = run([(1, 2.5, 3), (2, None, 1)], [("A-b", 1), (None, 4)]), run([(1, 2.5, 4), (3, None, 2)], [("A-b", 1), (None, 5)])
    want = {
        ("fare_by_distance", "1", None, "number_of_trips", 3.0, 4.0),
        ("fare_by_distance", "2", None, "number_of_trips", 1.0, None),
        ("fare_by_distance", "3", None, "number_of_trips", None, 2.0),
        ("pickups_by_zone", None, None, "number_of_pickups", 4.0, 5.0),
    }
    assert {tuple(r) for r in report_changes(old, new).collect()} == want
    assert {tuple(r) for r in report_changes(new, old).collect()} == {(*r[:4], r[5], r[4]) for r in want}
