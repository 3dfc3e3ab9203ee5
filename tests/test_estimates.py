"""Estimates and models, checked against brute-force computations on collected rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import trip, trips_df
from tripsift.operators import approximate, modeling
from tripsift.plans.inputs import load_inputs
from tripsift.plans.stages import build_stages


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    return build_stages(load_inputs(spark, f"{data_dir}/sf0.01"))


def test_distinct_taxis_within_bounds(stages):
    rows = stages.pickup_labelled.where(F.col("pickup_zone").isNotNull() & F.col("taxi_id").isNotNull())
    exact = {r.zone: r.n for r in rows.groupBy(F.col("pickup_zone").alias("zone")).agg(F.count_distinct("taxi_id").alias("n")).collect()}
    approx = {r.zone: r.approx_taxis for r in approximate.approx_distinct_taxis_by_zone(stages.pickup_labelled).collect()}
    assert approx.keys() == exact.keys()
    for zone, n in exact.items():
        if n <= 100:
            assert approx[zone] == n
        else:
            assert abs(approx[zone] - n) <= 0.05 * n


def test_distinct_taxis_large_group(spark):
    # 20,000 made-up taxis picking up in one zone.
    rows = spark.range(20000).select(F.lit("Z").alias("pickup_zone"), F.col("id").cast("int").alias("taxi_id"))
    got = approximate.approx_distinct_taxis_by_zone(rows).first().approx_taxis
    assert abs(got - 20000) <= 0.05 * 20000


def test_fare_quantiles_have_allowed_ranks(stages):
    got = approximate.approx_fare_quantiles_by_bin(stages.located).toPandas()
    fares = stages.located.where(F.col("total_amount").isNotNull()).select(
        F.round("trip_distance").cast("long").alias("bin"), "total_amount"
    ).toPandas()
    for row in got.itertuples():
        values = np.sort(fares.loc[fares.bin == row.trip_distance, "total_amount"].to_numpy())
        n = len(values)
        assert row.number_of_trips == n
        slack = max(0.01 * n, 1)
        for q, v in ((0.5, row.median_fare), (0.9, row.p90_fare)):
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= slack


@pytest.mark.parametrize("support,error", [(0.002, 0.0005), (0.02, 0.01)])
def test_heavy_routes_meet_bounds(stages, support, error):
    located = stages.located.repartition(5)
    exact = Counter({(r.pickup_zone, r.dropoff_zone): r.n for r in located.groupBy("pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("n")).collect()})
    n = sum(exact.values())
    got = {(r.pickup_zone, r.dropoff_zone): r.approx_trips for r in approximate.approx_top_routes(located, support, error).collect()}
    for pair, count in exact.items():
        if count >= support * n:
            assert pair in got
        if count < (support - error) * n:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= error * n


def brute_force_cap(distances: np.ndarray):
    kept = distances
    rounds = 0
    while True:
        cap = kept.mean() + 3 * kept.std()
        rounds += 1
        trimmed = kept[kept <= cap]
        if len(trimmed) == len(kept):
            return cap, rounds, len(kept)
        kept = trimmed


def test_distance_cap_matches_brute_force(stages):
    got = modeling.distance_cap_search(stages.located).first()
    distances = np.array([r.trip_distance for r in stages.located.select("trip_distance").collect()])
    cap, rounds, kept = brute_force_cap(distances)
    assert got.rounds == rounds and got.kept_trips == kept
    assert got.dropped_trips == len(distances) - kept
    assert got.cap == pytest.approx(cap, rel=1e-9)


def test_distance_cap_on_odd_values(spark):
    located = spark.createDataFrame([(d,) for d in [1.0, 1.0, 2.0, 2.5, 1_000_000.0, 3.0]], "trip_distance double")
    got = modeling.distance_cap_search(located).first()
    cap, rounds, kept = brute_force_cap(np.array([1.0, 1.0, 2.0, 2.5, 1_000_000.0, 3.0]))
    assert (got.rounds, got.kept_trips) == (rounds, kept)
    assert modeling.distance_cap_search(located.limit(0)).count() == 0


def test_capped_fares_match_brute_force(spark, stages):
    from tripsift.operators.reports import fare_by_distance

    capped = [tuple(r) for r in modeling.fare_by_distance_capped(stages.located).collect()]
    rows = stages.located.select("trip_distance", "total_amount").collect()
    cap, _, _ = brute_force_cap(np.array([r.trip_distance for r in rows]))
    kept = spark.createDataFrame([tuple(r) for r in rows if r.trip_distance <= cap], "trip_distance double, total_amount double")
    assert capped == [tuple(r) for r in fare_by_distance(kept).collect()]
    assert [r[0] for r in capped] == sorted(r[0] for r in capped)


def test_fare_model_beats_the_mean_on_held_out_trips(stages):
    held_out = modeling.fare_estimate_model(stages.located).toPandas()
    rows = modeling.fare_model_rows(stages.located).toPandas()
    assert len(rows) == stages.located.where(F.col("total_amount").isNotNull()).count()
    assert 0.15 * len(rows) < len(held_out) < 0.25 * len(rows)
    # Long rides and refunds are predicted too.
    assert held_out.trip_distance.max() > 10 and rows.total_amount.min() == stages.located.agg(F.min("total_amount")).first()[0]
    of_all, of_held_out = (Counter(frame[list(rows.columns)].itertuples(index=False, name=None)) for frame in (rows, held_out))
    assert of_held_out <= of_all
    known = pd.Series([row[-1] for row in (of_all - of_held_out).elements()])
    error = ((held_out.predicted_fare - held_out.total_amount) ** 2).mean() ** 0.5
    mean_error = ((known.mean() - held_out.total_amount) ** 2).mean() ** 0.5
    assert error < 0.8 * mean_error


def test_fare_model_without_trips(stages):
    assert modeling.fare_estimate_model(stages.located.limit(0)).collect() == []


def test_forecast_beats_the_last_day_on_a_held_back_day(spark, stages, data_dir):
    zones = load_inputs(spark, f"{data_dir}/sf0.01").zones
    pickups = stages.pickup_labelled.select("tpep_pickup_datetime", "pickup_zone").where(F.col("pickup_zone").isNotNull())
    day = F.to_date("tpep_pickup_datetime")
    last = pickups.agg(F.max(day)).first()[0]
    got = modeling.demand_forecast_by_zone_hour(pickups.where(day < F.lit(last)), zones).toPandas()
    names = zones.where(F.col("zone").isNotNull()).select("zone").distinct().count()
    assert len(got) == 24 * names and set(got.forecast_date) == {last}

    def counts_on(date):
        rows = pickups.where(day == F.lit(date)).groupBy(F.col("pickup_zone").alias("zone"), F.hour("tpep_pickup_datetime").alias("hour"))
        return got[["zone", "hour"]].merge(rows.count().toPandas(), how="left").fillna({"count": 0})["count"]

    actual, naive = counts_on(last), counts_on(last - dt.timedelta(days=1))
    assert ((got.forecast_pickups - actual) ** 2).mean() < ((naive - actual) ** 2).mean()


def test_forecast_matches_brute_force(spark):
    start = dt.datetime(2015, 1, 15, 8, 0)
    rows = []
    for day in range(14):
        for zone, base in (("A", 3), ("B", 1)):
            for k in range(base + (day % 3)):
                rows.append(trip(tpep_pickup_datetime=start + dt.timedelta(days=day, minutes=k)))
                rows[-1]["_zone"] = zone
    zones = [r.pop("_zone") for r in rows]
    df = trips_df(spark, rows)
    labelled = spark.createDataFrame(
        [(r["tpep_pickup_datetime"], z) for r, z in zip(rows, zones)],
        "tpep_pickup_datetime timestamp_ntz, pickup_zone string",
    )
    known = spark.createDataFrame([("A",), ("B",), ("B",), ("C",), (None,)], "zone string")
    got = {(r.zone, r.hour): r.forecast_pickups for r in modeling.demand_forecast_by_zone_hour(labelled, known).collect()}
    assert len(got) == 3 * 24 and got[("C", 8)] == got[("A", 9)] == 0.0
    assert df.count() == len(rows)
    frame = pd.DataFrame({"d": [r["tpep_pickup_datetime"].date() for r in rows], "zone": zones})
    days = sorted(frame.d.unique())
    target = days[-1] + dt.timedelta(days=1)
    for zone in ("A", "B"):
        per_day = frame[frame.zone == zone].groupby("d").size().reindex(days, fill_value=0)
        same = per_day[[d for d in days if d.weekday() == target.weekday()]].mean()
        recent = per_day[days[-7:]].mean()
        assert got[(zone, 8)] == pytest.approx(round((same + recent) / 2, 4))
