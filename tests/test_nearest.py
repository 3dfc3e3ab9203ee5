"""Nearest labelled places against a comparison with all of them."""

from __future__ import annotations

import math
import random

from tripsift.operators.nearest import _possible, nearest_label


def metres(a, b):
    """Distance by the angle between two points in space."""
    p, q = ([math.cos(math.radians(t)) * math.cos(math.radians(n)), math.cos(math.radians(t)) * math.sin(math.radians(n)), math.sin(math.radians(t))] for t, n in (a, b))
    return 2 * 6_371_000 * math.asin(min(1.0, math.dist(p, q) / 2))


def test_nearest_equals_all_pairs(spark):
    # Made-up positions: a crowd in one spot, a thin spread, the date line and a pole.
    chance = random.Random(3)
    centres = [(42.0, -71.0, 1e-5)] * 6 + [(42.0, -71.0, 5e-3)] * 6 + [(0.0, 180.0, 1e-3), (89.999, 0.0, 5e-4)]
    points = []
    for _ in range(1500):
        lat, lon, spread = chance.choice(centres)
        lon = lon + chance.gauss(0, spread) / math.cos(math.radians(lat))
        points.append((min(90.0, lat + chance.gauss(0, spread)), (lon + 180) % 360 - 180))
    labelled = [(*p, f"zone {i % 7}", "b") for i, p in enumerate(points[:1000])] + [(*points[0], "a", "z"), (*points[0], "a", "b")]
    wanted = points[1000:] + [points[0], (10.0, 10.0)]
    found = nearest_label(
        spark.createDataFrame(wanted, "lat double, lon double"), spark.createDataFrame(labelled, "lat double, lon double, zone string, borough string"), 250.0
    )
    found = {(r.lat, r.lon): r for r in found.collect()}
    for place in wanted:
        best = min(metres(place, p[:2]) for p in labelled)
        assert (place in found) == (best <= 250)
        if place in found:
            assert abs(found[place].distance_m - best) < 1e-3
            assert found[place].zone in {p[2] for p in labelled if metres(place, p[:2]) < best + 1e-3}
    assert (found[points[0]].zone, found[points[0]].borough, found[points[0]].distance_m) == ("a", "b", 0.0)


def test_cubes_out_of_reach_are_dropped_before_any_are_sorted(spark):
    opened = spark.createDataFrame([(0.0, 0.0, 5.0, 5.0, 5.0, c, 0, 0) for c in (0, 1, 40)], "lat double, lon double, x double, y double, z double, cx long, cy long, cz long")
    possible = _possible(opened, 10.0, 100.0)
    assert {r.cx for r in possible.collect()} == {0, 1}
    plan = possible._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan.split("Window", 1)[1]
