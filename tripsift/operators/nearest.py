"""The nearest labelled place of each position, found by narrowing down boxes.

Positions are points on a sphere in space, in metres, and space is cut into cubes
that are cut into smaller cubes again.  For each position, only cubes that could
hold its nearest labelled point are opened: those no further away at their near
side than another one is at its far side.  The smallest cubes hold few points even
in a crowd, so the work grows with the number of positions, not with the number of
pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0

#: Each cube is cut into so many along an edge.
_CUT = 4
#: Cubes are cut until none holds more labelled points than this, or so many times.
_CROWD = 64
_DEEPEST = 10
#: Metres that rounding may cost a distance between cubes.
_ROUNDING = 1e-6

_AXES = ("x", "y", "z")


def has_position(latitude: Column, longitude: Column) -> Column:
    """True for coordinates on the globe that are not both 0, which devices report without a fix."""
    return latitude.between(-90, 90) & longitude.between(-180, 180) & ((latitude != 0) | (longitude != 0))


def distance_m(lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column) -> Column:
    """Great-circle distance in metres, precise for near points too."""
    a = F.sin(F.radians(lat_2 - lat_1) / 2) ** 2
    b = F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2)) * F.sin(F.radians(lon_2 - lon_1) / 2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(a + b, F.lit(1.0))))


def _in_space(points: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    places = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return points.withColumns({axis: EARTH_RADIUS * place for axis, place in places.items()})


def _cube(edge: float) -> list[Column]:
    return [F.floor(F.col(axis) / edge).alias(f"c{axis}") for axis in _AXES]


def nearest_label(positions: DataFrame, labelled: DataFrame, within: float) -> DataFrame:
    """``positions`` (``lat``, ``lon``) with the labels of the nearest of ``labelled`` and its ``distance_m``.

    ``labelled`` has ``lat``, ``lon`` and columns of labels.  Positions with nothing
    within so many metres are left out, and repeated ones come once.  Of equally
    near points, the one with the smallest labels in column order counts.
    """
    labels = [name for name in labelled.columns if name not in ("lat", "lon")]
    cube = [f"c{axis}" for axis in _AXES]
    points = _in_space(labelled.distinct()).checkpoint()
    wanted = _in_space(positions.select("lat", "lon").distinct())

    depth = 1
    while depth < _DEEPEST:
        crowds = points.groupBy(*_cube(within / _CUT**depth)).agg(F.count(F.lit(1)).alias("points"))
        if (crowds.agg(F.max("points")).first()[0] or 0) <= _CROWD:
            break
        depth += 1

    # Straight distances are shorter than those on the sphere, so one cube on every side is enough.
    around = F.array(*(F.struct(*(F.lit(step).alias(f"d{axis}") for step, axis in zip(steps, _AXES))) for steps in _neighbours()))
    opened = wanted.select("*", *_cube(within), F.inline(around))
    opened = opened.select("lat", "lon", *_AXES, *((F.col(f"c{axis}") + F.col(f"d{axis}")).alias(f"c{axis}") for axis in _AXES))
    opened = opened.join(points.select(*_cube(within)).distinct(), cube)
    for level in range(1, depth + 1):
        edge = within / _CUT**level
        inner = points.select(*(column.alias(f"i{axis}") for column, axis in zip(_cube(edge), _AXES))).distinct()
        inner = inner.select("*", *(F.expr(f"floor(i{axis} / {_CUT})").alias(f"c{axis}") for axis in _AXES))
        opened = opened.join(inner, cube).select("lat", "lon", *_AXES, *(F.col(f"i{axis}").alias(f"c{axis}") for axis in _AXES))
        opened = _possible(opened, edge, within).checkpoint()

    # A cube's points stay together in one row, so that pairs of points are never rows to be sorted.
    place = F.struct("lat", "lon", *labels)
    at = points.groupBy(*_cube(within / _CUT**depth)).agg(F.collect_list(place).alias("places"))

    def apart(place: Column) -> Column:
        metres = distance_m(F.col("lat"), F.col("lon"), place["lat"], place["lon"])
        return F.struct(metres.alias("distance_m"), *(place[name].alias(name) for name in labels))

    met = opened.join(at, cube).select("lat", "lon", F.array_min(F.transform("places", apart)).alias("near"))
    met = met.where(F.col("near.distance_m") <= within)
    found = met.groupBy("lat", "lon").agg(F.min("near").alias("near"))
    return found.select("lat", "lon", *(f"near.{name}" for name in labels), "near.distance_m")


def _neighbours() -> list[tuple[int, int, int]]:
    steps = (-1, 0, 1)
    return [(x, y, z) for x in steps for y in steps for z in steps]


def _possible(opened: DataFrame, edge: float, within: float) -> DataFrame:
    """The cubes that may hold the nearest point: not beyond another's far side or the limit."""
    low = [F.col(f"c{axis}") * edge - F.col(axis) for axis in _AXES]
    near = reduce(lambda a, b: a + b, (F.greatest(side, -side - edge, F.lit(0.0)) ** 2 for side in low))
    far = reduce(lambda a, b: a + b, (F.greatest(F.abs(side), F.abs(side + edge)) ** 2 for side in low))
    # Cubes out of reach go first, so that fewer are sorted.
    measured = opened.withColumns({"near": F.sqrt(near), "far": F.sqrt(far)}).where(F.col("near") <= within + _ROUNDING)
    nearest_far = F.min("far").over(Window.partitionBy("lat", "lon"))
    return measured.withColumn("limit", nearest_far + _ROUNDING).where(F.col("near") <= F.col("limit")).drop("near", "far", "limit")
