"""Zone labelling of trip ends.

A trip end's cell is looked up in the normalized zone table by exact string
equality.  The lookups are left joins, so a trip without a match keeps one row
with NULL labels, while a cell listed k times yields k rows (no deduplication is
promised by the lookup).  The lookup is small and does not grow with
the trips, so after a measured size check it is broadcast and both ends are
labelled inside one map stage, with no shuffle of the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_rows, broadcast_if_bounded
from tripsift.operators.nearest import has_position, nearest_label
from tripsift.sources.readers import zones_lookup

ENDS = ("pickup", "dropoff")
LABELS = ("pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough")


def _end_lookup(zones: DataFrame, end: str, broadcast: bool) -> DataFrame:
    lookup = zones_lookup(zones).select(
        F.col("h3_index").alias(f"_{end}_cell"),
        F.col("zone").alias(f"{end}_zone"),
        F.col("borough").alias(f"{end}_borough"),
    )
    return F.broadcast(lookup) if broadcast else lookup


def _join_end(trips: DataFrame, lookup: DataFrame, end: str) -> DataFrame:
    key = f"_{end}_cell"
    return trips.join(lookup, trips[f"{end}_h3_index"] == lookup[key], "left").drop(key)


def lookup_fits_broadcast(zones: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Measure once whether the zone lookup is small enough to broadcast."""
    return bounded_rows(zones_lookup(zones), broadcast_rows)


def label_end(
    trips: DataFrame,
    zones: DataFrame,
    end: str,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Add ``{end}_zone`` and ``{end}_borough`` for ``end`` in ('pickup', 'dropoff').

    ``broadcast`` passes a size decision already measured by
    :func:`lookup_fits_broadcast`; when None the lookup is measured here.
    """
    if end not in ENDS:
        raise ValueError(f"end must be one of {ENDS}, not {end!r}")
    if broadcast is None:
        broadcast = lookup_fits_broadcast(zones, broadcast_rows)
    return _join_end(trips, _end_lookup(zones, end, broadcast), end)


def label_pickups(
    trips: DataFrame, zones: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS, broadcast: bool | None = None
) -> DataFrame:
    """Trips plus the zone and borough of their pickup cell."""
    return label_end(trips, zones, "pickup", broadcast_rows, broadcast)


def label_dropoffs(
    trips: DataFrame, zones: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS, broadcast: bool | None = None
) -> DataFrame:
    """Trips plus the zone and borough of their dropoff cell."""
    return label_end(trips, zones, "dropoff", broadcast_rows, broadcast)


def label_both_ends(
    trips: DataFrame, zones: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS, broadcast: bool | None = None
) -> DataFrame:
    """Trips labelled at both ends: one row per (pickup match, dropoff match) pair.

    An end without a match contributes one NULL pair, so a trip whose two cells are
    each listed twice yields four rows.  The lookup's size is measured once for both
    joins.
    """
    if broadcast is None:
        broadcast = lookup_fits_broadcast(zones, broadcast_rows)
    labelled = _join_end(trips, _end_lookup(zones, "pickup", broadcast), "pickup")
    return _join_end(labelled, _end_lookup(zones, "dropoff", broadcast), "dropoff")


def fully_located(labelled: DataFrame) -> DataFrame:
    """Rows of :func:`label_both_ends` whose four labels are all present."""
    cond = F.lit(True)
    for name in LABELS:
        cond = cond & F.col(name).isNotNull()
    return labelled.where(cond)


def cell_match_counts(zones: DataFrame, end: str) -> DataFrame:
    """Per normalized cell, how many zone rows list it (``_{end}_matches``).

    Joining trips to this table multiplies nothing, so one-pass audits can count
    what the labelling joins would produce without running the fan-out.
    """
    return (
        zones_lookup(zones)
        .groupBy(F.col("h3_index").alias(f"_{end}_cell"))
        .agg(F.count(F.lit(1)).alias(f"_{end}_matches"))
    )


def locate_unmatched_ends(trips: DataFrame, zones: DataFrame, within: float = 250.0) -> DataFrame:
    """Every trip end whose cell has no label, with the label of the nearest labelled end.

    One row per such end: the trip's columns, ``end`` ('pickup' or 'dropoff'), and
    the ``zone``, ``borough`` and ``distance_m`` of the nearest end of any trip that
    has a label and a position.  They are NULL if the end has no position itself or
    none is within so many metres.
    """
    labels = zones_lookup(zones).where(F.col("zone").isNotNull() & F.col("borough").isNotNull())
    labels = broadcast_if_bounded(labels.select(F.col("h3_index").alias("_cell"), "zone", "borough").distinct())
    unmatched, labelled = [], []
    for end in ENDS:
        lat, lon = F.col(f"{end}_latitude"), F.col(f"{end}_longitude")
        of_cell = F.col(f"{end}_h3_index") == F.col("_cell")
        # Positions that no device could mean become NULL, and meet nothing.
        placed = {"lat": F.when(has_position(lat, lon), lat), "lon": F.when(has_position(lat, lon), lon)}
        unmatched.append(trips.join(labels, of_cell, "left_anti").withColumns({"end": F.lit(end), **placed}))
        ends = trips.select(f"{end}_h3_index", *(place.alias(name) for name, place in placed.items()))
        labelled.append(ends.where(F.col("lat").isNotNull()).join(labels, of_cell).select("lat", "lon", "zone", "borough"))
    rows = unmatched[0].unionByName(unmatched[1])
    found = nearest_label(rows.select("lat", "lon").where(F.col("lat").isNotNull()), labelled[0].unionByName(labelled[1]), within)
    return rows.join(found, ["lat", "lon"], "left").select(*trips.columns, "end", "zone", "borough", "distance_m")
