"""Data-quality jobs: audits, validation, duplicates, lookup conflicts.

Audits that report several counts compute them in one scan of the trips with
conditional aggregates, then unpivot the single result row with ``stack``, so a
fixed set of rows comes back even when a count is zero.  Fan-out of the zone
lookup is counted with per-cell match counts instead of being materialized.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsift.functions.cells import normalized_cell
from tripsift.functions.ids import forget_entry_id, forget_entry_status
from tripsift.functions.numeric import distance_bin
from tripsift.functions.time import pickup_date
from tripsift.operators.joins import bounded_rows, broadcast_if_bounded
from tripsift.operators.labelling import cell_match_counts
from tripsift.operators.selection import (
    DEFAULT_END,
    DEFAULT_START,
    forgotten_flag,
    pickup_in_window,
    valid_distance,
)
from tripsift.schemas import TRIP_COLUMNS
from tripsift.sources.readers import zones_lookup

PICKUP = "tpep_pickup_datetime"

# Hashes of repeated rows that are still broadcast: 8 bytes each.
MOST_REPEATED = 10_000_000


def _stack(named_counts: list[tuple[str, str]], key: str, value: str) -> Column:
    """A ``stack`` generator turning one row of counts into (key, value) rows."""
    parts = ", ".join(f"'{label}', `{column}`" for label, column in named_counts)
    return F.expr(f"stack({len(named_counts)}, {parts}) AS (`{key}`, `{value}`)")


def _count_if(cond: Column) -> Column:
    """Rows that meet ``cond``; 0 for an empty input."""
    return F.count(F.when(cond, F.lit(1)))


def _with_match_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips plus ``_pickup_matches`` / ``_dropoff_matches``: zone rows listing each end."""
    out = trips
    for end in ("pickup", "dropoff"):
        counts = broadcast_if_bounded(cell_match_counts(zones, end))
        out = out.join(counts, out[f"{end}_h3_index"] == counts[f"_{end}_cell"], "left").drop(f"_{end}_cell")
        out = out.withColumn(f"_{end}_matches", F.coalesce(F.col(f"_{end}_matches"), F.lit(0).cast("long")))
    return out


def stage_audit(
    trips: DataFrame,
    forget_ids: DataFrame,
    zones: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Row counts after each selection and labelling stage, in one pass over the trips.

    Seven rows: trips, valid, in_window, selected, pickup_labelled,
    dropoff_labelled, both_labelled.  A labelled count above 'selected' exposes
    cells listed more than once in the zones.
    """
    valid = F.coalesce(valid_distance(trips), F.lit(False))
    window = F.coalesce(pickup_in_window(trips, start, end), F.lit(False))
    flagged = forgotten_flag(trips.select("trip_distance", PICKUP, "taxi_id", "pickup_h3_index", "dropoff_h3_index")
                             .withColumn("_valid", valid).withColumn("_window", window), forget_ids)
    flagged = _with_match_counts(flagged, zones)
    selected = F.col("_valid") & F.col("_window") & ~F.col("_forgotten")
    pm = F.greatest(F.col("_pickup_matches"), F.lit(1).cast("long"))
    dm = F.greatest(F.col("_dropoff_matches"), F.lit(1).cast("long"))
    zero = F.lit(0).cast("long")
    totals = flagged.agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(F.col("_valid")).alias("valid"),
        _count_if(F.col("_valid") & F.col("_window")).alias("in_window"),
        _count_if(selected).alias("selected"),
        F.coalesce(F.sum(F.when(selected, pm)), zero).alias("pickup_labelled"),
        F.coalesce(F.sum(F.when(selected, dm)), zero).alias("dropoff_labelled"),
        F.coalesce(F.sum(F.when(selected, pm * dm)), zero).alias("both_labelled"),
    )
    stages = ["trips", "valid", "in_window", "selected", "pickup_labelled", "dropoff_labelled", "both_labelled"]
    return totals.select(_stack([(s, s) for s in stages], "stage", "row_count"))


def trip_quality_report(
    trips: DataFrame, forget_ids: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """How many trips each selection rule removes, first failing rule wins; four rows."""
    flagged = forgotten_flag(trips.select("trip_distance", PICKUP, "taxi_id"), forget_ids)
    valid = F.coalesce(valid_distance(flagged), F.lit(False))
    window = F.coalesce(pickup_in_window(flagged, start, end), F.lit(False))
    totals = flagged.agg(
        _count_if(~valid).alias("bad_distance"),
        _count_if(valid & ~window).alias("outside_window"),
        _count_if(valid & window & F.col("_forgotten")).alias("forgotten_taxi"),
        _count_if(valid & window & ~F.col("_forgotten")).alias("selected"),
    )
    reasons = ["bad_distance", "outside_window", "forgotten_taxi", "selected"]
    return totals.select(_stack([(r, r) for r in reasons], "reason", "row_count"))


def dedup_trips(trips: DataFrame) -> DataFrame:
    """Identical trip rows kept once (NULL equals NULL and NaN equals NaN).

    A distinct aggregation over all columns; partial aggregation on each task
    collapses copies before the shuffle, however many there are of one row.
    """
    return trips.dropDuplicates()


def _repeat_candidates(trips: DataFrame) -> DataFrame:
    """All rows that occur more than once, and the few whose hash meets another row's.

    Only row hashes are shuffled to find them.  Where more than ``MOST_REPEATED``
    hashes repeat, every row is a candidate.
    """
    hashed = trips.withColumn("_hash", F.xxhash64(*trips.columns))
    counts = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = counts.where(F.col("_rows") >= 2).select("_hash").checkpoint()
    if not bounded_rows(repeated, MOST_REPEATED):
        return trips
    return hashed.join(F.broadcast(repeated), "_hash", "left_semi").drop("_hash")


def repeated_trip_report(trips: DataFrame) -> DataFrame:
    """Rows delivered more than once, with the number of identical ``copies``."""
    groups = _repeat_candidates(trips).groupBy(*trips.columns)
    return groups.agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def validate_inputs(trips: DataFrame, zones_raw: DataFrame, forget_raw: DataFrame) -> DataFrame:
    """Defect counts of the three inputs before a run; always nine rows.

    Repeated deliveries are counted by :func:`repeated_trip_report`, all other trip
    defects in one pass.
    """
    trips = trips.select(*[c for c in TRIP_COLUMNS if c in trips.columns])
    zero = F.lit(0).cast("long")

    def missing(col: str) -> Column:
        return F.col(col).isNull() | (F.col(col) == F.lit(""))

    repeated = repeated_trip_report(trips).agg(F.sum(F.col("copies") - 1).alias("repeated_row"))
    trip_counts = trips.agg(
        _count_if(~F.coalesce(valid_distance(trips), F.lit(False))).alias("bad_distance"),
        _count_if(missing("pickup_h3_index")).alias("missing_pickup_cell"),
        _count_if(missing("dropoff_h3_index")).alias("missing_dropoff_cell"),
        _count_if(F.col("taxi_id").isNull()).alias("null_taxi_id"),
    ).withColumn("repeated_row", repeated.scalar())
    trip_rows = trip_counts.select(
        F.lit("trips").alias("input"),
        _stack(
            [(c, c) for c in ["bad_distance", "missing_pickup_cell", "missing_dropoff_cell", "null_taxi_id", "repeated_row"]],
            "issue",
            "row_count",
        ),
    )

    cells = zones_raw.select(normalized_cell(F.col("h3_index")).alias("cell"))
    per_cell = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("_rows"))
    zone_counts = per_cell.agg(
        F.sum(F.when(F.col("cell").isNull(), F.col("_rows")).otherwise(zero)).cast("long").alias("malformed_cell"),
        F.sum(F.when(F.col("cell").isNotNull() & (F.col("_rows") > 1), F.col("_rows")).otherwise(zero))
        .cast("long")
        .alias("repeated_cell"),
    )
    zone_rows = zone_counts.select(
        F.lit("zones").alias("input"), _stack([("malformed_cell", "malformed_cell"), ("repeated_cell", "repeated_cell")], "issue", "row_count")
    )

    raw = F.col("taxi_id")
    forget_counts = forget_raw.agg(
        _count_if(raw.isNotNull() & forget_entry_id(raw).isNull()).alias("malformed_entry"),
        _count_if(raw.isNull()).alias("null_entry"),
    )
    forget_rows = forget_counts.select(
        F.lit("forget_list").alias("input"), _stack([("malformed_entry", "malformed_entry"), ("null_entry", "null_entry")], "issue", "row_count")
    )
    return trip_rows.unionByName(zone_rows).unionByName(forget_rows).select(
        "input", "issue", F.coalesce(F.col("row_count"), zero).alias("row_count")
    )


def zone_cell_conflicts(zones_raw: DataFrame) -> DataFrame:
    """Normalized cells listed in two or more zone rows, and whether their labels differ.

    ``label_count`` counts distinct (zone, borough, location_id) triples exactly,
    with NULL a value of its own.
    """
    labelled = zones_raw.select(
        normalized_cell(F.col("h3_index")).alias("h3_index"),
        F.struct("zone", "borough", "location_id").alias("_label"),
    ).where(F.col("h3_index").isNotNull())
    return (
        labelled.groupBy("h3_index")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("_label").alias("label_count"))
        .where(F.col("row_count") >= 2)
        .withColumn("conflicting", F.col("label_count") > 1)
    )


def malformed_zone_cells(zones_raw: DataFrame) -> DataFrame:
    """Zone rows, as stored, whose cell id does not convert (NULL or empty included)."""
    return zones_raw.where(normalized_cell(F.col("h3_index")).isNull()).select("h3_index", "zone", "borough", "location_id")


def unmatched_cells(selected: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip cells, per end, that no zone row covers, with the selected trips using them.

    Ends are unpivoted and counted first (partial aggregation absorbs the hot
    airport cell); only the per-cell counts meet the lookup, in an anti join.
    """
    ends = selected.select(
        F.expr("stack(2, 'pickup', pickup_h3_index, 'dropoff', dropoff_h3_index) AS (`end`, `cell`)")
    ).where(F.col("cell").isNotNull() & (F.col("cell") != F.lit("")))
    counted = ends.groupBy("end", "cell").agg(F.count(F.lit(1)).alias("number_of_trips"))
    known = broadcast_if_bounded(zones_lookup(zones).select(F.col("h3_index").alias("_cell")).distinct())
    return counted.join(known, counted["cell"] == known["_cell"], "left_anti")


def match_rate_by_date(selected: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup date: selected trips and how many have each end found in the zones.

    Counted per selected trip (a distinct-cell lookup, so nothing multiplies).
    """
    known = zones_lookup(zones).select(F.col("h3_index").alias("_cell")).distinct()
    known = broadcast_if_bounded(known)
    flagged = selected.select(PICKUP, "pickup_h3_index", "dropoff_h3_index")
    for end in ("pickup", "dropoff"):
        lookup = known.select(F.col("_cell").alias(f"_{end}_cell"))
        flagged = flagged.join(lookup, flagged[f"{end}_h3_index"] == lookup[f"_{end}_cell"], "left")
    pm = F.col("_pickup_cell").isNotNull()
    dm = F.col("_dropoff_cell").isNotNull()
    return flagged.groupBy(pickup_date(F.col(PICKUP)).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("number_of_trips"),
        _count_if(pm).alias("pickup_matched"),
        _count_if(dm).alias("dropoff_matched"),
        _count_if(pm & dm).alias("both_matched"),
    )


def forget_list_validation(forget_raw: DataFrame) -> DataFrame:
    """Each distinct stored forget-list value with its status, id and entry count."""
    raw = F.col("taxi_id")
    return forget_raw.groupBy(raw.alias("raw_taxi_id")).agg(F.count(F.lit(1)).alias("entries")).select(
        "raw_taxi_id",
        forget_entry_status(F.col("raw_taxi_id")).alias("status"),
        forget_entry_id(F.col("raw_taxi_id")).alias("taxi_id"),
        "entries",
    )


def timestamp_anomalies(trips: DataFrame) -> DataFrame:
    """Per wall-clock pickup year: trips, dropoffs before pickup, zero-duration trips."""
    pick, drop = F.col(PICKUP), F.col("tpep_dropoff_datetime")
    return trips.groupBy(F.year(pick).alias("pickup_year")).agg(
        F.count(F.lit(1)).alias("number_of_trips"),
        _count_if(drop < pick).alias("dropoff_before_pickup"),
        _count_if(drop == pick).alias("zero_duration"),
    )


def report_reconciliation(pickup_labelled: DataFrame, dropoff_labelled: DataFrame, located: DataFrame) -> DataFrame:
    """Cross-checks of report totals; always three rows with both totals and agreement.

    Trips are grouped once for each check: by both areas of an end, and by distance
    bin with a grand total beside the bins.
    """

    def by_area(labelled: DataFrame, end: str) -> DataFrame:
        groups = labelled.groupBy(f"{end}_zone", f"{end}_borough").agg(F.count(F.lit(1)).alias("n"))
        return totals(groups, f"{end}s_zone_vs_borough", F.col(f"{end}_zone").isNotNull(), F.col(f"{end}_borough").isNotNull())

    def totals(groups: DataFrame, check: str, left: Column, right: Column) -> DataFrame:
        sums = [F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0).cast("long")) for side in (left, right)]
        return groups.agg(sums[0].alias("left_total"), sums[1].alias("right_total")).select(
            F.lit(check).alias("check"), "left_total", "right_total"
        )

    bins = located.select(distance_bin(F.col("trip_distance")).alias("bin")).rollup("bin")
    bins = bins.agg(F.count(F.lit(1)).alias("n"), F.grouping("bin").alias("all_bins"))
    rows = by_area(pickup_labelled, "pickup").unionByName(by_area(dropoff_labelled, "dropoff"))
    rows = rows.unionByName(totals(bins, "fare_bins_vs_located", F.col("all_bins") == 0, F.col("all_bins") == 1))
    return rows.withColumn("agrees", F.col("left_total") == F.col("right_total"))
