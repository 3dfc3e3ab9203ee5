"""Ready-made queries over a folder holding ``trips``, ``zones`` and ``forget_list``.

Each function takes a SparkSession and the folder and returns a DataFrame.  The
jobs that write (the six written reports, staged tables, quarantine) write into
a fresh folder under the session's shared ``spark.checkpoint.dir`` and return
the rows they wrote.  The window is 2015-01-15 to 2015-02-15 and the ranking depths are the
reports' defaults; the underlying operators take them as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsift.functions.cells import normalized_cell
from tripsift.operators import approximate, hot_spots, labelling, modeling, publication, quality, reports, selection, shifts, zone_repair
from tripsift.plans.inputs import load_inputs, new_run_folder, table_path
from tripsift.plans.report_job import WRITTEN_REPORTS, run_reports
from tripsift.plans.report_job import stage_filtered_trips as write_filtered
from tripsift.plans.report_job import stage_labelled_trips as write_labelled
from tripsift.plans.stages import build_stages
from tripsift.schemas import TRIP_SCHEMA
from tripsift.sources.readers import read_trips_parquet
from tripsift.sources.sinks import read_report_csv, write_report_csv, write_table


# --- scans -----------------------------------------------------------------


def scan_trips_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip files read under the declared schema, keeping finite positive distances."""
    return read_trips_parquet(spark, table_path(tables_dir, "trips"), valid_only=True)


def conform_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table checked against the declared 22-column schema."""
    from tripsift.schemas import conform

    return conform(spark.read.parquet(table_path(tables_dir, "trips")), TRIP_SCHEMA)


def scan_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup with cell ids in the trips' hex form."""
    return load_inputs(spark, tables_dir).zones


def normalize_cell_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw cell id of the zones and its hex form (NULL when malformed)."""
    raw = load_inputs(spark, tables_dir).zones_raw.select(F.col("h3_index").alias("raw_h3_index"))
    return raw.where(F.col("raw_h3_index").isNotNull()).distinct().select(
        "raw_h3_index", normalized_cell(F.col("raw_h3_index")).alias("h3_index")
    )


def scan_forget_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid forget-list ids; malformed entries are stored with their raw text and count."""
    forget = load_inputs(spark, tables_dir).forget
    write_table(forget.malformed, new_run_folder(spark, "malformed_forget_list"), fmt="csv")
    return forget.ids


# --- selection and labelling -------------------------------------------------


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.valid_trips(load_inputs(spark, tables_dir).trips)


def trips_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.trips_in_window(load_inputs(spark, tables_dir).trips)


def exclude_forgotten(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = load_inputs(spark, tables_dir)
    return selection.exclude_forgotten(inputs.trips, inputs.forget.ids)


def select_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_stages(load_inputs(spark, tables_dir)).selected


def label_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_stages(load_inputs(spark, tables_dir)).pickup_labelled


def label_dropoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_stages(load_inputs(spark, tables_dir)).dropoff_labelled


def label_both_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_stages(load_inputs(spark, tables_dir)).both_labelled


def fully_located_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_stages(load_inputs(spark, tables_dir)).located


# --- reports -------------------------------------------------------------------


def _write_report(spark: SparkSession, name: str, report: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """Save a report once, write it as a one-file CSV report, and return the saved rows.

    The report is checkpointed into the session's checkpoint folder, so it is
    computed once, both the CSV file and the returned rows come from the same
    values, and the returned DataFrame does not recompute the trips.
    """
    saved = report.checkpoint(eager=True)
    write_report_csv(saved, new_run_folder(spark, name), order_by=order_by)
    return saved


def _fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fare_by_distance(build_stages(load_inputs(spark, tables_dir)).located)


def fare_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare by distance bin, written as a CSV report sorted by bin."""
    return _write_report(spark, "fare_by_distance", _fares(spark, tables_dir), ["trip_distance"])


def longest_distance_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.longest_distance_bin(_fares(spark, tables_dir))


def pickups_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone, written as a CSV report."""
    pickups = build_stages(load_inputs(spark, tables_dir)).pickup_labelled
    return _write_report(spark, "pickups_by_zone", reports.pickups_by(pickups, "zone"))


def pickups_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per borough, written as a CSV report."""
    pickups = build_stages(load_inputs(spark, tables_dir)).pickup_labelled
    return _write_report(spark, "pickups_by_borough", reports.pickups_by(pickups, "borough"))


def dropoff_stats_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropoff count, mean fare and distance per zone, written as a CSV report."""
    dropoffs = build_stages(load_inputs(spark, tables_dir)).dropoff_labelled
    return _write_report(spark, "dropoff_stats_by_zone", reports.dropoff_stats_by(dropoffs, "zone"))


def dropoff_stats_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropoff count, mean fare and distance per borough, written as a CSV report."""
    dropoffs = build_stages(load_inputs(spark, tables_dir)).dropoff_labelled
    return _write_report(spark, "dropoff_stats_by_borough", reports.dropoff_stats_by(dropoffs, "borough"))


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_counts(build_stages(load_inputs(spark, tables_dir)).both_labelled)


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five top destinations per pickup zone, written as a CSV report."""
    return _write_report(spark, "top_destinations", reports.top_destinations(route_counts(spark, tables_dir), k=5))


def route_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_labels(route_counts(spark, tables_dir))


def trips_by_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trips_by_date_hour(build_stages(load_inputs(spark, tables_dir)).selected)


def average_trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_trips_by_hour(trips_by_date_hour(spark, tables_dir))


def average_trips_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_trips_by_weekday_hour(trips_by_date_hour(spark, tables_dir))


def shortest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shortest_trips(build_stages(load_inputs(spark, tables_dir)).both_labelled, k=20)


def pickups_by_zone_and_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pickups_by_zone_and_hour(build_stages(load_inputs(spark, tables_dir)).pickup_labelled)


def average_trips_by_hour_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_trips_by_hour_by_borough(build_stages(load_inputs(spark, tables_dir)).pickup_labelled)


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_flow_matrix(build_stages(load_inputs(spark, tables_dir)).both_labelled)


def top_pickup_zones_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_pickup_zones_by_borough(build_stages(load_inputs(spark, tables_dir)).pickup_labelled, k=3)


def route_fare_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_fare_stats(build_stages(load_inputs(spark, tables_dir)).located)


def fare_by_distance_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fare_by_distance_by_borough(build_stages(load_inputs(spark, tables_dir)).located)


def zone_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    stages = build_stages(load_inputs(spark, tables_dir))
    return reports.zone_net_flow(stages.pickup_labelled, stages.dropoff_labelled)


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trip_summary(build_stages(load_inputs(spark, tables_dir)).selected)


def taxi_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.taxi_activity(build_stages(load_inputs(spark, tables_dir)).selected)


def top_taxis_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_taxis_by_revenue(taxi_activity(spark, tables_dir), k=10)


def forget_list_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = load_inputs(spark, tables_dir)
    return reports.forget_list_effect(selection.trips_in_window(inputs.trips), inputs.forget.ids)


# --- data quality -----------------------------------------------------------------


def stage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = load_inputs(spark, tables_dir)
    return quality.stage_audit(inputs.trips, inputs.forget.ids, inputs.zones)


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = load_inputs(spark, tables_dir)
    return quality.trip_quality_report(inputs.trips, inputs.forget.ids)


def validate_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = load_inputs(spark, tables_dir)
    return quality.validate_inputs(inputs.trips, inputs.zones_raw, inputs.forget_raw)


def dedup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedup_trips(load_inputs(spark, tables_dir).trips)


def repeated_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_trip_report(load_inputs(spark, tables_dir).trips)


def zone_cell_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.zone_cell_conflicts(load_inputs(spark, tables_dir).zones_raw)


def malformed_zone_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.malformed_zone_cells(load_inputs(spark, tables_dir).zones_raw)


def unmatched_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = load_inputs(spark, tables_dir)
    return quality.unmatched_cells(build_stages(inputs).selected, inputs.zones)


def match_rate_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = load_inputs(spark, tables_dir)
    return quality.match_rate_by_date(build_stages(inputs).selected, inputs.zones)


def forget_list_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.forget_list_validation(load_inputs(spark, tables_dir).forget_raw)


def timestamp_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.timestamp_anomalies(load_inputs(spark, tables_dir).trips)


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    stages = build_stages(load_inputs(spark, tables_dir))
    return quality.report_reconciliation(stages.pickup_labelled, stages.dropoff_labelled, stages.located)


# --- estimates and models --------------------------------------------------------------


def approx_distinct_taxis_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_taxis_by_zone(build_stages(load_inputs(spark, tables_dir)).pickup_labelled)


def approx_fare_quantiles_by_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_fare_quantiles_by_bin(build_stages(load_inputs(spark, tables_dir)).located)


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_top_routes(build_stages(load_inputs(spark, tables_dir)).located)


def distance_cap_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.distance_cap_search(build_stages(load_inputs(spark, tables_dir)).located)


def fare_by_distance_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.fare_by_distance_capped(build_stages(load_inputs(spark, tables_dir)).located)


def fare_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.fare_estimate_model(build_stages(load_inputs(spark, tables_dir)).located)


def demand_forecast_by_zone_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = load_inputs(spark, tables_dir)
    return modeling.demand_forecast_by_zone_hour(build_stages(inputs).pickup_labelled, inputs.zones)


# --- jobs that write -------------------------------------------------------------------


def sink_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fare-by-distance report twice to one folder and read it back.

    The second write replaces the first, leaving one file; the rows come back in
    bin order.
    """
    report = _fares(spark, tables_dir)
    folder = new_run_folder(spark, "fare_by_distance")
    write_report_csv(report, folder, order_by=["trip_distance"])
    write_report_csv(report, folder, order_by=["trip_distance"])
    return read_report_csv(spark, folder, report.schema)


def report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole report job into a fresh folder; one row per written report."""
    root = new_run_folder(spark, "reports")
    outputs = {name: f"{root}/{name}" for name in WRITTEN_REPORTS}
    run = run_reports(spark, load_inputs(spark, tables_dir), outputs, malformed_forget_dir=f"{root}/malformed_forget_list")
    return run.written


def stage_filtered_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the selected trips as a staged table and read it back."""
    folder = new_run_folder(spark, "selected_trips")
    write_filtered(load_inputs(spark, tables_dir), folder)
    return spark.read.schema(TRIP_SCHEMA).parquet(folder)


def stage_labelled_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three labelled stages as staged tables; rows written per table."""
    root = new_run_folder(spark, "labelled_trips")
    names = ("pickup_labelled", "dropoff_labelled", "both_labelled")
    return write_labelled(spark, load_inputs(spark, tables_dir), {n: f"{root}/{n}" for n in names})


def quarantine_invalid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write trips failing validation, with their reason, to their own table; read back."""
    folder = new_run_folder(spark, "quarantined_trips")
    rows = selection.quarantine_invalid_trips(load_inputs(spark, tables_dir).trips)
    write_table(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder)


# --- further reports -----------------------------------------------------------


def trip_duration_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration in minutes per pickup borough and hour."""
    return reports.trip_duration_by_hour(build_stages(load_inputs(spark, tables_dir)).pickup_labelled)


def tip_share_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips as a share of fares per payment type, over selected trips."""
    return reports.tip_share_by_payment_type(build_stages(load_inputs(spark, tables_dir)).selected)


def passenger_load_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, zero and unknown passenger counts and mean load per pickup zone."""
    return reports.passenger_load_by_zone(build_stages(load_inputs(spark, tables_dir)).pickup_labelled)


def trip_duration_quantiles_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile trip duration per pickup borough."""
    return approximate.approx_duration_quantiles_by_borough(build_stages(load_inputs(spark, tables_dir)).pickup_labelled)


# --- taxis over time ---------------------------------------------------------------


def taxi_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working shifts of each taxi, which more than four idle hours end."""
    return shifts.taxi_shifts(build_stages(load_inputs(spark, tables_dir)).selected)


def next_pickup_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty runs from each dropoff zone to the next pickup zone within four hours."""
    inputs = load_inputs(spark, tables_dir)
    return shifts.next_pickup_flows(build_stages(inputs).selected, inputs.zones)


def overlapping_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that overlap others of the same taxi."""
    return shifts.overlapping_trips(load_inputs(spark, tables_dir).trips)


# --- repairs -----------------------------------------------------------------------


def repair_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the zone lookup with one row per cell and, apart, the rows set aside; read the lookup back."""
    root = new_run_folder(spark, "repaired_zones")
    lookup, aside = zone_repair.repair_zone_lookup(load_inputs(spark, tables_dir).zones_raw)
    write_table(aside, f"{root}/set_aside")
    write_table(lookup, f"{root}/zones")
    return spark.read.schema(lookup.schema).parquet(f"{root}/zones")


def locate_unmatched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ends without a label, with that of the nearest labelled end within 250 m."""
    inputs = load_inputs(spark, tables_dir)
    return labelling.locate_unmatched_ends(build_stages(inputs).selected, inputs.zones)


# --- for publication and planning ----------------------------------------------------


def publish_route_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write route statistics that cover at least five taxis each, and how many rows are withheld."""
    root = new_run_folder(spark, "published_routes")
    published, withheld = publication.publish_route_statistics(build_stages(load_inputs(spark, tables_dir)).located)
    write_table(published, f"{root}/statistics")
    write_table(withheld, f"{root}/withheld")
    return spark.read.schema(published.schema).parquet(f"{root}/statistics")


def pickup_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most significant clusters of pickups in space and time."""
    return hot_spots.pickup_hot_spots(build_stages(load_inputs(spark, tables_dir)).selected)


def shared_ride_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rides on each route two parties leaving within five minutes could have shared."""
    return shifts.shared_ride_potential(build_stages(load_inputs(spark, tables_dir)).located)
