"""Whole jobs on temporary folders: report run, CSV sink, staged tables, erasure, readers."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import forget_df, trip, trips_df
from tripsift.operators import reports
from tripsift.plans.erasure import create_versioned_table, erase_forgotten_taxis, read_versioned_table, superseded
from tripsift.plans.inputs import load_inputs
from tripsift.plans.report_job import WRITTEN_REPORTS, run_reports, stage_filtered_trips
from tripsift.plans.stages import build_stages
from tripsift.schemas import BOTH_LABELLED_SCHEMA, TRIP_SCHEMA, SchemaMismatch, conform
from tripsift.sources.readers import parse_forget_list, read_csv, read_forget_list, read_trips_csv, read_trips_parquet
from tripsift.sources.sinks import read_report_csv, write_report_csv, write_table


def data_files(folder):
    return [f for f in glob.glob(f"{folder}/*") if not os.path.basename(f).startswith(("_", "."))]


def test_sink_writes_one_ordered_file_and_replaces(spark, scratch):
    report = spark.createDataFrame([(3, 28.5, 1), (1, None, 2), (2, 10.25, 4)], "trip_distance long, average_total_fare double, number_of_trips long")
    write_report_csv(report.repartition(3), scratch + "/r", order_by=["trip_distance"])
    write_report_csv(report.repartition(3), scratch + "/r", order_by=["trip_distance"])
    files = data_files(scratch + "/r")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines == ["trip_distance,average_total_fare,number_of_trips", "1,,2", "2,10.25,4", "3,28.5,1"]
    back = read_report_csv(spark, scratch + "/r", report.schema).collect()
    assert [tuple(r) for r in back] == [(1, None, 2), (2, 10.25, 4), (3, 28.5, 1)]
    write_report_csv(report.limit(0), scratch + "/r")
    files = data_files(scratch + "/r")
    assert len(files) == 1 and open(files[0]).read().splitlines() == ["trip_distance,average_total_fare,number_of_trips"]


def test_report_run_writes_six_reports_and_releases_cache(spark, data_dir, scratch):
    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    outputs = {n: f"{scratch}/{n}" for n in WRITTEN_REPORTS}
    run = run_reports(spark, inputs, outputs, malformed_forget_dir=f"{scratch}/malformed")
    counts = {r.report: r.row_count for r in run.written.collect()}
    stages = build_stages(inputs)
    fares = reports.fare_by_distance(stages.located)
    assert counts["fare_by_distance"] == fares.count()
    assert counts["pickups_by_borough"] == reports.pickups_by(stages.pickup_labelled, "borough").count()
    for name in WRITTEN_REPORTS:
        assert len(data_files(outputs[name])) == 1
    written = read_report_csv(spark, outputs["fare_by_distance"], fares.schema).collect()
    assert written == fares.collect()
    assert run.longest_distance_bin.collect() == reports.longest_distance_bin(fares).collect()
    assert run.average_trips_by_hour.count() > 0
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    again = {r.report: r.row_count for r in run_reports(spark, inputs, outputs).written.collect()}
    assert again == counts


def test_staged_selection_reads_back(spark, data_dir, scratch):
    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    stage_filtered_trips(inputs, scratch + "/sel")
    back = spark.read.schema(TRIP_SCHEMA).parquet(scratch + "/sel")
    assert back.columns == [f.name for f in TRIP_SCHEMA.fields]
    assert sorted(back.collect()) == sorted(build_stages(inputs).selected.collect())


def test_labelled_trips_round_trip_through_csv(spark, data_dir, scratch):
    both = build_stages(load_inputs(spark, f"{data_dir}/sf0.001")).both_labelled
    write_table(both, scratch + "/csv", fmt="csv")
    back = read_trips_csv(spark, scratch + "/csv", BOTH_LABELLED_SCHEMA)
    strings = [f.name for f in BOTH_LABELLED_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    expected = both.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in strings else F.col(c) for c in both.columns])
    assert sorted(back.collect(), key=str) == sorted(expected.collect(), key=str)


def test_csv_reader_binds_by_position(spark, scratch):
    path = scratch + "/z.csv"
    # Made-up zone rows, with a quoted comma, an apostrophe and an accent.
    with open(path, "w") as fh:
        fh.write("whatever,names,here,x\n1,\"Hell's Kitchen, West\",Manhattan,48\n2,Señal,Centrum,\n")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("h3_index", "zone", "borough")] + [T.StructField("location_id", T.IntegerType())])
    rows = [tuple(r) for r in read_csv(spark, path, schema).collect()]
    assert rows == [("1", "Hell's Kitchen, West", "Manhattan", 48), ("2", "Señal", "Centrum", None)]


def test_forget_list_csv_reader_sets_junk_aside(spark, scratch):
    path = scratch + "/f.csv"
    # Made-up erasure requests, one of them deliberately malformed.
    with open(path, "w") as fh:
        fh.write("taxi_id\n11120\n x2\n 42 \n\n")
    parsed = read_forget_list(spark, path, fmt="csv")
    assert sorted(r.taxi_id for r in parsed.ids.collect()) == [42, 11120]
    assert [r.raw_taxi_id for r in parsed.malformed.collect()] == [" x2"]


def test_trip_scan_binds_by_name_and_fails_on_bad_type(spark, scratch):
    df = trips_df(spark, [trip(), trip(trip_distance=0.0)]).drop("vendor_id").withColumn("junk", F.lit(1))
    df.write.parquet(scratch + "/t")
    back = read_trips_parquet(spark, scratch + "/t")
    assert back.columns == [f.name for f in TRIP_SCHEMA.fields]
    assert [r.vendor_id for r in back.collect()] == [None]
    trips_df(spark, [trip()]).withColumn("taxi_id", F.lit("abc")).write.parquet(scratch + "/bad")
    with pytest.raises(Exception):
        read_trips_parquet(spark, scratch + "/bad").collect()


def test_conform_checks_declared_columns(spark):
    df = trips_df(spark, [trip()])
    shuffled = df.select("taxi_id", *[c for c in df.columns if c != "taxi_id"], F.lit(1).alias("note"))
    assert conform(shuffled).columns == df.columns + ["note"]
    assert conform(df.withColumn("taxi_id", F.col("taxi_id").cast("short"))).schema["taxi_id"].dataType == T.IntegerType()
    with pytest.raises(SchemaMismatch, match="trip_distance"):
        conform(df.drop("trip_distance"))
    with pytest.raises(SchemaMismatch, match="taxi_id"):
        conform(df.withColumn("taxi_id", F.lit("x")))


def test_erasure_rewrites_table_and_is_idempotent(spark, scratch):
    rows = [trip(taxi_id=1), trip(taxi_id=2), trip(taxi_id=2), trip(taxi_id=None)]
    root = scratch + "/stored"
    create_versioned_table(spark, trips_df(spark, rows), root)
    ids = parse_forget_list(forget_df(spark, ["2", "junk"])).ids
    assert erase_forgotten_taxis(spark, root, ids) == 2
    assert erase_forgotten_taxis(spark, root, ids) == 0
    kept = sorted((r.taxi_id for r in read_versioned_table(spark, root).collect()), key=lambda v: (v is None, v))
    assert kept == [1, None]
    assert superseded(spark, root).count() == 1
    # No file of any version still holds a listed taxi.
    versions = glob.glob(root + "/v-*")
    assert len(versions) == 2
    assert sorted(str(r.taxi_id) for v in versions for r in spark.read.parquet(v).collect()) == ["1", "None"]


def test_erasure_finishes_after_a_stop_before_old_versions_were_emptied(spark, scratch):
    root = scratch + "/stored"
    create_versioned_table(spark, trips_df(spark, [trip(taxi_id=1), trip(taxi_id=2)]), root)
    old = superseded(spark, root).count(), glob.glob(root + "/v-*")[0]
    ids = parse_forget_list(forget_df(spark, ["2"])).ids
    erase_forgotten_taxis(spark, root, ids)
    # As if the run had stopped after committing: the old version is whole again.
    trips_df(spark, [trip(taxi_id=1), trip(taxi_id=2)]).write.mode("overwrite").parquet(old[1])
    assert erase_forgotten_taxis(spark, root, ids) == 0
    assert spark.read.parquet(old[1]).count() == 0


def test_run_computes_the_unwritten_results(spark, data_dir, scratch):
    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    run = run_reports(spark, inputs, {n: f"{scratch}/{n}" for n in WRITTEN_REPORTS}, malformed_forget_dir=scratch + "/bad")
    for result in (run.longest_distance_bin, run.average_trips_by_hour):
        assert "Scan" not in result._jdf.queryExecution().executedPlan().toString().replace("LocalTableScan", "").replace("Scan ExistingRDD", "")
    stages = build_stages(inputs)
    expected = reports.longest_distance_bin(reports.fare_by_distance(stages.located)).collect()
    assert run.longest_distance_bin.collect() == expected
    assert 0 < run.average_trips_by_hour.count() <= 24
    stored = spark.read.option("header", True).csv(scratch + "/bad")
    assert stored.count() == inputs.forget.malformed.count()


def test_counts_are_zero_without_trips(spark):
    from tests.conftest import zones_df
    from tripsift.operators.quality import stage_audit, trip_quality_report

    none, ids = trips_df(spark, []), parse_forget_list(forget_df(spark, ["2"])).ids
    zones = zones_df(spark, [("1", "Zone", "Borough", 1)])
    assert [r.row_count for r in stage_audit(none, ids, zones).collect()] == [0] * 7
    assert [r.row_count for r in trip_quality_report(none, ids).collect()] == [0] * 4


def test_command_line_writes_reports(spark, data_dir, scratch):
    from tripsift.__main__ import main

    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    write_table(inputs.zones_raw, scratch + "/zones", fmt="csv")
    write_table(inputs.forget_raw, scratch + "/forget", fmt="csv")
    main([
        "--trips", f"{data_dir}/sf0.001/trips.parquet",
        "--zones", scratch + "/zones",
        "--forget", scratch + "/forget",
        "--out", scratch + "/out",
    ])
    fares = read_report_csv(spark, scratch + "/out/fare_by_distance", reports.fare_by_distance(build_stages(inputs).located).schema)
    assert fares.collect() == reports.fare_by_distance(build_stages(inputs).located).collect()
    assert len(data_files(scratch + "/out/malformed_forget_list")) == 1


def test_forget_list_without_header_fails(spark, scratch):
    path = scratch + "/nohead.csv"
    # Made-up erasure requests written without their header line.
    with open(path, "w") as fh:
        fh.write("11120\n11128\n")
    with pytest.raises(Exception):
        read_forget_list(spark, path, fmt="csv").ids.collect()


def test_report_queries_write_one_file(spark, data_dir):
    from tripsift.plans import queries
    from tripsift.plans.inputs import shared_folder

    root = shared_folder(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/tripsift-pickups_by_zone-*"))
    rows = queries.pickups_by_zone(spark, f"{data_dir}/sf0.001").collect()
    created = set(glob.glob(f"{root}/tripsift-pickups_by_zone-*")) - before
    assert len(created) == 1
    files = data_files(created.pop())
    assert len(files) == 1
    assert len(open(files[0]).read().splitlines()) == len(rows) + 1


def test_recommended_settings_apply_to_a_builder():
    from pyspark.sql import SparkSession

    from tripsift.session import RECOMMENDED_CONF, configure

    builder = configure(SparkSession.builder, shuffle_partitions=64)
    options = builder._options
    assert all(options[key] == value for key, value in RECOMMENDED_CONF.items())
    assert options["spark.sql.shuffle.partitions"] == "64"
