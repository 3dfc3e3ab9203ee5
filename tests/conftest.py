"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tripsift.schemas import FORGET_LIST_SCHEMA, TRIP_SCHEMA, ZONES_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def trip(**overrides) -> dict:
    """One made-up trip inside the report window; fields can be overridden."""
    base = {
        "vendor_id": 2,
        "tpep_pickup_datetime": dt.datetime(2015, 2, 12, 17, 34, 27),
        "tpep_dropoff_datetime": dt.datetime(2015, 2, 12, 17, 50, 15),
        "passenger_count": 2,
        "trip_distance": 1.29,
        "pickup_longitude": -73.97,
        "pickup_latitude": 40.73,
        "rate_code_id": 1,
        "store_and_forward": "N",
        "dropoff_longitude": -73.98,
        "dropoff_latitude": 40.74,
        "payment_type": 1,
        "fare_amount": 10.5,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 3.08,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 15.38,
        "pickup_h3_index": "8b2a100d2a01fff",
        "dropoff_h3_index": "8b2a100d2c76fff",
        "taxi_id": 11128,
    }
    base.update(overrides)
    return base


def trips_df(spark, rows: list[dict]):
    names = [f.name for f in TRIP_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], TRIP_SCHEMA)


def zones_df(spark, rows: list[tuple]):
    """Zone rows as stored (decimal cell ids), normalized the way the reader does."""
    from tripsift.sources.readers import normalize_zones

    return normalize_zones(spark.createDataFrame(rows, ZONES_SCHEMA))


def forget_df(spark, ids: list):
    return spark.createDataFrame([(i,) for i in ids], FORGET_LIST_SCHEMA)


def cell_hex(decimal_text: str) -> str:
    return format(int(decimal_text), "x")
