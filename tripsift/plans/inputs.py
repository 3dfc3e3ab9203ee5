"""Loading the three inputs of a report run from one folder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripsift.sources.readers import (
    ForgetList,
    parse_forget_list,
    read_trips_parquet,
    read_zones,
)
from tripsift.schemas import FORGET_LIST_SCHEMA, ZONES_SCHEMA


@dataclass(frozen=True)
class TripInputs:
    """Trips (22 declared columns, unfiltered), raw and normalized zones, forget list."""

    trips: DataFrame
    zones_raw: DataFrame
    zones: DataFrame
    forget_raw: DataFrame
    forget: ForgetList


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_inputs(spark: SparkSession, tables_dir: str) -> TripInputs:
    """Read ``trips``, ``zones`` and ``forget_list`` stored as Parquet in ``tables_dir``."""
    trips = read_trips_parquet(spark, table_path(tables_dir, "trips"), valid_only=False)
    zones_raw = spark.read.schema(ZONES_SCHEMA).parquet(table_path(tables_dir, "zones"))
    zones = read_zones(spark, table_path(tables_dir, "zones"))
    forget_raw = spark.read.schema(FORGET_LIST_SCHEMA).parquet(table_path(tables_dir, "forget_list"))
    return TripInputs(trips, zones_raw, zones, forget_raw, parse_forget_list(forget_raw))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs: the session's ``spark.checkpoint.dir``.

    Raises when the session names none, rather than falling back to a folder that
    exists on one machine only.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path for one run of job ``name`` under the shared folder."""
    return f"{shared_folder(spark)}/tripsift-{name}-{uuid.uuid4().hex}"
