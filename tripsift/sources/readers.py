"""Input readers.

Trips are columnar (Parquet) and bind by column name; the lookups may arrive as
Parquet or as comma-separated text with a header, in which case they bind by
position.  Schemas are always declared, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.functions.cells import normalized_cell
from tripsift.functions.ids import forget_entry_id
from tripsift.functions.numeric import finite_positive
from tripsift.schemas import (
    BOTH_LABELLED_SCHEMA,
    FORGET_LIST_SCHEMA,
    TRIP_SCHEMA,
    ZONES_SCHEMA,
)

# Timestamps in staged CSV files carry microseconds so that they round-trip exactly.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_trips_parquet(spark: SparkSession, path: str, valid_only: bool = True) -> DataFrame:
    """Read trip files under the declared 22-column schema.

    Columns bind by name: a declared column absent from a file reads as NULL and
    undeclared file columns are not read.  A file column whose type cannot be read
    as declared fails the scan.  With ``valid_only`` only rows with a finite
    ``trip_distance`` above 0 are kept; the filter is pushed into the scan.
    """
    trips = spark.read.schema(TRIP_SCHEMA).parquet(path)
    if valid_only:
        trips = trips.where(finite_positive(F.col("trip_distance")))
    return trips


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    strict: bool = False,
    check_header: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read comma-separated text with a header line, binding columns by position.

    The header is skipped; with ``check_header`` its names must equal the schema's
    (case-insensitively), so a file that lacks a header fails instead of losing
    its first row.  With ``strict`` a field that does not parse under its declared
    type fails the read instead of becoming NULL.  ``multi_line`` accepts quoted
    line breaks, but then one task reads each file; large files should do without.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", not check_header)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
    )
    return reader.csv(path)


def read_trips_csv(spark: SparkSession, path: str, schema: T.StructType = BOTH_LABELLED_SCHEMA) -> DataFrame:
    """Reload staged trips written as CSV (22, 24 or 26 columns) under ``schema``; many tasks may share a file."""
    return read_csv(spark, path, schema, multi_line=False)


def read_lookup(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str, check_header: bool = False
) -> DataFrame:
    """A lookup table as Parquet (bound by name) or CSV with a header (bound by position)."""
    if fmt == "csv":
        return read_csv(spark, path, schema, check_header=check_header)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unsupported lookup format {fmt!r}")


def read_zones(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the zone lookup with cell ids converted to the trips' lowercase hex form.

    One row per stored row (repeats kept): ``h3_index`` (hex, or NULL when the stored
    id is malformed), ``zone``, ``borough``, ``location_id``.
    """
    return normalize_zones(read_lookup(spark, path, ZONES_SCHEMA, fmt))


def normalize_zones(raw: DataFrame) -> DataFrame:
    """Zone rows with ``h3_index`` converted from decimal text to hex (NULL if malformed)."""
    return raw.select(normalized_cell(F.col("h3_index")).alias("h3_index"), "zone", "borough", "location_id")


def zones_lookup(zones: DataFrame) -> DataFrame:
    """Cells that can match a trip: normalized zones rows with a non-NULL cell."""
    return zones.where(F.col("h3_index").isNotNull())


@dataclass(frozen=True)
class ForgetList:
    """A parsed forget list.

    ``ids``: one row per distinct valid taxi id (``taxi_id`` int).
    ``malformed``: the non-NULL entries that are not valid ids, with their raw text
    (``raw_taxi_id``) and the number of rows carrying it (``entries``).
    """

    ids: DataFrame
    malformed: DataFrame


def read_forget_list(spark: SparkSession, path: str, fmt: str = "parquet") -> ForgetList:
    """Read a forget list, separating valid ids from malformed entries.

    An entry is valid when, stripped of surrounding white space, it is one or more
    digits with a value of at most 2147483647.  NULL entries are ignored.  Malformed
    entries are not dropped silently: they are returned aside, so that a job can
    store and count them.
    """
    raw = read_lookup(spark, path, FORGET_LIST_SCHEMA, fmt, check_header=True)
    return parse_forget_list(raw)


def parse_forget_list(raw: DataFrame) -> ForgetList:
    """Split a raw one-column forget list (``taxi_id`` text) into ids and malformed entries."""
    parsed = raw.select(F.col("taxi_id").alias("raw_taxi_id"), forget_entry_id(F.col("taxi_id")).alias("taxi_id"))
    ids = parsed.where(F.col("taxi_id").isNotNull()).select("taxi_id").distinct()
    malformed = (
        parsed.where(F.col("raw_taxi_id").isNotNull() & F.col("taxi_id").isNull())
        .groupBy("raw_taxi_id")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    return ForgetList(ids=ids, malformed=malformed)
