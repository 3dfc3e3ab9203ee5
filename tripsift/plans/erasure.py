"""Erasing forgotten taxis from a stored trip table.

A stored trip table cannot be rewritten in place while it is being read, so it
is kept as a sequence of immutable versions under one root folder, each in its
own uniquely named sub-folder, plus an append-only manifest naming them.  The
current version is the manifest's latest entry.  An erasure writes the kept rows
as a new version and commits it by appending one manifest row; a run that stops
before that append leaves the current version untouched, and a rerun that finds
nothing to remove writes no version.  Every erasure then empties all other
versions, which may still hold erased rows.  It finds them by their folders and
not by the manifest, so it also empties what a stopped run wrote but never
committed.  One job at a time may change a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.operators.joins import broadcast_if_bounded
from tripsift.operators.selection import exclude_forgotten
from tripsift.sources.folders import exists, matching

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("removed", T.LongType()),
    ]
)


def _manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """All committed versions of the table at ``root``."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(root))


def _commit(spark: SparkSession, root: str, version: int, folder: str, removed: int) -> None:
    rows = spark.read.parquet(folder).count()
    entry = spark.createDataFrame([(version, folder, rows, removed)], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_manifest_path(root))


def current_version(spark: SparkSession, root: str) -> Row:
    """The manifest's latest entry for the table at ``root``."""
    latest = read_manifest(spark, root).orderBy(F.desc("version")).limit(1).collect()
    if not latest:
        raise FileNotFoundError(f"no committed version under {root}")
    return latest[0]


def create_versioned_table(spark: SparkSession, df: DataFrame, root: str) -> None:
    """Store ``df`` as version 1 of a new table at ``root`` (which must not exist yet)."""
    folder = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    _commit(spark, root, 1, folder, 0)


def read_versioned_table(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the current version of the table at ``root``."""
    return spark.read.parquet(current_version(spark, root)["folder"])


def erase_forgotten_taxis(spark: SparkSession, root: str, forget_ids: DataFrame) -> int:
    """Remove every stored trip of a listed taxi; returns the number of rows removed.

    Rows with NULL ``taxi_id`` stay.  Running it again removes nothing more and
    writes no new version, but finishes emptying old ones if a run stopped there.
    """
    _empty_superseded(spark, root)
    current = current_version(spark, root)
    table = spark.read.parquet(current["folder"])
    ids = broadcast_if_bounded(forget_ids.select("taxi_id").where(F.col("taxi_id").isNotNull()).distinct())
    removed = table.join(ids, "taxi_id", "left_semi").count()
    if removed == 0:
        return 0
    folder = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    exclude_forgotten(table, forget_ids).write.mode("errorifexists").parquet(folder)
    _commit(spark, root, int(current["version"]) + 1, folder, removed)
    _empty_superseded(spark, root)
    return removed


def _empty_superseded(spark: SparkSession, root: str) -> None:
    """Overwrite every version folder but the current one with a table of no rows."""
    current = current_version(spark, root)["folder"]
    schema = spark.read.parquet(current).schema
    for folder in matching(spark, f"{root.rstrip('/')}/v-*"):
        if folder.rsplit("/", 1)[-1] == current.rsplit("/", 1)[-1]:
            continue
        # Without this mark the write was cut short, and rows may lie in hidden files.
        written = exists(spark, f"{folder}/_SUCCESS")
        if not written or not spark.read.schema(schema).parquet(folder).isEmpty():
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def superseded(spark: SparkSession, root: str) -> DataFrame:
    """Versions older than the current one."""
    manifest = read_manifest(spark, root)
    latest = manifest.agg(F.max("version")).scalar()
    return manifest.where(F.col("version") < latest).select("version", "folder")
