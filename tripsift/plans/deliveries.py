"""A stored trip table that takes one delivery after another.

Trips are kept by pickup date.  A delivery adds the trips that are not stored yet
to their dates, late ones included, and leaves the files of all other dates as
they are.  Every stored trip carries a hash of its 22 columns.  To find repeats,
a load moves just the hashes of the delivered dates, and compares whole rows only
where a hash repeats.  If very many do, it compares all rows of these dates.

A load that stopped can be run again: what it had stored counts as a repeat then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.functions.time import pickup_date
from tripsift.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_rows
from tripsift.operators.quality import dedup_trips
from tripsift.schemas import TRIP_COLUMNS, TRIP_SCHEMA, conform
from tripsift.sources.folders import exists
from tripsift.sources.sinks import write_table

_STORED = T.StructType(TRIP_SCHEMA.fields + [T.StructField("_hash", T.LongType()), T.StructField("pickup_date", T.DateType())])


def _stored(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/trips"
    return spark.read.schema(_STORED).parquet(path) if exists(spark, path) else spark.createDataFrame([], _STORED)


def stored_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trips stored at ``root``, with their 22 columns."""
    return _stored(spark, root).select(*TRIP_COLUMNS)


def _repeated_hashes(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """The hashes that several arrived rows share, or an arrived and a stored one."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    hashes = arrived.select("_hash", one.alias("arrived")).unionByName(stored.select("_hash", none.alias("arrived")))
    counts = hashes.groupBy("_hash").agg(F.sum("arrived").alias("arrived"), F.count(F.lit(1)).alias("rows"))
    return counts.where((F.col("arrived") >= 1) & (F.col("rows") >= 2)).select("_hash")


def _missing(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct rows of ``arrived`` that ``stored`` lacks, by comparing whole rows."""
    known = stored.select(F.col("_hash").alias("_known"), F.struct(*TRIP_COLUMNS).alias("_trip"))
    same = (F.col("_hash") == F.col("_known")) & F.struct(*TRIP_COLUMNS).eqNullSafe(F.col("_trip"))
    return dedup_trips(arrived.join(known, same, "left_anti"))


def load_delivery(spark: SparkSession, trips: DataFrame, root: str, delivery: str) -> None:
    """Store the trips of a delivery that are not at ``root`` yet.

    Two rows are the same trip if all 22 columns are equal; NULL equals NULL and NaN
    equals NaN.  ``delivery`` names the delivery: loading it again under its name
    changes nothing, and the counts of :func:`delivery_summary` stay right.  ``trips``
    is read several times; persist it if it is costly to work out.
    """
    root = root.rstrip("/")
    dated = conform(trips).select(*TRIP_COLUMNS, pickup_date(F.col("tpep_pickup_datetime")).alias("pickup_date"))
    log = f"{root}/deliveries/delivery={delivery}"
    write_table(dated.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("delivered")).coalesce(1), log)
    # There are no more dates than days in the calendar.
    dates = [row["pickup_date"] for row in spark.read.parquet(log).select("pickup_date").collect()]

    arrived = dated.withColumn("_hash", F.xxhash64(*TRIP_COLUMNS)).select(*_STORED.names)
    stored = _stored(spark, root).where(F.col("pickup_date").isin(dates) | F.col("pickup_date").isNull())
    again = _repeated_hashes(arrived, stored).checkpoint()
    if bounded_rows(again, DEFAULT_BROADCAST_ROWS):
        # The other rows stay where they are until they are written.
        again = F.broadcast(again)
        suspects, similar = (rows.join(again, "_hash", "left_semi").select(*_STORED.names) for rows in (arrived, stored))
        sure = arrived.join(again, "_hash", "left_anti").select(*_STORED.names)
        new = sure.unionByName(_missing(suspects, similar))
    else:
        new = _missing(arrived, stored)
    # Rebalancing gives each date few files, and splits dates with very many trips.
    new.hint("rebalance", F.col("pickup_date")).write.mode("append").partitionBy("pickup_date").parquet(f"{root}/trips")


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """For each pickup date, the stored trips and the delivered rows left out as repeats."""
    delivered = spark.read.schema("pickup_date date, delivered long, delivery string").parquet(f"{root.rstrip('/')}/deliveries")
    delivered = delivered.groupBy("pickup_date").agg(F.sum("delivered").alias("delivered"))
    kept = _stored(spark, root).groupBy(F.col("pickup_date").alias("_date")).agg(F.count(F.lit(1)).alias("stored_trips"))
    both = delivered.join(kept, F.col("pickup_date").eqNullSafe(F.col("_date")))
    return both.select("pickup_date", "stored_trips", (F.col("delivered") - F.col("stored_trips")).alias("repeats_left_out"))
