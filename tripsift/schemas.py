"""Fixed schemas of the inputs and staged tables, and a schema check.

Schemas are declared, never inferred: trips bind by name from Parquet, the
comma-separated lookups bind by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The 22 trip columns, in the order the trip files declare them.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("store_and_forward", T.StringType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("pickup_h3_index", T.StringType()),
        T.StructField("dropoff_h3_index", T.StringType()),
        T.StructField("taxi_id", T.IntegerType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]


def _extend(base: T.StructType, names: list[str]) -> T.StructType:
    return T.StructType(base.fields + [T.StructField(n, T.StringType()) for n in names])


PICKUP_LABELLED_SCHEMA = _extend(TRIP_SCHEMA, ["pickup_zone", "pickup_borough"])
DROPOFF_LABELLED_SCHEMA = _extend(TRIP_SCHEMA, ["dropoff_zone", "dropoff_borough"])
BOTH_LABELLED_SCHEMA = _extend(
    TRIP_SCHEMA, ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"]
)

# The zone lookup: a map cell (decimal text), its zone, borough and zone number.
ZONES_SCHEMA = T.StructType(
    [
        T.StructField("h3_index", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("location_id", T.IntegerType()),
    ]
)

# The forget list holds ids as typed in the erasure request, so they stay text
# until validated (see tripsift.functions.ids).
FORGET_LIST_SCHEMA = T.StructType([T.StructField("taxi_id", T.StringType())])

# Lossless widenings accepted by ``conform``: source type -> declared types it may feed.
_WIDENS_TO = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.DoubleType),
    T.ShortType: (T.IntegerType, T.LongType, T.DoubleType),
    T.IntegerType: (T.LongType, T.DoubleType),
    T.FloatType: (T.DoubleType,),
    T.DateType: (T.TimestampNTZType,),
}


class SchemaMismatch(ValueError):
    """A declared column is missing or has a type that cannot be read as declared."""


def _usable(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    return isinstance(declared, _WIDENS_TO.get(type(actual), ()))


def conform(df: DataFrame, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Check ``df`` against ``schema`` and return it with the declared columns first.

    Columns match by name, case-insensitively.  A declared column must exist with the
    declared type or a lossless widening of it; otherwise ``SchemaMismatch`` names the
    first offending column.  The declared columns come first, in declared order and
    cast to the declared types; any extra columns follow in their own order.  Rows are
    untouched, so the check costs nothing at run time.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    chosen = []
    for field in schema.fields:
        actual = by_lower.get(field.name.lower())
        if actual is None:
            raise SchemaMismatch(f"missing declared column {field.name!r}")
        if not _usable(actual.dataType, field.dataType):
            raise SchemaMismatch(
                f"column {field.name!r} has type {actual.dataType.simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}"
            )
        chosen.append(actual.name)
    taken = {c.lower() for c in chosen}
    projected = [
        df[name].cast(field.dataType).alias(field.name)
        if df.schema[name].dataType != field.dataType or name != field.name
        else df[name]
        for name, field in zip(chosen, schema.fields)
    ]
    extras = [df[f.name] for f in df.schema.fields if f.name.lower() not in taken]
    return df.select(*projected, *extras)
