"""Working shifts kept up to date while trips arrive.

Each micro-batch reads the written shifts that its trips could touch, joins them
with the trips and writes the shifts that result.  A late trip may start a shift,
extend one or join several, which are then marked as gone.  Every shift is stored
with the stretches of time in which the taxi was busy, so no earlier trip is
needed again, and the outcome does not depend on the order of arrival.

Shifts go to a log with one folder for each micro-batch.  A batch that is repeated
after a stop reads the log as it was before that batch and replaces its folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsift.operators import shifts
from tripsift.streaming.trip_streams import start_batches

_STRETCHES = "array<struct<start:timestamp_ntz,end:timestamp_ntz>>"
_LOG = (
    "taxi_id int, shift_start timestamp_ntz, shift_end timestamp_ntz, trips long, cents long, busy long, "
    f"stretches {_STRETCHES}, gone boolean, batch long"
)
_KEY = ["taxi_id", "shift_start"]


def _log(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema(_LOG).parquet(sink_dir)


def _latest(log: DataFrame) -> DataFrame:
    """The shifts of a log as they were written last, those that are gone left out."""
    values = [name for name in log.columns if name not in _KEY]
    latest = log.groupBy(*_KEY).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*_KEY, "latest.*").where(~F.col("gone")).drop("gone", "batch")


def _write_batch(sink_dir: str, gap: dt.timedelta):
    def write(batch: DataFrame, batch_id: int) -> None:
        trips = batch.persist()
        try:
            spans = trips.groupBy("taxi_id").agg(F.min("start").alias("from"), F.max("end").alias("to"))
            near = (F.col("shift_end") + F.lit(gap) >= F.col("from")) & (F.col("shift_start") <= F.col("to") + F.lit(gap))
            joined = shifts.join_shifts(trips, gap)
            if batch_id > 0:
                # A shift's end only ever moves on, so where an older version is near, the latest one is too.
                log = _log(batch.sparkSession, sink_dir).where(F.col("batch") < batch_id)
                old = _latest(log.join(spans, "taxi_id").where(near).drop("from", "to")).checkpoint()
                joined = shifts.join_shifts(trips.unionByName(shifts.stretches_of(old)), gap).checkpoint()
                gone = old.join(joined, _KEY, "left_anti").withColumn("gone", F.lit(True))
                joined = joined.withColumn("gone", F.lit(False)).unionByName(gone)
            else:
                joined = joined.withColumn("gone", F.lit(False))
            joined.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")
        finally:
            trips.unpersist()

    return write


def write_shifts(selected: DataFrame, sink_dir: str, checkpoint_dir: str, gap: dt.timedelta = shifts.DEFAULT_GAP) -> None:
    """Keep the shifts of arriving selected trips in a log until every arrived file is processed.

    Running it again with the same folders goes on after the last finished batch.
    """
    start_batches(shifts.shift_trips(selected), _write_batch(sink_dir.rstrip("/"), gap), checkpoint_dir).awaitTermination()


def read_shifts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The present shifts of a log, with the columns of ``taxi_shifts``."""
    return shifts.finish_shifts(_latest(_log(spark, sink_dir)))
