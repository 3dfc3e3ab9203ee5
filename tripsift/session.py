"""Recommended Spark settings for running the jobs on a cluster.

The library never changes a caller's session; these are settings a job's
launcher can apply when it builds the session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed ones
    # (a hot taxi or airport cell in a shuffle join), turn joins into broadcasts
    # when a side proves small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # About 128 MiB of Parquet per scan task.
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    # Checkpointed intermediates go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (deduplication keeps every distinct row) on local disk of
    # each executor, checkpointed to the shared folder, instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` (and a shuffle partition count) to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
