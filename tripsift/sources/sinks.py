"""Writers: single-file CSV reports and staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripsift.sources.readers import CSV_TIMESTAMP_FORMAT, read_csv

# CSV text keeps surrounding white space, escapes quotes by doubling them, and
# writes an empty string as an empty field (so it reads back as NULL).
CSV_WRITE_OPTIONS = {
    "header": True,
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "emptyValue": "",
}


def write_report_csv(report: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a small report as exactly one CSV file with a header into ``path``.

    The folder's previous contents are replaced by Spark's overwrite commit, so a
    rerun after an interrupted write leaves one complete file.  NULL is written as
    an empty field; doubles print as Spark renders them (28.5, not 28.50).  The
    report is aggregated in parallel and only then moved into a single partition,
    where it is sorted by ``order_by`` when given.  An empty report still writes
    the header line.  Meant for reports, whose size is bounded by their group
    keys - never for trip-sized tables.
    """
    single = report.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    single.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_report_csv` back under its schema."""
    return read_csv(spark, path, schema)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a staged table, replacing earlier contents of ``path``.

    Parquet keeps names and types.  CSV staging writes a header and microsecond
    timestamps so the rows read back equal (empty strings read back as NULL).
    Spark writes into a temporary folder and commits on success, so a failed job
    never leaves a half-written table behind a success marker.
    """
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        raise ValueError(f"unsupported table format {fmt!r}")
