"""Readers and writers: trips from Parquet, lookups from Parquet or CSV, CSV reports."""

from tripsift.sources.readers import (
    ForgetList,
    read_csv,
    read_forget_list,
    read_trips_csv,
    read_trips_parquet,
    normalize_zones,
    parse_forget_list,
    read_zones,
    zones_lookup,
)
from tripsift.sources.sinks import read_report_csv, write_report_csv, write_table

__all__ = [
    "ForgetList",
    "read_csv",
    "read_forget_list",
    "read_report_csv",
    "read_trips_csv",
    "read_trips_parquet",
    "normalize_zones",
    "parse_forget_list",
    "read_zones",
    "write_report_csv",
    "write_table",
    "zones_lookup",
]
