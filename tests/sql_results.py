"""Helpers to compare a Spark result with the result of its DuckDB specification, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("trips", "zones", "forget_list")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in a private in-process DuckDB over views of the Parquet tables."""
    con = duckdb.connect()
    try:
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
        cur = con.execute(sql)
        columns = [d[0] for d in cur.description]
        return pd.DataFrame(cur.fetchall(), columns=columns, dtype=object)
    finally:
        con.close()


def _norm(value, places: int):
    if value is None:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item"):
        return _norm(value.item(), places)
    return value


def rows_of(df: pd.DataFrame, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in df.itertuples(index=False, name=None))


def spark_rows(df: DataFrame) -> pd.DataFrame:
    """Collect a (small) Spark result as pandas, keeping NULLs as None."""
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)


def diff(spark_df: pd.DataFrame, expected: pd.DataFrame, places: int = 6) -> tuple[Counter, Counter]:
    """(rows only in the Spark result, rows only in the expected result), compared as multisets."""
    a, b = rows_of(spark_df, places), rows_of(expected, places)
    return a - b, b - a
