"""One label for each map cell, from a zone export that repeats and contradicts itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.functions.cells import normalized_cell
from tripsift.functions.text import strip_whitespace

NAMES = ("zone", "borough")


def _usual_spellings(rows: DataFrame, name: str) -> DataFrame:
    """For each name in lower case, the spelling that most rows have; the first in code point order if tied."""
    spellings = rows.where(F.col(name).isNotNull()).groupBy(F.lower(name).alias(f"_{name}"), name).agg((-F.count(F.lit(1))).alias("fewer"))
    return spellings.groupBy(f"_{name}").agg(F.min(F.struct("fewer", name))[name].alias(f"usual_{name}"))


def repair_zone_lookup(zones_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired lookup, and the rows set aside with the ``reason``.

    The lookup has one row per cell, its id in the trips' hex form: labelling with it
    never multiplies a trip.  A cell whose rows disagree about zone, borough or
    location is disputed, and all its rows are set aside, as are rows whose cell id
    cannot be read.  Surrounding white space and capital letters make no
    difference between names; all cells get a name's usual spelling.  Rows set aside
    are returned as stored.
    """
    cell = normalized_cell(F.col("h3_index"))
    trimmed = zones_raw.select(cell.alias("h3_index"), *(strip_whitespace(F.col(n)).alias(n) for n in NAMES), "location_id")
    facts = [F.lower(n) for n in NAMES] + [F.col("location_id")]
    disputed = F.lit(False)
    for fact in facts:
        disputed = disputed | F.coalesce(F.min(fact) != F.max(fact), F.lit(False))
    cells = trimmed.where(F.col("h3_index").isNotNull()).groupBy("h3_index").agg(
        disputed.alias("disputed"), *(F.max(fact).alias(name) for fact, name in zip(facts, ("_zone", "_borough", "location_id")))
    )
    agreed = cells.where(~F.col("disputed"))
    for name in NAMES:
        agreed = agreed.join(_usual_spellings(trimmed, name), f"_{name}", "left")
    lookup = agreed.select("h3_index", F.col("usual_zone").alias("zone"), F.col("usual_borough").alias("borough"), "location_id")

    marked = zones_raw.withColumn("_cell", cell).join(
        cells.where("disputed").select(F.col("h3_index").alias("_cell"), F.lit("disputed cell").alias("_disputed")), "_cell", "left"
    )
    reason = F.when(F.col("_cell").isNull(), "malformed cell").otherwise(F.col("_disputed"))
    aside = marked.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*zones_raw.columns, "reason")
    return lookup, aside
