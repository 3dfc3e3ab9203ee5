"""The stage chain shared by the reports: select, label, locate."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripsift.operators import labelling, selection
from tripsift.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_rows_each
from tripsift.sources.readers import zones_lookup
from tripsift.plans.inputs import TripInputs


@dataclass(frozen=True)
class Stages:
    """Lazy DataFrames of each stage; building them runs no job beyond size checks."""

    selected: DataFrame
    pickup_labelled: DataFrame
    dropoff_labelled: DataFrame
    both_labelled: DataFrame
    located: DataFrame


def build_stages(
    inputs: TripInputs,
    start: dt.date = selection.DEFAULT_START,
    end: dt.date = selection.DEFAULT_END,
    selected: DataFrame | None = None,
) -> Stages:
    """Chain selection and labelling; ``selected`` may be a persisted selection to reuse.

    Both lookups (zone cells and forget-list ids) are measured in one small job,
    which decides whether each is broadcast.
    """
    lookups = {"zones": zones_lookup(inputs.zones)}
    if selected is None:
        lookups["forget"] = selection.forget_lookup(inputs.forget.ids)
    fits = bounded_rows_each(lookups, DEFAULT_BROADCAST_ROWS)
    if selected is None:
        selected = selection.select_trips(inputs.trips, inputs.forget.ids, start, end, broadcast=fits["forget"])
    broadcast = fits["zones"]
    both = labelling.label_both_ends(selected, inputs.zones, broadcast=broadcast)
    return Stages(
        selected=selected,
        pickup_labelled=labelling.label_pickups(selected, inputs.zones, broadcast=broadcast),
        dropoff_labelled=labelling.label_dropoffs(selected, inputs.zones, broadcast=broadcast),
        both_labelled=both,
        located=labelling.fully_located(both),
    )
