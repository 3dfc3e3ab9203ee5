"""Forget-list entry validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripsift.functions.text import is_digits, strip_whitespace


def forget_entry_id(raw: Column) -> Column:
    """The taxi id an erasure request names, or NULL when the entry is not valid.

    An entry is valid when, stripped of surrounding white space, it is one or more
    decimal digits with a value of at most 2147483647.  Junk such as ``x2``,
    ``n/a``, ``12.0``, an empty string or an out-of-range number gives NULL.
    """
    trimmed = strip_whitespace(raw)
    return F.when(is_digits(trimmed), trimmed.try_cast("int"))


def forget_entry_status(raw: Column) -> Column:
    """'null' for a NULL entry, 'valid' for a usable id, 'malformed' otherwise."""
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(forget_entry_id(raw).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )
