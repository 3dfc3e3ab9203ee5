"""Small text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (space, tab, newline, carriage return, form feed,
# vertical tab).  Spark's trim() removes only spaces, so a pattern is used instead.
EDGE_WHITESPACE = r"^\s+|\s+$"


def strip_whitespace(col: Column) -> Column:
    """``col`` without leading and trailing white space; NULL stays NULL."""
    return F.regexp_replace(col, EDGE_WHITESPACE, "")


def is_digits(col: Column) -> Column:
    """True when ``col`` is one or more ASCII digits and nothing else."""
    return col.rlike(r"^[0-9]+$")
