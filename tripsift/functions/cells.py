"""Map-cell id conversion.

Trips name a map cell as lowercase hexadecimal; the zone lookup stores the same
cell as a decimal number in text.  Cell ids exceed 2^53, so they must never pass
through a double: the conversion goes text -> long -> hex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripsift.functions.text import is_digits, strip_whitespace


def normalized_cell(raw: Column) -> Column:
    """Lowercase hex form of a decimal cell id, or NULL when the id is malformed.

    The id is first stripped of surrounding white space.  It converts only when it
    is then a run of decimal digits whose value fits a signed 64-bit integer
    (0 to 9223372036854775807); anything else - letters, signs, decimals,
    scientific notation, overlong numbers, empty text - becomes NULL and therefore
    matches no trip.  Leading zeros are dropped by the conversion.
    """
    trimmed = strip_whitespace(raw)
    as_long = trimmed.try_cast("long")
    return F.when(is_digits(trimmed) & as_long.isNotNull(), F.lower(F.hex(as_long)))
