"""Strict reading of numbers held as text.

Change images and JSON messages carry every value as text.  A value counts as
a number only when, after trimming ASCII spaces, it is an optional sign and
ASCII digits (a DOUBLE may add one '.' fraction).  Anything else -- '',
'1,5', 'NaN', full-width digits, a missing key -- reads as null, and an INT
outside the 32-bit range is unreadable too.  Everything stays a JVM
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end is \z, since $ would also match before a closing line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

_INTEGRAL = {"bigint", "int", "smallint", "tinyint"}


def read_number(text: Column | str, dtype: str) -> Column:
    """Read ``text`` as ``dtype`` ('bigint', 'int' or 'double'); null if unreadable."""
    trimmed = F.trim(F.col(text) if isinstance(text, str) else text)
    pattern = INTEGER_TEXT if dtype in _INTEGRAL else DECIMAL_TEXT
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(dtype))


def unreadable_names(checks: list[tuple[str, Column]]) -> Column:
    """Comma-separated names of the checks whose column is null, or null if none.

    ``checks`` pairs a field name with its parsed value.
    """
    flagged = F.array_compact(F.array(*[F.when(value.isNull(), F.lit(name)) for name, value in checks]))
    return F.when(F.size(flagged) > 0, F.concat_ws(",", flagged))
