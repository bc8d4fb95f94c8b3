"""Log positions of change rows.

A change's position is (number after the last '.' of logfileName,
logfileOffset, rowIndex).  Comparing positions gives log order whatever the
order in which files arrive, so late and replayed rows sort where they belong.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_file_number(name: Column | str = "logfileName") -> Column:
    text = F.col(name) if isinstance(name, str) else name
    return F.substring_index(text, ".", -1).try_cast("bigint")


def log_position() -> Column:
    """Orderable struct of a change row's log position."""
    return F.struct(
        log_file_number().alias("file"),
        F.col("logfileOffset").alias("offset"),
        F.col("rowIndex").alias("row"),
    )
