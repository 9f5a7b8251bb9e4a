"""File-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_FILE_SUFFIX = "_min.csv"


def symbol_from_path(col: Column | str) -> Column:
    """The code before a final ``_min.csv`` (exact case), else null."""
    name = F.col(col) if isinstance(col, str) else col
    keep = F.length(name) - F.lit(len(MINUTE_FILE_SUFFIX))
    return F.when(name.endswith(MINUTE_FILE_SUFFIX), name.substr(F.lit(1), keep))
