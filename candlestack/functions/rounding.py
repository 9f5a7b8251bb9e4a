"""Rounding of indicator values to cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_indicator(col: Column | str, snap: bool = True) -> Column:
    """Round to two decimals with exact halves to the even cent.

    With ``snap`` the value is first rounded to eight decimals, so that a
    binary value just below a half cent (1.015 is stored as 1.01499...) still
    counts as the half it was meant to be.  Both steps use ``rint``, which
    rounds halves to even; ``snap=False`` is plain ``rint(x * 100) / 100``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if snap:
        return F.rint(F.rint(c * F.lit(1e8)) / F.lit(1e6)) / F.lit(100.0)
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)
