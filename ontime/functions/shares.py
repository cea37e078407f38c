"""Positive parts, indicators and percentage shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positive_part(c: str | Column) -> Column:
    """The value when it is positive, else 0 (NULL and negatives add nothing)."""
    x = _col(c)
    return F.when(x > 0, x).otherwise(F.lit(0))


def positive_flag(c: str | Column) -> Column:
    """1 when the value is positive, else 0."""
    return F.when(_col(c) > 0, F.lit(1)).otherwise(F.lit(0))


def percent(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """``round(100 * part / whole, scale)`` in double precision.

    Spark rounds a double half up from its decimal text. A zero or NULL
    ``whole`` gives NULL in both ANSI and non-ANSI mode.
    """
    numerator = F.lit(100) * _col(part)
    return F.round(F.try_divide(numerator.cast("double"), _col(whole).cast("double")), scale)
