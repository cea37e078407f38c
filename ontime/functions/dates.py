"""Calendar dates of flights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_in_month(year: str | Column, month: str | Column) -> Column:
    """Number of days of a month in the Gregorian calendar (leap years included)."""
    y, m = _col(year), _col(month)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def flight_date(
    year: str | Column = "year",
    month: str | Column = "month",
    day: str | Column = "day",
) -> Column:
    """The calendar date named by integer year, month and day parts.

    NULL when a part is NULL or the parts name no real date (month 13,
    31 April, 30 February, a year outside 1 to 9999). The parts are checked
    arithmetically and ``make_date`` only sees valid ones, so no input raises
    an error with ANSI mode on or off, and no text is formatted or parsed.
    """
    y, m, d = _col(year), _col(month), _col(day)
    valid = y.between(1, 9999) & m.between(1, 12) & d.between(1, days_in_month(y, m))
    return F.when(valid, F.make_date(y, m, d))
