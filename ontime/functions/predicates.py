"""Punctuality and data-quality predicates on flight rows.

The raw predicates follow SQL three-valued logic, so a NULL operand yields
NULL and ``where`` drops the row. The ``*_flag`` forms used in reports turn
NULL into false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A code made only of ASCII digits (a numeric airport id, not a letter code).
NUMERIC_CODE_PATTERN = r"^[0-9]+\z"


def flown() -> Column:
    """The flight operated: ``cancelled = 0``. Diverted flights count as flown."""
    return F.col("cancelled") == 0


def departed_on_time() -> Column:
    """Flown and left on time: ``departure_delay <= 0``, with no grace period."""
    return flown() & (F.col("departure_delay") <= 0)


def arrived_on_time() -> Column:
    """Flown and arrived on time: ``arrival_delay <= 0``."""
    return flown() & (F.col("arrival_delay") <= 0)


def fully_on_time() -> Column:
    """Flown, and on time at both departure and arrival."""
    return flown() & (F.col("departure_delay") <= 0) & (F.col("arrival_delay") <= 0)


def numeric_code(code: str | Column) -> Column:
    """True when the code consists only of ASCII digits."""
    c = F.col(code) if isinstance(code, str) else code
    return c.rlike(NUMERIC_CODE_PATTERN)


def usable_code(code: str | Column) -> Column:
    """An airport code the reports can use: non-NULL and not purely numeric.

    Lower-case, blank-padded and unknown letter codes stay usable.
    """
    c = F.col(code) if isinstance(code, str) else code
    # Never NULL: a NULL code fails the first test. Kept free of coalesce so
    # the not-null test reaches the Parquet scan as a pushed filter.
    return c.isNotNull() & ~numeric_code(c)


def as_flag(predicate: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(predicate, F.lit(False))
