"""Selection and cleaning of a flight delivery.

A refresh processes the flights dated strictly after the stored mark and
strictly before the cutoff (the latest date of the delivery minus one day),
whose airport codes are usable, with whole-row repeats removed. The latest
day and the day before it are held back: the next delivery re-sends them.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ontime.functions.dates import flight_date
from ontime.functions.packed_rows import flight_key, pack_flight, unpack_flights
from ontime.functions.predicates import usable_code

DATE = "full_date"


class Bounds(NamedTuple):
    """Date bounds of a delivery: earliest date and cutoff (latest date - 1 day)."""

    min_date: dt.date | None
    cutoff: dt.date | None


def with_flight_date(flights: DataFrame) -> DataFrame:
    """The flights with ``full_date``, their calendar date (NULL if impossible)."""
    return flights.withColumn(DATE, flight_date())


def date_bounds(flights: DataFrame) -> DataFrame:
    """One row: ``min_date`` and ``cutoff`` over every row of the delivery.

    Rows later rejected (late, bad codes, repeats) take part; rows without a
    real date do not. Both are NULL when no row has a date. Only the three
    date-part columns are read.
    """
    d = flight_date()
    return flights.agg(F.min(d).alias("min_date"), F.date_sub(F.max(d), 1).alias("cutoff"))


def collect_bounds(flights: DataFrame) -> Bounds:
    """Run :func:`date_bounds` and return the two dates to the caller."""
    row = date_bounds(flights).first()
    return Bounds(row["min_date"], row["cutoff"])


def month_at_most(day: dt.date | Row):
    """Whether a flight's month is that of ``day`` or earlier, on the raw columns, so that a scan can skip the rest."""
    y, m = F.col("year"), F.col("month")
    return (y < F.lit(day.year)) | ((y == F.lit(day.year)) & (m <= F.lit(day.month)))


def month_at_least(day: dt.date | Row):
    """Whether a flight's month is that of ``day`` or later."""
    y, m = F.col("year"), F.col("month")
    return (y > F.lit(day.year)) | ((y == F.lit(day.year)) & (m >= F.lit(day.month)))


def in_window(mark: dt.date | None, cutoff: dt.date | None):
    """``mark < full_date < cutoff``, strict at both ends; no lower end without a mark.

    The same window is also stated on the raw ``year`` and ``month`` columns.
    Those bounds are implied by the date test, so they change no result, but
    unlike the derived date they reach the Parquet scan: row groups (and the
    folders of a delivery partitioned by year and month) outside the window
    are skipped.
    """
    d = F.col(DATE)
    if cutoff is None:
        return F.lit(False)
    cond = month_at_most(cutoff) & (d < F.lit(cutoff))
    if mark is not None:
        cond = cond & month_at_least(mark) & (d > F.lit(mark))
    return cond


def select_increment(flights: DataFrame, mark: dt.date | None, cutoff: dt.date | None) -> DataFrame:
    """The rows a refresh processes, repeats kept, with ``full_date`` added.

    Keeps ``mark < full_date < cutoff`` (no lower limit when ``mark`` is
    None) where both airport codes are usable. Both predicates reach the
    scan, and Parquet sources prune on the date parts' statistics only after
    Catalyst evaluates the date, so the filter runs right after the scan.
    """
    dated = with_flight_date(flights)
    keep = in_window(mark, cutoff) & usable_code("origin_airport") & usable_code("destination_airport")
    return dated.where(keep)


def distinct_flights(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The flights without whole-row repeats: their 31 columns, or only ``columns``.

    Two rows are the same when all 31 columns are equal, NULL equal to NULL.
    The distinct is a hash aggregate whose partial step runs before the
    shuffle, so many copies of one row collapse on their own executor. Whole
    rows travel packed. With ``columns``, only these travel, beside a hash of
    all 31 columns, which takes far less room.
    """
    if columns is None:
        return unpack_flights(flights.select(*pack_flight()).distinct())
    return flights.select(*flight_key(), *columns).distinct().select(*columns)


def clean_flights(
    flights: DataFrame, mark: dt.date | None, cutoff: dt.date | None, columns: list[str] | None = None
) -> DataFrame:
    """The selected increment with whole-row repeats removed (31 columns and ``full_date``).

    With ``columns``, each distinct row has only these; see :func:`distinct_flights`.
    Whole rows have their date derived again rather than shuffled as an extra key.
    """
    selected = select_increment(flights, mark, cutoff)
    if columns is not None:
        return distinct_flights(selected, columns)
    return distinct_flights(selected).withColumn(DATE, flight_date())
