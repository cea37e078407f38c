"""Change days that refreshes have already counted: add flights that came too late, or replace days by corrected ones.

A refresh drops flights dated on or before the mark, as the stored states can't
tell whether they count them. Here the flights of the earlier deliveries are at
hand, so each new flight is compared with them in all 31 columns. The result is a
new snapshot of states and reports with the mark unchanged. It also keeps the
flights added and the days replaced, so later changes know what is counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions.dates import flight_date
from ontime.functions.packed_rows import PACKED, pack_flight, unpack_flights
from ontime.functions.predicates import usable_code
from ontime.plans.prepare import DATE, distinct_flights, month_at_least, month_at_most, with_flight_date
from ontime.plans.refresh import RefreshResult, publish
from ontime.plans.states import MEASURED_COLUMNS, increment_summary
from ontime.schemas import FLIGHT_COLUMN_NAMES, MARK_SCHEMA
from ontime.sources.store import ADDED_DIR, REPLACED_DIR, Snapshot, SnapshotStore


def counted_flights(store: SnapshotStore, delivered: DataFrame) -> DataFrame:
    """The flights that the store's states count, repeats included.

    ``delivered`` holds what the refreshes counted, such as the result of
    :func:`ontime.plans.prepare.select_increment` for each delivery.
    """
    flights = delivered.select(*FLIGHT_COLUMN_NAMES)
    for added, first, last in store.amendments():
        if first is not None:
            flights = flights.where(~flight_date().between(F.lit(first), F.lit(last)))
        flights = flights.unionByName(added)
    return flights


def between_days(flights: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Flights with usable codes dated from ``first`` to ``last``; a scan skips the other months."""
    days = month_at_least(first) & month_at_most(last) & F.col(DATE).between(F.lit(first), F.lit(last))
    codes = usable_code("origin_airport") & usable_code("destination_airport")
    return with_flight_date(flights).where(days & codes).select(*FLIGHT_COLUMN_NAMES)


def not_among(flights: DataFrame, counted: DataFrame) -> DataFrame:
    """Each distinct flight that equals none of ``counted`` in all 31 columns, NULL equal to NULL.

    Both sides are grouped together, so many copies of one row combine before the shuffle.
    """
    new, old = (rows.select(*pack_flight(), F.lit(known).alias("known")) for known, rows in enumerate((flights, counted)))
    both = new.unionByName(old).groupBy(*PACKED).agg(F.max("known").alias("known"))
    return unpack_flights(both.where("known = 0").drop("known"))


def backfill(
    spark: SparkSession,
    late: DataFrame,
    delivered: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    store: SnapshotStore,
    n: int = 10,
    order: str = "desc",
) -> RefreshResult:
    """Add the flights of ``late`` dated on or before the mark, unless the states count them already.

    See :func:`counted_flights` for ``delivered``. Repeats count once, and flights
    after the mark are left to the next refresh. Without any new flight nothing is published.
    """
    current = _current(store)
    unchanged = RefreshResult(None, None, current.left_bound_date, current.mark, 0, 0)
    dated = with_flight_date(late).where(month_at_most(current.mark) & (F.col(DATE) <= F.lit(current.mark)))
    first, last = dated.agg(F.min(DATE), F.max(DATE)).first()
    if first is None:
        return unchanged
    known = between_days(counted_flights(store, delivered), first, last)
    new = not_among(between_days(late, first, last), known).persist()
    try:
        if new.isEmpty():
            return unchanged
        return _publish(spark, store, current, new, None, (None, None), airlines, airports, n, order)
    finally:
        new.unpersist()


def replace_days(
    spark: SparkSession,
    corrected: DataFrame,
    first: dt.date,
    last: dt.date,
    delivered: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    store: SnapshotStore,
    n: int = 10,
    order: str = "desc",
) -> RefreshResult:
    """Put the flights of ``corrected`` in place of all that are counted from ``first`` to ``last``.

    See :func:`counted_flights` for ``delivered``. The old flights' counts are
    taken out of the states and the new ones' added, so only these days are read.
    Repeats count once, and flights of other days are ignored. Raises ValueError
    for days after the mark, which a refresh has still to count.
    """
    current = _current(store)
    if first > last or last > current.mark:
        raise ValueError(f"{first} to {last} is not a range of days counted until {current.mark}")
    old = distinct_flights(between_days(counted_flights(store, delivered), first, last), MEASURED_COLUMNS)
    new = distinct_flights(between_days(corrected, first, last)).persist()
    try:
        withdrawn = increment_summary(old)
        return _publish(spark, store, current, new, withdrawn, (first, last), airlines, airports, n, order)
    finally:
        new.unpersist()


def _current(store: SnapshotStore) -> Snapshot:
    current = store.latest()
    if current is None or current.mark is None:
        raise ValueError(f"store {store.root} has counted nothing yet; deliver the flights by a refresh")
    return current


def _publish(
    spark: SparkSession,
    store: SnapshotStore,
    current: Snapshot,
    new: DataFrame,
    withdrawn: DataFrame | None,
    replaced: tuple[dt.date | None, dt.date | None],
    airlines: DataFrame,
    airports: DataFrame,
    n: int,
    order: str,
) -> RefreshResult:
    days = spark.createDataFrame([replaced], MARK_SCHEMA).coalesce(1)
    return publish(
        spark,
        store,
        current,
        increment_summary(new),
        current.left_bound_date,
        current.mark,
        airlines,
        airports,
        n,
        order,
        extras={ADDED_DIR: new, REPLACED_DIR: days},
        withdrawn=withdrawn,
    )
