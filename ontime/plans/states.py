"""The six additive state tables and how a delivery adds to them.

Every state is a count (or a sum) over clean flights, so the state after
many deliveries equals the state of their union, and merging is a keyed sum.

The states are sums of per-flight *measures* grouped by some of four keys
(origin, destination, airline, weekday). :func:`flight_measures` gives one
measure row per clean flight; :func:`increment_summary` sums those rows per
(origin, destination, airline, weekday). Both have the same columns, so each
state can be derived from either:

* a single state or report sums the measure rows directly, with the partial
  aggregation on the map side and one small shuffle;
* the refresh, which needs all six, writes the summary once and derives the
  six from it. Its size is bounded by the number of distinct routes,
  carriers and weekdays rather than by the number of flights, so on a large
  history it is orders of magnitude smaller than the flights it summarises.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.predicates import (
    arrived_on_time,
    as_flag,
    departed_on_time,
    flown,
    fully_on_time,
)
from ontime.functions.shares import positive_flag, positive_part
from ontime.operators.aggregates import count_across
from ontime.operators.merge import merge_counts, merge_totals
from ontime.schemas import DELAY_CAUSES, DELAY_TOTAL_COLUMNS

SUMMARY_KEYS = ["origin_airport", "destination_airport", "airline", "day_of_week"]

# Columns of a clean flight that its measures are made of.
MEASURED_COLUMNS = [*SUMMARY_KEYS, "cancelled", "departure_delay", "arrival_delay", *DELAY_CAUSES]

SUMMARY_MEASURES = [
    "clean_flights",
    "flown_flights",
    "fully_on_time",
    "departed_on_time",
    "arrived_on_time",
    *DELAY_TOTAL_COLUMNS,
]


def _indicator(predicate) -> F.Column:
    return F.when(as_flag(predicate), F.lit(1)).otherwise(F.lit(0)).cast("long")


def flight_measures(clean: DataFrame, *more: str) -> DataFrame:
    """One measure row per clean flight: ``more`` columns, the four keys and every measure.

    Measures: 1 (a clean flight), flown, fully on time, departed on time,
    arrived on time (each 0 or 1), the positive arrival delay, the positive
    minutes of each cause and a 0/1 flag per cause. Cancelled flights keep
    their delay measures.
    """
    measures = [
        F.lit(1).cast("long").alias("clean_flights"),
        _indicator(flown()).alias("flown_flights"),
        _indicator(fully_on_time()).alias("fully_on_time"),
        _indicator(departed_on_time()).alias("departed_on_time"),
        _indicator(arrived_on_time()).alias("arrived_on_time"),
        positive_part("arrival_delay").cast("long").alias("total_delay"),
    ]
    measures += [positive_part(c).cast("long").alias(c) for c in DELAY_CAUSES]
    measures += [positive_flag(c).cast("long").alias(f"{c}_cnt") for c in DELAY_CAUSES]
    return clean.select(*more, *SUMMARY_KEYS, *measures)


def increment_summary(clean: DataFrame, *spans: str) -> DataFrame:
    """Sum the measures of clean flights per (origin, destination, airline, weekday).

    For each column in ``spans``, its least and greatest value follow as
    ``first_<column>`` and ``last_<column>``.

    The aggregation is two-phase, so hub airports and dominant carriers are
    pre-summed on each executor before the shuffle.
    """
    rows = flight_measures(clean, *spans)
    ends = [end(c).alias(f"{name}_{c}") for c in spans for name, end in (("first", F.min), ("last", F.max))]
    return rows.groupBy(*SUMMARY_KEYS).agg(*[F.sum(m).cast("long").alias(m) for m in SUMMARY_MEASURES], *ends)


def _keyed(measures: DataFrame, keys: list[str], measure: str) -> DataFrame:
    counts = measures.where(F.col(measure) > 0).groupBy(*keys).agg(F.sum(measure).cast("long").alias("count"))
    return counts


def airport_traffic(measures: DataFrame) -> DataFrame:
    """Flown flights per airport code, once per endpoint: ``origin_airport, count``.

    A flight from A to A adds 2 to A. The counts sum to twice the flown flights.
    """
    flown_rows = measures.where(F.col("flown_flights") > 0)
    return count_across(
        flown_rows, ["origin_airport", "destination_airport"], "origin_airport", weight="flown_flights"
    )


def airline_on_time(measures: DataFrame) -> DataFrame:
    """Flown flights on time at departure and arrival per carrier code (NULL a group)."""
    return _keyed(measures, ["airline"], "fully_on_time")


def route_on_time(measures: DataFrame) -> DataFrame:
    """Flown flights that left on time per (origin, destination)."""
    return _keyed(measures, ["origin_airport", "destination_airport"], "departed_on_time")


def carrier_on_time(measures: DataFrame) -> DataFrame:
    """Flown flights that left on time per (origin, carrier), NULL carrier a group."""
    return _keyed(measures, ["origin_airport", "airline"], "departed_on_time")


def weekday_on_time(measures: DataFrame) -> DataFrame:
    """Flown flights that arrived on time per supplied weekday (NULL a group)."""
    return _keyed(measures, ["day_of_week"], "arrived_on_time")


def delay_totals(measures: DataFrame) -> DataFrame:
    """One row of the eleven delay totals; all NULL when there is no clean flight."""
    return measures.agg(*[F.sum(c).cast("long").alias(c) for c in DELAY_TOTAL_COLUMNS])


@dataclass(frozen=True)
class StateSpec:
    """One state table: its stored name, key columns and how measure rows feed it."""

    name: str
    keys: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame]

    def merge(self, old: DataFrame | None, measures: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
        """``old`` plus what ``measures`` count, less what ``withdrawn`` ones did; keys left with 0 go."""
        new = self.derive(measures)
        values = ["count"] if self.keys else DELAY_TOTAL_COLUMNS
        if withdrawn is not None:
            new = new.unionByName(self.derive(withdrawn).select(*self.keys, *[(-F.col(v)).alias(v) for v in values]))
        if not self.keys:
            return merge_totals(old, new, DELAY_TOTAL_COLUMNS)
        merged = merge_counts(old, new, list(self.keys))
        return merged if withdrawn is None else merged.where("count <> 0")


# The six states under the dataset names they are published with.
STATES: dict[str, StateSpec] = {
    "top_airports": StateSpec("top_airports", ("origin_airport",), airport_traffic),
    "top_airlines": StateSpec("top_airlines", ("airline",), airline_on_time),
    "top_destination_airport": StateSpec(
        "top_destination_airport", ("origin_airport", "destination_airport"), route_on_time
    ),
    "topAirCarry": StateSpec("topAirCarry", ("origin_airport", "airline"), carrier_on_time),
    "top_DayOfWeek": StateSpec("top_DayOfWeek", ("day_of_week",), weekday_on_time),
    "flights_count": StateSpec("flights_count", (), delay_totals),
}


def listed_states(state: Callable[[str], DataFrame]) -> DataFrame:
    """All six states as one list: ``state, key_1, key_2, value``, keys as text.

    ``state`` gives a state table by its name. The delay totals have no key; each
    of their columns becomes a row with its name as ``key_1``.
    """
    lists = []
    for name, spec in STATES.items():
        table = state(name)
        if spec.keys:
            keys = [F.col(k).cast("string") for k in spec.keys] + [F.lit(None).cast("string")]
            rows = table.select(keys[0].alias("key_1"), keys[1].alias("key_2"), F.col("count").alias("value"))
        else:
            pairs = F.array(*[F.struct(F.lit(c).alias("key_1"), F.col(c).alias("value")) for c in DELAY_TOTAL_COLUMNS])
            rows = table.select(F.inline(pairs)).select("key_1", F.lit(None).cast("string").alias("key_2"), "value")
        lists.append(rows.select(F.lit(name).alias("state"), "*"))
    return reduce(DataFrame.unionByName, lists)
