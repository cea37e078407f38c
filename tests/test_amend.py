"""Late flights added to, and corrected days replaced in, days already counted."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ontime.plans.amend import backfill, replace_days
from ontime.plans.prepare import select_increment
from ontime.plans.refresh import refresh
from ontime.plans.states import listed_states
from ontime.schemas import FLIGHTS_SCHEMA
from ontime.sources.store import SnapshotStore
from tests.fixtures import flight_row, golden_airlines, golden_airports, golden_flights

CUTOFF = dt.date(2015, 1, 7)


def states(store):
    return sorted(map(tuple, listed_states(store.latest().state).collect()), key=repr)


def counted_afresh(spark, path, flights):
    """The states of one refresh of all the flights; a last day far ahead holds none of them back."""
    row = flight_row(year=2015, month=2, day=1, origin_airport="END", destination_airport="END", cancelled=0)
    store = SnapshotStore(spark, str(path))
    ahead = flights.unionByName(spark.createDataFrame([row], FLIGHTS_SCHEMA))
    refresh(spark, ahead, golden_airlines(spark), golden_airports(spark), store)
    return states(store)


@pytest.fixture()
def counted(spark, tmp_path):
    """A store with the sixteen flights up to 6 January, and those flights."""
    store = SnapshotStore(spark, str(tmp_path / "store"))
    refresh(spark, golden_flights(spark, 16), golden_airlines(spark), golden_airports(spark), store)
    return store, select_increment(golden_flights(spark, 16), None, CUTOFF)


def late_flights(spark):
    new = dict(year=2015, month=1, day_of_week=5, airline="ZZ", origin_airport="DDD", destination_airport="AAA",
               departure_delay=-1, arrival_delay=30, cancelled=0, weather_delay=30)
    rows = [flight_row(**new, day=2), flight_row(**new, day=2)]
    rows += [flight_row(**new, day=7), flight_row(**(new | {"origin_airport": "123"}), day=2), flight_row(**new, day=None)]
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA).unionByName(golden_flights(spark, 5))


def test_backfill_counts_each_new_flight_once(spark, tmp_path, counted):
    store, delivered = counted
    mark, names = store.latest().mark, (golden_airlines(spark), golden_airports(spark))
    result = backfill(spark, late_flights(spark), delivered, *names, store)
    assert (result.clean_flights, result.right_bound_date, store.latest().mark) == (1, mark, mark)
    new = late_flights(spark).where((F.col("airline") == "ZZ") & (F.col("day") == 2)).where("origin_airport = 'DDD'")
    assert states(store) == counted_afresh(spark, tmp_path / "whole", delivered.drop("full_date").unionByName(new))
    assert ("flights_count", "weather_delay", None, 40) in states(store)
    assert store.latest().report("flights_count").first()["weather_delay_cnt"] == 2

    # Neither a second backfill nor one without any late flight changes or publishes anything.
    version = store.latest().version
    for again in (late_flights(spark), late_flights(spark).where("day = 7"), late_flights(spark).limit(0)):
        assert backfill(spark, again, delivered, *names, store).version is None
    assert store.latest().version == version


def test_corrected_days_equal_a_fresh_count(spark, tmp_path, counted):
    store, delivered = counted
    names = (golden_airlines(spark), golden_airports(spark))
    backfill(spark, late_flights(spark), delivered, *names, store)
    # Made-up correction: flight 5, the only one to XXX, never took place, and flight 4 left late.
    days = golden_flights(spark, 16).where("flight_number <> '5'")
    corrected = days.withColumn("departure_delay", F.when(F.col("flight_number") == "4", 9).otherwise(F.col("departure_delay")))
    first, last = dt.date(2015, 1, 2), dt.date(2015, 1, 3)
    expected = delivered.drop("full_date").where("day not in (2, 3)").unionByName(corrected.where("day in (2, 3)"))
    fresh = counted_afresh(spark, tmp_path / "fresh", expected)
    for _ in range(2):  # the same correction again changes nothing
        replace_days(spark, corrected, first, last, delivered, *names, store)
        assert states(store) == fresh
    assert not any("XXX" in row for row in fresh)
    # A late flight that the correction left out counts when it is sent again.
    again = late_flights(spark).where("origin_airport = 'DDD'")
    assert backfill(spark, again, delivered, *names, store).clean_flights == 1


def test_only_counted_days_can_change(spark, tmp_path, counted):
    store, delivered = counted
    names = (golden_airlines(spark), golden_airports(spark))
    with pytest.raises(ValueError):
        replace_days(spark, delivered, dt.date(2015, 1, 5), dt.date(2015, 1, 7), delivered, *names, store)
    with pytest.raises(ValueError):
        backfill(spark, delivered, delivered, *names, SnapshotStore(spark, str(tmp_path / "empty")))


def test_late_flights_are_compared_as_packed_rows(spark):
    from ontime.plans.amend import not_among

    flights = golden_flights(spark, 16)
    assert not_among(flights, flights.where("day > 1")).where("day > 1").isEmpty()
    plan = not_among(flights, flights)._jdf.queryExecution().executedPlan().toString()
    exchange = plan[plan.index("Exchange hashpartitioning(") :].split("\n")[0]
    assert "numbers" in exchange and "weather_delay" not in exchange
