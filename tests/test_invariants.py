"""Properties that hold for any delivery. Rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from ontime.plans import reports, states
from ontime.plans.prepare import clean_flights, collect_bounds
from ontime.schemas import FLIGHTS_SCHEMA
from tests.fixtures import flight_row, golden_flights


def first_run_measures(flights):
    bounds = collect_bounds(flights)
    return states.flight_measures(clean_flights(flights, None, bounds.cutoff))


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_repeating_or_reordering_rows_changes_no_state(spark):
    flights = golden_flights(spark, 16)
    doubled = flights.unionByName(flights).orderBy(F.rand(7))
    for derive in (states.airport_traffic, states.route_on_time, states.carrier_on_time, states.weekday_on_time):
        assert as_set(derive(first_run_measures(flights))) == as_set(derive(first_run_measures(doubled)))
    assert as_set(states.delay_totals(first_run_measures(flights))) == as_set(
        states.delay_totals(first_run_measures(doubled))
    )


def test_airport_traffic_sums_to_twice_the_flown_flights(spark):
    measures = first_run_measures(golden_flights(spark, 16))
    total = states.airport_traffic(measures).agg(F.sum("count")).first()[0]
    flown = measures.agg(F.sum("flown_flights")).first()[0]
    assert total == 2 * flown


def base(day, **values):
    row = dict(year=2020, month=3, day=day, day_of_week=dt.date(2020, 3, day).isoweekday(), airline="QQ",
               origin_airport="AAA", destination_airport="BBB", departure_delay=-1, arrival_delay=-1, cancelled=0)
    row.update(values)
    return flight_row(**row)


def test_unflown_flights_count_only_in_delay_totals(spark):
    rows = [
        base(1, cancelled=None, arrival_delay=30, air_system_delay=30),
        base(1, cancelled=1, departure_delay=None, arrival_delay=None, weather_delay=12),
        base(1, tail_number="N1"),
        base(1, tail_number="N2"),
        base(5), base(6),
    ]
    measures = first_run_measures(spark.createDataFrame(rows, FLIGHTS_SCHEMA))
    # The two rows differing only in tail number both count; the NULL and 1
    # cancelled rows are not flown but keep their delay minutes.
    assert as_set(states.airport_traffic(measures)) == {("AAA", 2), ("BBB", 2)}
    totals = states.delay_totals(measures).first()
    assert (totals.total_delay, totals.air_system_delay, totals.weather_delay) == (30, 30, 12)
    assert (totals.air_system_delay_cnt, totals.weather_delay_cnt) == (1, 1)


def test_no_positive_arrival_delay_gives_null_shares(spark):
    rows = [base(1, arrival_delay=-3, air_system_delay=4), base(5), base(6)]
    measures = first_run_measures(spark.createDataFrame(rows, FLIGHTS_SCHEMA))
    shares = reports.delay_cause_shares(states.delay_totals(measures)).first()
    assert tuple(shares) == (None,) * 5
    counts = reports.delay_cause_counts(states.delay_totals(measures)).first()
    assert tuple(counts) == (1, 0, 0, 0, 0)


def test_late_and_bad_code_rows_are_not_selected(spark):
    rows = [
        base(2), base(3, origin_airport="12345"), base(3, destination_airport=None),
        base(3, origin_airport="aaa "), base(1), base(20), base(21),
    ]
    flights = spark.createDataFrame(rows, FLIGHTS_SCHEMA)
    clean = clean_flights(flights, dt.date(2020, 3, 1), collect_bounds(flights).cutoff)
    assert sorted((r.day, r.origin_airport) for r in clean.collect()) == [(2, "AAA"), (3, "aaa ")]
