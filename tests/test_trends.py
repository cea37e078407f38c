"""Worked examples of the reports over time. All flights are made up for the test."""

import datetime as dt

from ontime.plans.prepare import with_flight_date
from ontime.plans.refresh import refresh
from ontime.plans.trends import inherited_delays, ranking_changes, recent_rankings
from ontime.schemas import FLIGHTS_SCHEMA
from ontime.sources.store import SnapshotStore
from tests.fixtures import flight_row, golden_airlines, golden_airports

ON_TIME = dict(year=2023, month=1, cancelled=0, departure_delay=0, arrival_delay=0, day_of_week=1, airline="AA")


def flights(spark, *rows):
    return with_flight_date(spark.createDataFrame([flight_row(**(ON_TIME | r)) for r in rows], FLIGHTS_SCHEMA))


def leg(day, time, origin, destination, late=0, arrived=0, tail="N1", **more):
    return dict(day=day, scheduled_airport=time, origin_airport=origin, destination_airport=destination,
                departure_delay=late, arrival_delay=arrived, tail_number=tail, **more)


def test_delays_are_inherited_along_an_aircraft(spark):
    found = inherited_delays(flights(
        spark,
        leg(1, 2300, "A", "B", arrived=40),
        leg(1, 2400, "B", "C", late=30, arrived=10, late_aircraft_delay=25),  # midnight ends 1 January; takes over 30 of 40
        leg(3, 0, "C", "D", late=9, airline="BB"),  # exactly 24 hours later: 9 of 10
        leg(3, 800, "X", "D", late=50, late_aircraft_delay=50, airline="BB"),  # broken: the aircraft was at D
        leg(4, 801, "D", "A", late=50),  # more than 24 hours later
        *[leg(4, 900, "A", "B", late=5, flight_number=n) for n in "12"],  # the same time twice: left out
        leg(4, 1299, "A", "B"), leg(4, 1000, "A", "B", tail=""), leg(4, None, "A", "B"), leg(4, 1000, "A", "B", tail=None),
        leg(4, 1000, "A", "B", late=7, arrived=-5, airline=None),  # 119 minutes after the flight from D to A
        leg(4, 1100, "B", "A", late=7, airline=None),  # the previous one was early
    ))
    assert {tuple(r) for r in found.collect()} == {("AA", 1, 0, 30, 25), ("BB", 2, 1, 9, 0), (None, 2, 0, 0, 0)}


def test_rankings_cover_exactly_their_days(spark):
    rows = [leg(1, 1, "A", "B"), leg(1, 2, "A", "B"), leg(2, 1, "A", "C"), leg(3, 1, "B", "C"), leg(4, 1, "A", "D", late=1)]
    found = recent_rankings(flights(spark, *rows), days=2, n=1).where("report = 'top_destination_airport'")
    day = lambda d: dt.date(2023, 1, d)
    assert {tuple(r)[1:] for r in found.collect()} == {
        (day(1), "A", "B", 2, 1), (day(2), "A", "B", 2, 1), (day(3), "A", "C", 1, 1), (day(3), "B", "C", 1, 1),
        (day(4), "B", "C", 1, 1),
    }


def test_windows_are_summed_before_days_are_listed(spark):
    rows = flights(spark, leg(1, 1, "A", "B"), leg(1, 2, "A", "B"), leg(3, 1, "A", "B"), leg(9, 1, "B", "C"))
    found = recent_rankings(rows, days=3, dates=rows.where("day <> 3"))
    routes = found.where("report = 'top_destination_airport'").select("full_date", "key_1", "count")
    assert {tuple(r) for r in routes.collect()} == {(dt.date(2023, 1, 1), "A", 2), (dt.date(2023, 1, 9), "B", 1)}
    # A running total gives each window's sum; only these sums, not each day's flights, are spread over days.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(sequence(") < plan.rindex("Window [")


def test_ranking_changes_between_two_snapshots(spark, tmp_path):
    store, names = SnapshotStore(spark, str(tmp_path / "store")), (golden_airlines(spark), golden_airports(spark))
    first = [leg(1, 1, "A", "B"), leg(1, 2, "A", "B"), leg(1, 3, "A", "C"), leg(1, 3, "", "C", airline=None)]
    second = [leg(3, t, "A", "C") for t in range(2)] + [leg(3, 5, "A", "", airline="")]
    versions = []
    for rows, last in ((first, 4), (second, 9)):
        result = refresh(spark, flights(spark, *rows, leg(last, 1, "A", "Z")).drop("full_date"), *names, store)
        versions.append(store.snapshot(result.version))
    assert {tuple(r) for r in ranking_changes(*versions).collect()} == {
        ("top_destination_airport", "A", "B", 1, 2),
        ("top_destination_airport", "A", "C", 2, 1),
        ("top_destination_airport", "A", "", None, 3),
        ("topAirCarry", "A", "", None, 2),
    }


def test_delays_are_inherited_over_the_end_of_a_week(spark):
    # 4 January 2023 ends a week of the comparison, as do the days before and after in turn here.
    rows = []
    for d in range(1, 29):
        rows.append(leg(d, 2300, "B", "A", late=3, arrived=8, tail="N1"))
        rows += [leg(d, 2300, "B", "A", tail="N2", flight_number=n) for n in "12"]  # the same time twice: left out
    found = inherited_delays(flights(spark, *rows, *[leg(d, 2259, "A", "B", late=5, arrived=6) for d in range(1, 29)]))
    # 28 links within a day inherit 5 or less of 6 minutes; 27 over midnight 5 of 8.
    assert [tuple(r) for r in found.collect()] == [("AA", 55, 0, 28 * 3 + 27 * 5, 0)]


def test_only_flights_with_different_rows_are_compared_in_full(spark):
    from ontime.plans.checks import conflicting_flight_records, possible_conflicts
    from ontime.plans.prepare import with_flight_date

    rows = [leg(d, 900, "A", "B", flight_number=str(n)) for d in range(1, 29) for n in range(20)]
    rows += rows + [leg(3, 900, "A", "B", flight_number="7", late=4), leg(4, 900, "A", "B"), leg(4, 900, "A", "B", tail=None)]
    given = flights(spark, *rows)
    suspects = possible_conflicts(given)
    assert suspects.columns == given.columns
    assert suspects.count() < 10
    found = conflicting_flight_records(with_flight_date(suspects.drop("full_date").distinct()))
    assert {(r.full_date.day, r.flight_number, r.records, *r.differing_columns) for r in found.collect()} == {
        (3, "7", 2, "departure_delay"), (4, None, 2, "tail_number"),
    }
