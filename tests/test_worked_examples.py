"""Checks and reports on a few flights whose results were worked out by hand. All flights are made up."""

import datetime as dt

import pytest

from ontime.plans import checks, reports
from ontime.plans.prepare import clean_flights, with_flight_date
from ontime.plans.refresh import uncounted_flights
from ontime.schemas import AIRPORTS_SCHEMA, FLIGHTS_SCHEMA
from ontime.sources.csv import read_csv, write_csv
from tests.fixtures import flight_row


@pytest.fixture()
def flights(spark):
    def build(*changes: dict):
        base = dict(
            year=2015, month=1, day=1, airline="AA", flight_number="1", origin_airport="AAA",
            destination_airport="BBB", scheduled_airport=900, departure_delay=0, arrival_delay=0, cancelled=0,
        )
        return spark.createDataFrame([flight_row(**(base | c)) for c in changes], FLIGHTS_SCHEMA)

    return build


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def day(n: int) -> dt.date:
    return dt.date(2015, 1, n)


def test_airline_scorecard(flights):
    table = flights(
        *[dict(arrival_delay=d) for d in (-5, 0, 10, 100)],
        dict(arrival_delay=None),
        dict(cancelled=1, arrival_delay=500),
        dict(cancelled=None, arrival_delay=-50),
        dict(airline=None, cancelled=1),
    )
    # Five flown flights of seven; two on time, as a missing delay isn't; of four delays two are at most 0.
    assert rows(reports.airline_scorecard(table)) == [
        ("AA", 7, 5, 14.29, 40.0, 0, 100),
        (None, 1, 0, 100.0, None, None, None),
    ]


def test_conflicting_flight_records(flights):
    table = flights(
        dict(tail_number="N1", arrival_delay=5),
        dict(tail_number=None, arrival_delay=7),
        dict(tail_number="N1", arrival_delay=5),
        dict(scheduled_airport=None, weather_delay=1),
        dict(scheduled_airport=None, weather_delay=2),
        dict(flight_number="2"),
    )
    clean = clean_flights(table, None, day(9))
    assert rows(checks.conflicting_flight_records(clean)) == [
        (day(1), "AA", "1", "AAA", "BBB", 900, 2, ["tail_number", "arrival_delay"]),
        (day(1), "AA", "1", "AAA", "BBB", None, 2, ["weather_delay"]),
    ]


def test_uncounted_flights(flights):
    first = flights(*[dict(day=d) for d in (1, 1, 2, 3, 4)])
    late = dict(day=1, flight_number="late")
    second = flights(late, dict(day=1), *[dict(day=d) for d in (3, 4, 5, 6)], dict(day=4, origin_airport="123"), dict(day=31, month=2))
    # The first refresh counts days 1 and 2 and stores day 3 as its mark; the second counts day 4 only.
    assert rows(uncounted_flights([first, second], "legacy")) == [
        (day(1), 2, 1, 1),
        (day(3), 1, 0, 1),
        (day(5), 1, 0, 1),
        (day(6), 1, 0, 1),
    ]
    # With the last processed day as mark, no day between the deliveries is lost.
    assert day(3) not in [r[0] for r in rows(uncounted_flights([first, second], "gapless"))]


def test_delivery_overlap_across_months_and_missing_dates(flights):
    previous = flights(dict(), dict(), dict(month=3), dict(year=None), dict(month=None, day=5), dict(year=2014, month=12))
    update = flights(dict(), dict(), dict(arrival_delay=1), dict(month=2), dict(year=None), dict(year=2014, month=12))
    assert rows(checks.delivery_overlap(previous, update)) == [(None, 1), (dt.date(2014, 12, 1), 1), (day(1), 2)]
    undated = flights(dict(year=None))
    assert rows(checks.delivery_overlap(previous, undated)) == [(None, 1)]


def test_held_back_days(flights):
    table = flights(dict(day=30), dict(day=31), dict(day=31), dict(month=2), dict(month=2, day=30), dict(year=2014, month=12))
    assert rows(checks.held_back_days(table, day(31))) == [(day(31), 2), (dt.date(2015, 2, 1), 1)]


@pytest.mark.parametrize("job", ["overlap", "held_back"])
def test_checks_push_months_to_the_scan(spark, flights, tmp_path, job):
    path = str(tmp_path / "flights")
    flights(dict(), dict(month=2)).write.parquet(path)
    stored = spark.read.parquet(path)
    df = checks.delivery_overlap(stored, flights(dict())) if job == "overlap" else checks.held_back_days(stored, day(31))
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters: [") :].split(", ReadSchema")[0]
    assert "GreaterThan(year,2015)" in pushed and "GreaterThanOrEqual(month,1)" in pushed


def test_quality_report_gives_each_row_its_first_reason(flights):
    table = flights(
        dict(month=2, day=30, origin_airport="1"),
        dict(day=1),
        dict(day=2, origin_airport="1"),
        dict(day=3, origin_airport="1"),
        dict(day=3, destination_airport=None),
        *[dict(day=3)] * 3,
        dict(day=4),
        dict(day=5),
    )
    report = checks.flight_quality_report(table, day(2), day(4))
    expected = [("invalid_date", 1), ("late", 2), ("held_back", 2), ("bad_code", 2), ("duplicate", 2), ("clean", 1)]
    assert [tuple(r) for r in report.collect()] == expected


def test_codes_and_weekdays(spark, flights):
    table = flights(dict(day_of_week=4), dict(day_of_week=5), dict(destination_airport="12"), dict(destination_airport=None))
    assert rows(checks.airport_code_usability(table)) == [("12", False, 1), ("AAA", True, 4), ("BBB", True, 2), (None, False, 1)]
    # 1 January 2015 was a Thursday.
    assert rows(checks.weekday_mismatches(table)) == [(5, 4, 1)]
    known = spark.createDataFrame([("AAA", *[None] * 6), (None, *[None] * 6)], AIRPORTS_SCHEMA)
    assert rows(checks.unknown_airport_codes(table.where("destination_airport = 'BBB'"), known)) == [("BBB", 2)]


def test_hour_and_origin_rates(flights):
    table = with_flight_date(
        flights(
            dict(scheduled_airport=2400), dict(scheduled_airport=5, departure_delay=3), dict(scheduled_airport=1260),
            dict(scheduled_airport=1259, departure_delay=None), dict(cancelled=1),
        )
    )
    assert rows(reports.departure_punctuality_by_hour(table)) == [(0, 2, 1, 50.0), (12, 1, 0, 0.0), (None, 1, 1, 100.0)]
    assert rows(reports.departure_punctuality(table)) == [("AAA", 4, 2, 50.0)]


def test_text_with_line_breaks_survives_a_report(spark, tmp_path):
    out = str(tmp_path / "report")
    table = spark.createDataFrame([("Two\nlines", 1), ("One", 2)], "airport string, count bigint")
    write_csv(table, out)
    assert rows(read_csv(spark, out, "airport string, count bigint", multi_line=True)) == rows(table)
