"""Small flight tables built in the tests. Codes, names and numbers are made up."""

from __future__ import annotations

import datetime as dt

from ontime.schemas import AIRLINES_SCHEMA, AIRPORTS_SCHEMA, FLIGHT_COLUMN_NAMES, FLIGHTS_SCHEMA

CAUSES = ["air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay", "weather_delay"]

# Sixteen flights of January 2015: flight, day, airline, from, to, departure and
# arrival delay, cancelled, cause minutes. Flight 1 appears twice.
GOLDEN = [
    (1, 1, "AA", "AAA", "BBB", -5, -10, 0, None),
    (1, 1, "AA", "AAA", "BBB", -5, -10, 0, None),
    (2, 1, "AA", "AAA", "BBB", 0, 0, 0, None),
    (3, 1, "BB", "AAA", "CCC", -1, 20, 0, (20, 0, 0, 0, 0)),
    (4, 2, "BB", "AAA", "DDD", -2, -3, 0, None),
    (5, 2, "ZZ", "AAA", "XXX", -3, -1, 0, None),
    (6, 2, "AA", "BBB", "AAA", 60, 70, 0, (10, 5, 25, 20, 10)),
    (7, 3, "BB", "BBB", "CCC", 5, -2, 0, None),
    (8, 3, "AA", "CCC", "AAA", None, None, 1, None),
    (9, 3, "AA", "CCC", "BBB", -4, None, 0, None),
    (10, 3, "AA", "10397", "BBB", -5, -5, 0, None),
    (11, 3, "BB", "BBB", "AAA", 3, 10, 0, None),
    (12, 4, "AA", "AAA", "BBB", -1, -1, 0, None),
    (13, 5, "AA", "AAA", "CCC", -1, -1, 0, None),
    (14, 6, "BB", "AAA", "DDD", -1, -1, 0, None),
    (15, 7, "AA", "BBB", "CCC", -1, -1, 0, None),
    (16, 8, "AA", "BBB", "CCC", -1, -1, 0, None),
]


def flight_row(**values) -> tuple:
    return tuple(values.get(c) for c in FLIGHT_COLUMN_NAMES)


def golden_flights(spark, last_flight: int):
    rows = []
    for flight, day, airline, origin, dest, dep, arr, cancelled, causes in GOLDEN:
        if flight > last_flight:
            continue
        values = dict(
            year=2015,
            month=1,
            day=day,
            day_of_week=dt.date(2015, 1, day).isoweekday(),
            airline=airline,
            flight_number=str(flight),
            origin_airport=origin,
            destination_airport=dest,
            departure_delay=dep,
            arrival_delay=arr,
            cancelled=cancelled,
        )
        if causes:
            values.update(dict(zip(CAUSES, causes)))
        rows.append(flight_row(**values))
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def golden_airports(spark):
    rows = [("AAA", "Alpha"), ("BBB", "Bravo"), ("CCC", "Charlie"), ("DDD", "Delta")]
    return spark.createDataFrame([(c, n, None, None, None, None, None) for c, n in rows], AIRPORTS_SCHEMA)


def golden_airlines(spark):
    return spark.createDataFrame([("AA", "Air A"), ("BB", "Air B")], AIRLINES_SCHEMA)
