"""Generated deliveries with odd values against a plain-Python count.

All rows are made up by the generator.
"""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ontime.plans import states
from ontime.plans.prepare import clean_flights, collect_bounds
from ontime.schemas import FLIGHTS_SCHEMA
from tests.fixtures import CAUSES, flight_row

CODES = ["AAA", "BBB", "aaa", "AAA ", "123", "", None]

row_strategy = st.fixed_dictionaries(
    {
        "year": st.sampled_from([2019, 2020, None]),
        "month": st.sampled_from([1, 2, 4, 13, None]),
        "day": st.sampled_from([1, 28, 29, 30, 31, None]),
        "day_of_week": st.sampled_from([1, 5, 7, None]),
        "airline": st.sampled_from(["AA", "BB", " AA", None]),
        "tail_number": st.sampled_from(["N1", "N2"]),
        "origin_airport": st.sampled_from(CODES),
        "destination_airport": st.sampled_from(CODES),
        "departure_delay": st.sampled_from([-5, 0, 5, None]),
        "arrival_delay": st.sampled_from([-5, 0, 20, None]),
        "cancelled": st.sampled_from([0, 0, 1, None]),
        "air_system_delay": st.sampled_from([None, -1, 0, 7]),
        "weather_delay": st.sampled_from([None, 0, 3]),
    }
)


def calendar_date(row):
    try:
        return dt.date(row["year"], row["month"], row["day"])
    except (TypeError, ValueError):
        return None


def usable(code):
    return code is not None and not (code != "" and code.isascii() and code.isdigit())


def brute_force(rows):
    dates = [calendar_date(r) for r in rows]
    valid = [d for d in dates if d is not None]
    if not valid:
        return Counter(), Counter(), None
    cutoff = max(valid) - dt.timedelta(days=1)
    keep = {
        tuple(sorted(r.items(), key=lambda kv: kv[0]))
        for r, d in zip(rows, dates)
        if d is not None and d < cutoff and usable(r["origin_airport"]) and usable(r["destination_airport"])
    }
    clean = [dict(k) for k in keep]
    airports, weekdays = Counter(), Counter()
    totals = None
    for r in clean:
        if r["cancelled"] == 0:
            airports[r["origin_airport"]] += 1
            airports[r["destination_airport"]] += 1
            if r["arrival_delay"] is not None and r["arrival_delay"] <= 0:
                weekdays[r["day_of_week"]] += 1
    if clean:
        def pos(v):
            return v if v is not None and v > 0 else 0

        totals = (
            sum(pos(r["arrival_delay"]) for r in clean),
            sum(pos(r["air_system_delay"]) for r in clean),
            sum(pos(r["weather_delay"]) for r in clean),
            sum(1 for r in clean if pos(r["air_system_delay"]) > 0),
        )
    return airports, weekdays, totals


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=0, max_size=30).flatmap(lambda rows: st.just(rows + rows[: len(rows) // 3])))
def test_first_run_states_match_brute_force(spark, rows):
    for r in rows:
        for c in CAUSES:
            r.setdefault(c, None)
    df = spark.createDataFrame([flight_row(**r) for r in rows], FLIGHTS_SCHEMA)
    bounds = collect_bounds(df)
    measures = states.flight_measures(clean_flights(df, None, bounds.cutoff))
    airports, weekdays, totals = brute_force(rows)
    assert Counter({r.origin_airport: r["count"] for r in states.airport_traffic(measures).collect()}) == airports
    assert Counter({r.day_of_week: r["count"] for r in states.weekday_on_time(measures).collect()}) == weekdays
    row = states.delay_totals(measures).first()
    got = None if row.total_delay is None else (
        row.total_delay, row.air_system_delay, row.weather_delay, row.air_system_delay_cnt
    )
    assert got == totals
