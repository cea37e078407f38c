"""Packed flight rows: every value comes back, different rows stay different."""

from collections import Counter

import pytest

from ontime.functions.packed_rows import PACKED, pack_flight, unpack_flights
from ontime.schemas import FLIGHTS_SCHEMA
from tests.fixtures import flight_row


def test_packed_rows_keep_every_value(spark):
    # Made-up texts with the characters that packing itself uses, blanks and NULL.
    texts = [None, "", " ", "A ", "\x1d", "\x1e", "\x1f", "\x1e1", "\x1e\x1f0", "a\x1fb", "a", "é\n"]
    rows = [flight_row(year=2020, tail_number=a, air_time=b, arrival_delay=d) for a in texts for b in texts for d in (None, 0, -(2**31))]
    flights = spark.createDataFrame(rows + rows, FLIGHTS_SCHEMA)
    packed = flights.select(*pack_flight()).distinct()
    back = unpack_flights(packed)
    assert back.dtypes == flights.dtypes
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, flights.distinct().collect()))
    assert packed.count() == len(rows)


def test_the_distinct_and_the_stream_state_group_by_packed_rows(spark):
    from ontime.plans.prepare import clean_flights
    from ontime.streaming.flights import first_sightings
    import datetime as dt

    flights = spark.createDataFrame([flight_row(year=2020)], FLIGHTS_SCHEMA)
    assert first_sightings(flights).columns == [*PACKED, "first_seen", "last_seen"]
    plan = clean_flights(flights, None, dt.date(2021, 1, 1))._jdf.queryExecution().executedPlan().toString()
    exchange = plan[plan.index("Exchange hashpartitioning(") :].split("\n")[0]
    assert "numbers" in exchange and "weather_delay" not in exchange


def test_digests_differ_where_rows_do(spark):
    from ontime.functions.packed_rows import flight_digest

    # Made-up texts with the characters that divide the columns, blanks and NULL.
    texts = [None, "", " ", "\x1d", "\x1e", "\x1f", "\x1e1", "a\x1fb", "a", "1"]
    rows = [flight_row(flight_number=a, tail_number=b, airline=c, year=y) for a in texts for b in texts for c in texts for y in (None, 1)]
    digests = spark.createDataFrame(rows + rows, FLIGHTS_SCHEMA).select(flight_digest().alias("digest"))
    assert digests.distinct().count() == len(rows)
    assert {len(r.digest) for r in digests.limit(5).collect()} == {32}


def test_keys_differ_where_rows_do(spark):
    from ontime.functions.packed_rows import flight_key

    # Made-up texts and numbers that change places with NULL and with each other.
    texts, numbers = [None, "", " ", "a", "ab", "b", "0", "1"], [None, 0, 1, -1, 42]
    rows = [
        flight_row(flight_number=a, tail_number=b, airline=c, year=y, month=m)
        for a in texts for b in texts for c in texts for y in numbers for m in numbers
    ]
    keys = spark.createDataFrame(rows + rows, FLIGHTS_SCHEMA).select(*flight_key())
    assert [keys.distinct().count(), keys.select("key_1").distinct().count()] == [len(rows)] * 2


def test_distinct_rows_with_few_columns_are_told_apart_by_all(spark):
    from ontime.plans.prepare import distinct_flights

    rows = [flight_row(airline="AA", tail_number=t, weather_delay=w) for t in (None, "", "N1") for w in (None, 0, 0)]
    found = distinct_flights(spark.createDataFrame(rows, FLIGHTS_SCHEMA), ["airline", "tail_number"])
    assert Counter(map(tuple, found.collect())) == {("AA", None): 2, ("AA", ""): 2, ("AA", "N1"): 2}


@pytest.mark.parametrize("name", ["punctuality_flags", "inherited_delays", "airport_traffic", "delay_totals"])
def test_reports_shuffle_only_the_columns_they_need(spark, scratch, name):
    from ontime.catalog import batch

    days = [flight_row(year=2023, month=1, day=d, origin_airport="A", destination_airport="B") for d in (1, 9)]
    spark.createDataFrame(days, FLIGHTS_SCHEMA).write.parquet(f"{scratch}/flights.parquet")
    plan = getattr(batch, name)(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning(" in line]
    assert "key_1" in shuffles[-1] and not any("texts" in line or "numbers" in line for line in shuffles)


def test_a_refresh_shuffles_only_what_it_sums(spark, scratch, monkeypatch):
    from ontime.plans import refresh as plans
    from tests.fixtures import golden_airlines, golden_airports, golden_flights

    asked = []
    whole = plans.clean_flights
    monkeypatch.setattr(plans, "clean_flights", lambda *given: asked.append(whole(*given)) or asked[-1])
    result = plans.refresh(spark, golden_flights(spark, 16), golden_airlines(spark), golden_airports(spark), f"{scratch}/store")
    assert "tail_number" not in asked[0].columns and result.clean_flights == 13


def test_a_stream_knows_counted_flights_by_two_numbers(spark):
    from ontime.streaming.flights import first_sightings

    flights = spark.createDataFrame([flight_row(year=2020)], FLIGHTS_SCHEMA)
    known = first_sightings(flights, counted=["day_of_week"]).columns
    assert known == ["key_1", "key_2", "day_of_week", "first_seen", "last_seen"]
