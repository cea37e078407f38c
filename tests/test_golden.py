"""Two refreshes over a sixteen-flight fixture with known answers."""

import datetime as dt

import pytest

from ontime.plans.refresh import refresh
from ontime.sources.store import SnapshotStore
from tests.fixtures import golden_airlines, golden_airports, golden_flights

RUN_DATE = dt.date(2015, 2, 1)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    store = SnapshotStore(spark, str(tmp_path_factory.mktemp("golden") / "store"))
    result = refresh(
        spark,
        golden_flights(spark, 13),
        golden_airlines(spark),
        golden_airports(spark),
        store,
        mark_rule="gapless",
        run_date=RUN_DATE,
    )
    return store, result


def test_first_run_counts(first_run):
    _, result = first_run
    assert (result.clean_flights, result.flown_flights) == (10, 9)
    assert result.left_bound_date == dt.date(2015, 1, 1)
    assert result.right_bound_date == dt.date(2015, 1, 3)


def test_first_run_reports(first_run):
    store, _ = first_run
    snap = store.latest()
    assert rows(snap.report("top_airports")) == [("Alpha", 7), ("Bravo", 6), ("Charlie", 3), ("Delta", 1), (None, 1)]
    assert rows(snap.report("top_airlines")) == [("Air A", 2), ("Air B", 1), (None, 1)]
    assert sorted(rows(snap.report("top_DayOfWeek"))) == [(4, 2), (5, 2), (6, 1)]
    assert [r[1] for r in rows(snap.report("top_DayOfWeek"))] == [2, 2, 1]
    assert rows(snap.report("flights_count")) == [(2, 1, 1, 1, 1)]
    assert rows(snap.report("timeDelay_percentage")) == [(30.0, 5.0, 25.0, 20.0, 10.0)]


def test_first_run_per_origin_with_two(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    refresh(spark, golden_flights(spark, 13), golden_airlines(spark), golden_airports(spark), store, n=2)
    snap = store.latest()
    assert sorted(rows(snap.report("top_destination_airport"))) == [
        ("AAA", "BBB", 2, 1),
        ("AAA", "CCC", 1, 2),
        ("AAA", "DDD", 1, 2),
        ("AAA", "XXX", 1, 2),
        ("CCC", "BBB", 1, 1),
    ]
    assert sorted(rows(snap.report("topAirCarry"))) == [("AAA", "AA", 2, 1), ("AAA", "BB", 2, 1), ("CCC", "AA", 1, 1)]


@pytest.mark.parametrize(
    "rule, marks, airports, airlines",
    [
        (
            "gapless",
            (dt.date(2015, 1, 3), dt.date(2015, 1, 6)),
            [("Alpha", 10), ("Bravo", 7), ("Charlie", 4), ("Delta", 2), (None, 1)],
            [("Air A", 4), ("Air B", 2), (None, 1)],
        ),
        (
            "legacy",
            (dt.date(2015, 1, 4), dt.date(2015, 1, 7)),
            [("Alpha", 9), ("Bravo", 6), ("Charlie", 4), ("Delta", 2), (None, 1)],
            [("Air A", 3), ("Air B", 2), (None, 1)],
        ),
    ],
)
def test_second_run_by_mark_rule(spark, tmp_path, rule, marks, airports, airlines):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    args = (golden_airlines(spark), golden_airports(spark), store)
    first = refresh(spark, golden_flights(spark, 13), *args, mark_rule=rule, run_date=RUN_DATE)
    second = refresh(spark, golden_flights(spark, 16), *args, mark_rule=rule, run_date=RUN_DATE)
    assert (first.right_bound_date, second.right_bound_date) == marks
    snap = store.latest()
    assert rows(snap.report("top_airports")) == airports
    assert rows(snap.report("top_airlines")) == airlines
    log = sorted(rows(store.run_log()))
    assert len(log) == 2 and all(p == RUN_DATE for _, p in log)
