"""Snapshot publishing: commit by mark, failures, re-runs, empty deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ontime.plans.refresh import next_mark, refresh
from ontime.plans.prepare import Bounds
from ontime.sources.store import SnapshotStore, import_state
from tests.conftest import data_dir
from tests.fixtures import golden_airlines, golden_airports, golden_flights


class Interrupted(RuntimeError):
    pass


def args(spark, store):
    return golden_airlines(spark), golden_airports(spark), store


def airport_state(store):
    return sorted((r.origin_airport or "", r["count"]) for r in store.latest().state("top_airports").collect())


def test_failed_publish_keeps_previous_snapshot_and_retry_completes(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    first = refresh(spark, golden_flights(spark, 13), *args(spark, store), mark_rule="legacy")

    def fail(staged):
        raise Interrupted(staged)

    with pytest.raises(Interrupted):
        refresh(spark, golden_flights(spark, 16), *args(spark, store), mark_rule="legacy", before_commit=fail)
    assert store.latest().version == first.version
    assert store.read_mark() == (dt.date(2015, 1, 4), False)
    refresh(spark, golden_flights(spark, 16), *args(spark, store), mark_rule="legacy")

    clean = SnapshotStore(spark, str(tmp_path / "clean"))
    refresh(spark, golden_flights(spark, 13), *args(spark, clean), mark_rule="legacy")
    refresh(spark, golden_flights(spark, 16), *args(spark, clean), mark_rule="legacy")
    assert airport_state(store) == airport_state(clean)


def test_rerun_of_same_delivery_changes_nothing(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    refresh(spark, golden_flights(spark, 16), *args(spark, store), mark_rule="legacy")
    before, mark = airport_state(store), store.read_mark()
    again = refresh(spark, golden_flights(spark, 16), *args(spark, store), mark_rule="legacy")
    assert (again.clean_flights, again.flown_flights) == (0, 0)
    assert airport_state(store) == before and store.read_mark() == mark


def test_empty_delivery_publishes_nothing(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    result = refresh(spark, golden_flights(spark, 16).where(F.lit(False)), *args(spark, store))
    assert result.version is None and store.latest() is None
    assert store.read_mark() == (dt.date(1, 1, 1), True)


def test_first_two_days_only_gives_empty_reports(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    two_days = golden_flights(spark, 16).where(F.col("day").isin(1, 2))
    refresh(spark, two_days, *args(spark, store), mark_rule="legacy")
    snap = store.latest()
    assert snap.report("top_airports").count() == 0
    assert [tuple(r) for r in snap.report("flights_count").collect()] == [(None,) * 5]


def test_gapless_prefixes_equal_one_refresh(spark, tmp_path):
    stepwise = SnapshotStore(spark, str(tmp_path / "steps"))
    for last in (6, 11, 13, 16):
        refresh(spark, golden_flights(spark, last), *args(spark, stepwise), mark_rule="gapless")
    whole = SnapshotStore(spark, str(tmp_path / "whole"))
    refresh(spark, golden_flights(spark, 16), *args(spark, whole), mark_rule="gapless")
    assert airport_state(stepwise) == airport_state(whole)


def test_next_mark_rules():
    b = Bounds(dt.date(2023, 1, 1), dt.date(2023, 12, 30))
    assert next_mark(b, None, "legacy") == dt.date(2023, 12, 30)
    assert next_mark(b, None, "gapless") == dt.date(2023, 12, 29)
    assert next_mark(b, dt.date(2024, 1, 5), "legacy") == dt.date(2023, 12, 30)
    assert next_mark(b, dt.date(2024, 1, 5), "gapless") == dt.date(2024, 1, 5)
    assert next_mark(Bounds(None, None), dt.date(2024, 1, 5), "gapless") == dt.date(2024, 1, 5)
    with pytest.raises(ValueError):
        next_mark(b, None, "sometimes")


def test_imported_state_keeps_wide_counts(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    snap = import_state(spark, data_dir("odd"), store)
    weekdays = snap.state("top_DayOfWeek")
    assert dict(weekdays.dtypes) == {"day_of_week": "int", "count": "bigint"}
    assert snap.mark == dt.date(2022, 12, 30)
    with pytest.raises(ValueError):
        import_state(spark, data_dir("odd"), store)


def test_late_rows_can_be_kept_in_the_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    refresh(spark, golden_flights(spark, 13), *args(spark, store), mark_rule="legacy")
    second = refresh(spark, golden_flights(spark, 16), *args(spark, store), mark_rule="legacy", keep_late=True)
    late = spark.read.parquet(f"{second.path}/quarantine/late")
    # Everything dated on or before the 4 January mark, repeats included.
    assert late.count() == 13 and late.where(F.col("day") > 4).count() == 0
    assert len(late.columns) == 31
