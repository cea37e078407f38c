"""The committed mark, and what counts as none; hours of the day."""

import datetime as dt

from ontime.catalog.publishing import read_mark
from ontime.plans.reports import scheduled_hour
from ontime.schemas import MARK_SCHEMA


def test_missing_or_incomplete_marks_mean_a_first_run(spark, tmp_path):
    none = [(dt.date(1, 1, 1), True)]
    assert [tuple(r) for r in read_mark(spark, str(tmp_path)).collect()] == none
    path = tmp_path / "collecting_date.parquet"
    spark.createDataFrame([(dt.date(2022, 1, 1), dt.date(2022, 12, 30))], MARK_SCHEMA).write.parquet(str(path))
    assert [tuple(r) for r in read_mark(spark, str(tmp_path)).collect()] == [(dt.date(2022, 12, 30), False)]
    (path / "_SUCCESS").unlink()
    assert [tuple(r) for r in read_mark(spark, str(tmp_path)).collect()] == none


def test_midnight_is_hour_zero(spark):
    times = spark.createDataFrame([(0,), (59,), (2359,), (2400,), (2460,), (None,)], "scheduled_airport int")
    assert [r[0] for r in times.select(scheduled_hour()).collect()] == [0, 0, 23, 0, None, None]
