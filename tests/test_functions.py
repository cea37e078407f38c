"""Column functions on small rows built in the tests; all values are made up."""

import datetime as dt

from pyspark.sql import functions as F

from ontime.functions import flight_date, percent, positive_flag, positive_part, usable_code


def test_flight_date_rejects_impossible_dates(spark):
    rows = [
        (2023, 2, 30),
        (2023, 13, 1),
        (2023, 4, 31),
        (None, 1, 1),
        (2023, None, 1),
        (2024, 2, 29),
        (2023, 2, 29),
        (2023, 1, 5),
        (2023, 0, 5),
    ]
    df = spark.createDataFrame(rows, "year int, month int, day int")
    got = [r[0] for r in df.select(flight_date()).collect()]
    assert got == [None, None, None, None, None, dt.date(2024, 2, 29), None, dt.date(2023, 1, 5), None]


def test_flight_date_no_error_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(2023, 2, 30), (2023, 3, 1)], "year int, month int, day int")
        assert [r[0] for r in df.select(flight_date()).collect()] == [None, dt.date(2023, 3, 1)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_usable_code(spark):
    codes = ["ABC", "abc", "ABC ", "12345", "0", "", " 12", "12a", None, "١٢٣"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in df.select(usable_code("code")).collect()]
    # Only NULL and codes made purely of ASCII digits are unusable; other digits stay.
    assert got == [True, True, True, False, False, True, True, True, False, True]


def test_percent_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(23, 4000), (1, 3), (5, 0), (None, 10), (7, None)], "a long, b long")
    got = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert got == [0.58, 33.33, None, None, None]


def test_positive_part_and_flag(spark):
    df = spark.createDataFrame([(5,), (0,), (-3,), (None,)], "x int")
    got = df.select(positive_part("x").alias("p"), positive_flag("x").alias("f")).collect()
    assert [(r.p, r.f) for r in got] == [(5, 1), (0, 0), (0, 0), (0, 0)]


def test_functions_stay_in_jvm(spark):
    df = spark.createDataFrame([(2023, 1, 2, "AB")], "year int, month int, day int, code string")
    plan = df.select(flight_date(), usable_code("code"), percent(F.lit(1), F.lit(3)))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text
