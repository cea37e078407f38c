"""Physical plans: pruned scans, pushed filters, broadcast lookups, no Python."""

import pytest

from ontime.catalog import batch
from tests.conftest import data_dir


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_bounds_reads_only_date_parts(spark):
    plan = planned(batch.date_bounds(spark, data_dir("sf0.001")))
    schema = plan[plan.index("ReadSchema: struct<") :].split(">")[0]
    assert schema == "ReadSchema: struct<year:int,month:int,day:int"


def test_selection_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    try:
        plan = planned(batch.select_increment(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters: [") :].split(", ReadSchema")[0]
    for name in ("IsNotNull(origin_airport)", "IsNotNull(destination_airport)", "LessThan(year,", "GreaterThan(year,"):
        assert name in pushed, pushed


def test_reports_broadcast_the_reference_lists(spark):
    assert "BroadcastHashJoin" in executed(batch.top_airports(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in executed(batch.top_airlines(spark, data_dir("sf0.001")))


def test_global_top_n_takes_ordered(spark):
    assert "TakeOrderedAndProject" in planned(batch.top_airports(spark, data_dir("sf0.001")))


def test_clean_flights_shuffle_once_for_the_distinct(spark):
    plan = planned(batch.airport_traffic(spark, data_dir("sf0.001")))
    # One exchange for the whole-row distinct and one for the per-code count.
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "name",
    ["top_airports", "merge_route_state", "flight_quality_report", "delivery_overlap", "monthly_delay_cause_shares"],
)
def test_no_python_in_plans(spark, name):
    plan = planned(getattr(batch, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_the_summary_holds_the_dates_of_its_flights(spark):
    from ontime.plans.prepare import DATE, with_flight_date
    from ontime.plans.states import increment_summary
    from ontime.schemas import FLIGHTS_SCHEMA
    from tests.fixtures import flight_row

    rows = [flight_row(year=2020, month=5, day=d, airline=a) for d, a in ((3, "QQ"), (9, "QQ"), (1, "ZZ"))]
    flights = with_flight_date(spark.createDataFrame(rows, FLIGHTS_SCHEMA))
    summary = increment_summary(flights, DATE)
    found = {(r.airline, r.first_full_date.day, r.last_full_date.day, r.clean_flights) for r in summary.collect()}
    assert found == {("QQ", 3, 9, 2), ("ZZ", 1, 1, 1)}
    assert summary.drop("first_full_date", "last_full_date").columns == increment_summary(flights).columns
