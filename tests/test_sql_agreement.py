"""Every job with a SQL statement returns the same rows as DuckDB running it."""

import pytest

from ontime.catalog import batch, publishing, job_sql, sql_names
from ontime.testing import duckdb_rows, multiset_diff
from tests.conftest import data_dir

# Jobs that run several refreshes are checked once, on the smallest tables.
SLOW = {
    "first_run_refresh",
    "incremental_refresh",
    "incremental_refresh_gapless",
    "refresh_rerun_same_input",
    "second_delivery_refresh",
    "second_delivery_refresh_gapless",
    "run_log",
    "late_flight_backfill",
    "ranking_changes",
    "snapshot_publish",
}

CASES = [(name, "sf0.001") for name in sql_names()] + [
    (name, "odd") for name in sql_names() if name not in SLOW
]


@pytest.mark.parametrize("name, scale", CASES)
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    job = getattr(batch, name, None) or getattr(publishing, name)
    df = job(spark, folder)
    got = [tuple(r) for r in df.collect()]
    names, expected = duckdb_rows(folder, job_sql(name))
    assert df.columns == names
    only_spark, only_sql = multiset_diff(got, expected)
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])
