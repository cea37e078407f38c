"""Jobs that run the refresh and publish snapshots, and export round trips.

Each job works in a fresh store folder under the session's checkpoint
directory, so its files outlive the DataFrame it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.catalog import batch
from ontime.plans import trends
from ontime.plans.amend import backfill
from ontime.plans.checks import late_rows
from ontime.plans.prepare import collect_bounds, select_increment
from ontime.plans.refresh import refresh
from ontime.plans.states import listed_states
from ontime.schemas import MARK_SCHEMA
from ontime.sources import filesystem
from ontime.sources.csv import read_csv, write_csv
from ontime.sources.store import (
    MARK_DIR,
    REPORT_DIR,
    REPORT_SCHEMAS,
    STATE_DIR,
    STATE_KEYS,
    SnapshotStore,
    StoredTables,
)
from ontime.sources.tables import read_airlines, read_airports, read_flights, read_table
from ontime.sources.workspace import fresh_folder


def _run(spark: SparkSession, folder: str, store: SnapshotStore, delivery: str, rule: str, previous=None):
    return refresh(
        spark,
        read_flights(spark, folder, delivery),
        read_airlines(spark, folder),
        read_airports(spark, folder),
        store,
        n=10,
        order="desc",
        mark_rule=rule,
        previous=previous,
    )


def _from_stored_tables(spark: SparkSession, folder: str, label: str, rule: str):
    """Refresh ``flights`` on top of the folder's stored mark and states into a new store."""
    store = SnapshotStore(spark, fresh_folder(spark, label))
    result = _run(spark, folder, store, "flights", rule, previous=StoredTables(spark, folder))
    return store, result


def first_run_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh an empty store with ``flights``: the committed bounds and flight counts."""
    store = SnapshotStore(spark, fresh_folder(spark, "first-run"))
    return _run(spark, folder, store, "flights", "legacy").to_frame(spark)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored mark and states with ``flights``, storing the cutoff as mark."""
    return _from_stored_tables(spark, folder, "incremental", "legacy")[1].to_frame(spark)


def incremental_refresh_gapless(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`incremental_refresh`, storing the last day processed as mark."""
    return _from_stored_tables(spark, folder, "incremental-gapless", "gapless")[1].to_frame(spark)


def _two_deliveries(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    store = SnapshotStore(spark, fresh_folder(spark, f"two-deliveries-{rule}"))
    first = _run(spark, folder, store, "flights", rule)
    second = _run(spark, folder, store, "flights_update", rule)
    rows = [
        (i, r.left_bound_date, r.right_bound_date, r.clean_flights, r.flown_flights)
        for i, r in ((1, first), (2, second))
    ]
    return spark.createDataFrame(
        rows, "run int, left_bound_date date, right_bound_date date, clean_flights bigint, flown_flights bigint"
    )


def second_delivery_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """``flights`` into an empty store, then ``flights_update`` on top (cutoff as mark)."""
    return _two_deliveries(spark, folder, "legacy")


def second_delivery_refresh_gapless(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`second_delivery_refresh` with the gapless mark: no day is lost."""
    return _two_deliveries(spark, folder, "gapless")


def late_flight_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Both deliveries, then the second one's late flights added: all six states as one list."""
    store = SnapshotStore(spark, fresh_folder(spark, "backfill"))
    flights, update = read_flights(spark, folder), read_flights(spark, folder, "flights_update")
    first = _run(spark, folder, store, "flights", "gapless")
    _run(spark, folder, store, "flights_update", "gapless")
    late = late_rows(update, first.right_bound_date)
    delivered = select_increment(flights, None, collect_bounds(flights).cutoff)
    backfill(spark, late, delivered, read_airlines(spark, folder), read_airports(spark, folder), store)
    return listed_states(store.latest().state)


def ranking_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the second delivery changed in each origin's top ten of destinations and carriers."""
    store = SnapshotStore(spark, fresh_folder(spark, "ranking-changes"))
    first, second = (_run(spark, folder, store, name, "gapless") for name in ("flights", "flights_update"))
    return trends.ranking_changes(store.snapshot(first.version), store.snapshot(second.version))


def refresh_rerun_same_input(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored state twice with the same delivery; the airport state after both.

    The second run's window (old cutoff < date < same cutoff) is empty, so
    it commits a snapshot with unchanged states and mark.
    """
    store, _ = _from_stored_tables(spark, folder, "rerun", "legacy")
    _run(spark, folder, store, "flights", "legacy")
    return store.latest().state("top_airports")


def snapshot_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a first-run snapshot; rows read back from each of its 14 datasets."""
    store = SnapshotStore(spark, fresh_folder(spark, "publish"))
    _run(spark, folder, store, "flights", "legacy")
    snap = store.latest()
    parts: list[DataFrame] = []
    for name in REPORT_SCHEMAS:
        parts.append(snap.report(name).select(F.lit(f"{REPORT_DIR}/{name}").alias("dataset")))
    for name in STATE_KEYS:
        parts.append(snap.state(name).select(F.lit(f"{STATE_DIR}/{name}").alias("dataset")))
    parts.append(snap.mark_table().select(F.lit(MARK_DIR).alias("dataset")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    names = spark.createDataFrame(
        [(f"{REPORT_DIR}/{n}",) for n in REPORT_SCHEMAS]
        + [(f"{STATE_DIR}/{n}",) for n in STATE_KEYS]
        + [(MARK_DIR,)],
        "dataset string",
    )
    counts = union.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(counts, "dataset", "left").select(
        "dataset", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run a first refresh into a new store and return the run-log row it appended."""
    store = SnapshotStore(spark, fresh_folder(spark, "run-log"))
    _run(spark, folder, store, "flights", "legacy")
    return store.run_log()


def read_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The committed mark of the stored state: ``mark, first_run``.

    With no mark row, ``mark`` is 0001-01-01 and ``first_run`` is true, and so
    it is when the table is missing or a failed write left it incomplete.
    """
    path = f"{folder}/collecting_date.parquet"
    if filesystem.is_complete(spark, path):
        marks = read_table(spark, folder, "collecting_date")
    else:
        marks = spark.createDataFrame([], MARK_SCHEMA)
    latest = marks.agg(F.max("right_bound_date").alias("m"))
    return latest.select(
        F.coalesce(F.col("m"), F.lit("0001-01-01").cast("date")).alias("mark"),
        F.col("m").isNull().alias("first_run"),
    )


def report_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top-airports report as CSV with a header and read it back."""
    path = fresh_folder(spark, "report-export") + "/top_airports"
    write_csv(batch.top_airports(spark, folder).coalesce(1), path, mode="overwrite")
    return read_csv(spark, path, REPORT_SCHEMAS["top_airports"], multi_line=True)


def state_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the merged airport state as a table and read it back."""
    path = fresh_folder(spark, "state-roundtrip") + "/top_airports"
    batch.merge_airport_state(spark, folder).write.parquet(path)
    return spark.read.parquet(path)
