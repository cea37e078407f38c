"""Versioned snapshot store for states, reports and the mark.

Layout of a store folder::

    <store>/v000001/aggoutput/<state>      six state tables (Parquet)
    <store>/v000001/output/<report>        seven reports (CSV with header)
    <store>/v000001/collectingDate         the mark (Parquet), written last
    <store>/meta_info                      run log (CSV, appended)

A refresh writes everything into a new version folder. The version becomes
current only when its mark is complete (its ``_SUCCESS`` file exists), so a
reader sees either the previous snapshot or the whole new one, and a run
that fails before its mark leaves the previous snapshot in force. One
writer per store is assumed.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ontime.operators.merge import merge_counts, merge_totals
from ontime.schemas import DELAY_CAUSES, DELAY_COUNT_COLUMNS, DELAY_TOTAL_COLUMNS, FLIGHTS_SCHEMA, MARK_SCHEMA, RUN_LOG_SCHEMA
from ontime.sources import filesystem
from ontime.sources.csv import read_csv, read_exact_csv, write_csv
from ontime.sources.tables import mark_of, read_table

MARK_DIR = "collectingDate"
STATE_DIR = "aggoutput"
REPORT_DIR = "output"
RUN_LOG_DIR = "meta_info"
_VERSION = re.compile(r"^v(\d{6,})$")

# State tables: published name, key columns with their types.
STATE_KEYS: dict[str, list[tuple[str, str]]] = {
    "top_airports": [("origin_airport", "string")],
    "top_airlines": [("airline", "string")],
    "top_destination_airport": [("origin_airport", "string"), ("destination_airport", "string")],
    "topAirCarry": [("origin_airport", "string"), ("airline", "string")],
    "top_DayOfWeek": [("day_of_week", "int")],
    "flights_count": [],
}

# Report datasets and their CSV schemas, in publishing order.
REPORT_SCHEMAS: dict[str, str] = {
    "top_airports": "airport string, count bigint",
    "top_airlines": "airline string, count bigint",
    "top_destination_airport": "origin_airport string, destination_airport string, count bigint, rank int",
    "topAirCarry": "origin_airport string, airline string, count bigint, rank int",
    "top_DayOfWeek": "day_of_week int, count bigint",
    "flights_count": ", ".join(f"{c} bigint" for c in DELAY_COUNT_COLUMNS),
    "timeDelay_percentage": ", ".join(f"{c} double" for c in DELAY_CAUSES),
}

# Stored state tables of an earlier system, by the state they hold.
GIVEN_STATE_TABLES: dict[str, str] = {
    "top_airports": "agg_airports",
    "top_airlines": "agg_airlines",
    "top_destination_airport": "agg_destinations",
    "topAirCarry": "agg_carriers",
    "top_DayOfWeek": "agg_weekdays",
    "flights_count": "agg_delays",
}


#: Streams that feed the store, one row each; every later snapshot carries them on.
STREAMS_DIR = "streams"
STREAMS_SCHEMA = "stream_id string, batch_id bigint, late_until date"

#: Flights that a version added to days already counted, and the days whose earlier flights they replace, if any.
ADDED_DIR = "amendment/flights"
REPLACED_DIR = "amendment/replaced_days"


def state_schema(name: str) -> str:
    """DDL schema of a stored state table."""
    keys = STATE_KEYS[name]
    if not keys:
        return ", ".join(f"{c} bigint" for c in DELAY_TOTAL_COLUMNS)
    return ", ".join([*(f"{k} {t}" for k, t in keys), "count bigint"])


def conform_state(df: DataFrame, name: str) -> DataFrame:
    """Cast a state table to its stored types: keys as declared, counts 64-bit.

    Weekday keys stored as text ('1' to '7') become integers.
    """
    keys = STATE_KEYS[name]
    if not keys:
        return df.select(*[F.col(c).cast("long").alias(c) for c in DELAY_TOTAL_COLUMNS])
    cols = [F.col(k).try_cast(t).alias(k) if t != "string" else F.col(k).alias(k) for k, t in keys]
    return df.select(*cols, F.col("count").cast("long").alias("count"))


def given_state(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A state read from a folder of ``agg_*`` Parquet tables, in stored types."""
    return conform_state(read_table(spark, folder, GIVEN_STATE_TABLES[name]), name)


class StoredTables:
    """Mark and states kept as ``collecting_date`` and ``agg_*`` tables in a folder.

    Serves as the previous state of a refresh without copying the tables
    into a snapshot store first.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        marks = read_table(spark, folder, "collecting_date")
        row = marks.agg(F.min("left_bound_date").alias("l"), F.max("right_bound_date").alias("r")).first()
        self.left_bound_date = row["l"]
        self.mark = row["r"]
        self._states: dict[str, DataFrame] = {}

    def state(self, name: str) -> DataFrame:
        if name not in self._states:
            self._states[name] = given_state(self.spark, self.folder, name)
        return self._states[name]


@dataclass
class Snapshot:
    """A committed version: its folder, mark and lazily read tables."""

    spark: SparkSession
    path: str
    version: int
    left_bound_date: dt.date | None
    mark: dt.date | None
    _states: dict[str, DataFrame] = field(default_factory=dict)

    def state(self, name: str) -> DataFrame:
        if name not in self._states:
            # The store wrote these tables, so their schema is known and no
            # footer-reading job is needed to infer it.
            reader = self.spark.read.schema(state_schema(name))
            self._states[name] = reader.parquet(f"{self.path}/{STATE_DIR}/{name}")
        return self._states[name]

    def report(self, name: str) -> DataFrame:
        return read_exact_csv(self.spark, f"{self.path}/{REPORT_DIR}/{name}", REPORT_SCHEMAS[name])

    def streams(self) -> dict[str, Row]:
        """By stream id: the last batch folded in, and the date up to which that stream's rows are late."""
        path = f"{self.path}/{STREAMS_DIR}"
        if not filesystem.exists(self.spark, path):
            return {}
        return {r["stream_id"]: r for r in self.spark.read.schema(STREAMS_SCHEMA).parquet(path).collect()}

    def mark_table(self) -> DataFrame:
        return self.spark.read.schema(MARK_SCHEMA).parquet(f"{self.path}/{MARK_DIR}")


class SnapshotStore:
    """Versions of published states, reports and marks under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # reading -----------------------------------------------------------------

    def _versions(self) -> list[int]:
        out = []
        for name in filesystem.list_dirs(self.spark, self.root):
            m = _VERSION.match(name)
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def is_committed(self, version: int) -> bool:
        return filesystem.exists(self.spark, f"{self.version_path(version)}/{MARK_DIR}/_SUCCESS")

    def latest(self) -> Snapshot | None:
        """The newest committed snapshot, or None for an empty store."""
        for version in reversed(self._versions()):
            if self.is_committed(version):
                return self.snapshot(version)
        return None

    def snapshot(self, version: int) -> Snapshot:
        """A committed version."""
        if not self.is_committed(version):
            raise ValueError(f"store {self.root} has no complete version {version}")
        path = self.version_path(version)
        marks = self.spark.read.schema(MARK_SCHEMA).parquet(f"{path}/{MARK_DIR}")
        left, right = marks.agg(F.min("left_bound_date"), F.max("right_bound_date")).first()
        return Snapshot(self.spark, path, version, left, right)

    def read_mark(self) -> tuple[dt.date, bool]:
        """``(mark, first_run)``: the committed mark, or ``(0001-01-01, True)`` if none."""
        snap = self.latest()
        if snap is None or snap.mark is None:
            return dt.date(1, 1, 1), True
        return snap.mark, False

    def amendments(self) -> list[tuple[DataFrame, dt.date | None, dt.date | None]]:
        """Every later change to days already counted, oldest first: the flights added, and the days they replace."""
        out = []
        for version in self._versions():
            path = self.version_path(version)
            if filesystem.exists(self.spark, f"{path}/{ADDED_DIR}") and self.is_committed(version):
                days = self.spark.read.schema(MARK_SCHEMA).parquet(f"{path}/{REPLACED_DIR}").first()
                out.append((self.spark.read.schema(FLIGHTS_SCHEMA).parquet(f"{path}/{ADDED_DIR}"), *days))
        return out

    def run_log(self) -> DataFrame:
        return read_csv(self.spark, f"{self.root}/{RUN_LOG_DIR}", RUN_LOG_SCHEMA)

    # writing -----------------------------------------------------------------

    def stage(self) -> tuple[int, str]:
        """A new version number and its folder, past every existing version."""
        versions = self._versions()
        version = (versions[-1] + 1) if versions else 1
        path = self.version_path(version)
        filesystem.make_dirs(self.spark, path)
        return version, path

    def write_mark(self, path: str, left: dt.date | None, right: dt.date | None) -> None:
        """Write the mark into a staged version: this commits the version."""
        mark = self.spark.createDataFrame([(left, right)], MARK_SCHEMA)
        mark.coalesce(1).write.mode("errorifexists").parquet(f"{path}/{MARK_DIR}")

    def discard(self, path: str) -> None:
        """Remove a staged version this run created and could not commit."""
        filesystem.delete_tree(self.spark, path)

    def append_run_log(self, left: dt.date | None, right: dt.date | None, run_date: dt.date | None) -> DataFrame:
        """Append ``collected = '<left>-<right>'`` and ``processed`` (default today)."""
        processed = F.lit(run_date) if run_date is not None else F.current_date()
        row = self.spark.createDataFrame([(left, right)], MARK_SCHEMA).select(
            F.concat_ws(
                "-",
                F.date_format("left_bound_date", "yyyy-MM-dd"),
                F.date_format("right_bound_date", "yyyy-MM-dd"),
            ).alias("collected"),
            processed.cast("date").alias("processed"),
        )
        write_csv(row.coalesce(1), f"{self.root}/{RUN_LOG_DIR}", mode="append")
        return row


class TextTables:
    """Mark and states kept as comma-separated text with a header, as an earlier program left them.

    ``folder`` holds ``collectingDate`` and ``aggoutput/<state>``, each a folder of
    part files whose columns bind by position. An empty field is NULL and a quoted
    one an empty string; blanks are kept, counts are 64-bit, and the lines of one
    key add up. A line that doesn't fit its types raises an error, so that no
    count is lost unseen. If the mark is missing or wasn't written completely,
    ``mark`` is None and the store counts as empty.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        path = f"{self.folder}/{MARK_DIR}"
        marks = self._read(MARK_DIR, MARK_SCHEMA) if filesystem.is_complete(spark, path) else None
        row = marks.agg(F.min("left_bound_date"), F.max("right_bound_date")).first() if marks is not None else (None, None)
        self.left_bound_date, self.mark = row

    def _read(self, name: str, schema) -> DataFrame:
        return read_exact_csv(self.spark, f"{self.folder}/{name}", schema, mode="FAILFAST")

    def state(self, name: str) -> DataFrame:
        table = self._read(f"{STATE_DIR}/{name}", state_schema(name))
        keys = [k for k, _ in STATE_KEYS[name]]
        return merge_counts(None, table, keys) if keys else merge_totals(None, table, DELAY_TOTAL_COLUMNS)


def import_state(spark: SparkSession, source: str | StoredTables | TextTables, store: SnapshotStore) -> Snapshot | None:
    """Seed an empty store with the mark and six states of an earlier system.

    ``source`` is a folder with the Parquet tables ``collecting_date`` and
    ``agg_*``, or a :class:`TextTables`. The states are copied, in stored types,
    into the store's first version. A source without a mark counts as empty:
    the store then stays empty too, and the next refresh is a first run.
    """
    if store.latest() is not None:
        raise ValueError(f"store {store.root} already holds a snapshot")
    tables = StoredTables(spark, source) if isinstance(source, str) else source
    if tables.mark is None:
        return None
    version, path = store.stage()
    try:
        for name in STATE_KEYS:
            tables.state(name).write.parquet(f"{path}/{STATE_DIR}/{name}")
        store.write_mark(path, tables.left_bound_date, tables.mark)
    except BaseException:
        store.discard(path)
        raise
    return store.latest()


__all__ = [
    "GIVEN_STATE_TABLES",
    "REPORT_SCHEMAS",
    "STATE_KEYS",
    "Snapshot",
    "SnapshotStore",
    "StoredTables",
    "TextTables",
    "conform_state",
    "given_state",
    "import_state",
    "mark_of",
]
