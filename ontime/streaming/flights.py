"""Streaming maintenance of flight states.

Rows arrive as files in a folder, in any order and split in any way. A
stream has no cutoff and no held-back days: each row is delivered once, so
it is processed when it arrives. Rows dated on or before the stored mark are
late and go, unchanged, to a quarantine sink.

State jobs remove whole-row repeats over the whole stream with a streaming
aggregate (combined on the map side, so heavily
repeated rows cannot skew it) and fold each batch's first sightings into
the previous result; the aggregate keeps its state in the checkpoint, so a
restarted query resumes without counting a row twice. A row is known there by
a 128-bit hash of all 31 columns, beside the few columns that are counted.
That state grows
with the number of distinct rows, so the jobs select the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``) when the
session has not chosen a provider: it keeps state on the executors' local
disk and in the checkpoint rather than on the heap. A restarted query uses
the provider recorded in its checkpoint.

Results are written by ``foreachBatch`` into a table partitioned by batch id,
overwriting only that batch's partition. A replayed batch rewrites the same
partition from the same predecessor, so the sink is idempotent, and readers
take the newest batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontime.functions.packed_rows import PACKED, flight_key, pack_flight, unpack_flights
from ontime.functions.predicates import arrived_on_time, as_flag, flown, usable_code
from ontime.plans.prepare import DATE, with_flight_date
from ontime.operators.aggregates import positive_totals
from ontime.operators.merge import merge_counts, merge_totals
from ontime.schemas import DELAY_CAUSES, FLIGHT_COLUMN_NAMES, FLIGHTS_SCHEMA

BATCH = "batch_id"

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ROW_COUNT_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

STATE_KINDS = ("airport_traffic", "delay_totals", "weekday_on_time")


def prefer_rocksdb(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already names a provider.

    Unless the session asks for it, the store doesn't count its rows, which takes
    one more look-up for every row written.
    """
    for key, value in ((STATE_STORE_KEY, ROCKSDB_PROVIDER), (ROW_COUNT_KEY, "false")):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def flight_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of flight rows from Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(FLIGHTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _selected(stream: DataFrame, mark: dt.date | None) -> DataFrame:
    """Rows after the mark with a real date and usable airport codes."""
    dated = with_flight_date(stream)
    keep = F.col(DATE).isNotNull() & usable_code("origin_airport") & usable_code("destination_airport")
    if mark is not None:
        keep = keep & (F.col(DATE) > F.lit(mark))
    return dated.where(keep)


def _late(stream: DataFrame, mark: dt.date | None) -> DataFrame:
    dated = with_flight_date(stream)
    if mark is None:
        return dated.where(F.lit(False)).select(*FLIGHT_COLUMN_NAMES)
    return dated.where(F.col(DATE) <= F.lit(mark)).select(*FLIGHT_COLUMN_NAMES)


def first_sightings(selected: DataFrame, *event_time: str, counted: list[str] | None = None) -> DataFrame:
    """Whole-row deduplication over the whole stream, as a streaming aggregate.

    Rows are grouped by all 31 columns, packed so that the state
    stays small; or, where only the columns ``counted`` are needed later, by
    these and a hash of all 31, which is smaller still. The state holds the
    timestamp of the first and of the latest micro-batch that carried each row
    (``current_timestamp()`` is fixed per micro-batch and restored when a
    batch is replayed). Run in update mode, a batch outputs the rows it
    touched; those whose two timestamps are equal arrived for the first
    time. Unlike ``dropDuplicates``, an aggregate is combined on the map
    side, so a row repeated a third of the stream meets its copies on its
    own executor before the shuffle. With a watermarked ``event_time``
    column, rows behind the watermark leave the state.
    """
    row = pack_flight() if counted is None else [*flight_key(), *counted]
    stamped = selected.select(*event_time, *row, F.current_timestamp().alias("seen_at"))
    return stamped.groupBy(*[c for c in stamped.columns if c != "seen_at"]).agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
    )


def _new(touched: DataFrame) -> DataFrame:
    return touched.where(F.col("first_seen") == F.col("last_seen"))


def new_rows(touched: DataFrame) -> DataFrame:
    """The whole rows of an update-mode batch of :func:`first_sightings` seen for the first time."""
    return unpack_flights(_new(touched).select(*PACKED))


def counted_rows(selected: DataFrame, kind: str) -> DataFrame:
    """The selected rows that one state counts; no other row needs to be remembered."""
    if kind == "airport_traffic":
        return selected.where(as_flag(flown()))
    if kind == "weekday_on_time":
        return selected.where(as_flag(arrived_on_time()))
    return selected


def state_increment(rows: DataFrame, kind: str) -> DataFrame:
    """One state's counts over a static set of distinct :func:`counted_rows`."""
    if kind == "airport_traffic":
        endpoints = rows.select(
            F.explode(F.array("origin_airport", "destination_airport")).alias("origin_airport")
        )
        return endpoints.groupBy("origin_airport").agg(F.count(F.lit(1)).alias("count"))
    if kind == "weekday_on_time":
        return rows.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("count"))
    if kind == "delay_totals":
        sums = [("total_delay", "arrival_delay"), *[(c, c) for c in DELAY_CAUSES]]
        counts = [(f"{c}_cnt", c) for c in DELAY_CAUSES]
        return positive_totals(rows, sums, counts)
    raise ValueError(f"unknown state {kind!r}; expected one of {STATE_KINDS}")


STATE_KEYS = {"airport_traffic": ["origin_airport"], "weekday_on_time": ["day_of_week"], "delay_totals": []}

# Columns that each state's counts are made of.
COUNTED_COLUMNS = {
    "airport_traffic": ["origin_airport", "destination_airport"],
    "weekday_on_time": ["day_of_week"],
    "delay_totals": ["arrival_delay", *DELAY_CAUSES],
}

# Columns of each state's result, as written by the state jobs.
STATE_SCHEMAS = {
    "airport_traffic": "origin_airport string, count bigint",
    "weekday_on_time": "day_of_week int, count bigint",
    "delay_totals": ", ".join(
        f"{c} bigint" for c in ["total_delay", *DELAY_CAUSES, *[f"{c}_cnt" for c in DELAY_CAUSES]]
    ),
}


def _read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """A batch-partitioned sink read with its known columns (no schema inference)."""
    return spark.read.schema(f"{schema}, {BATCH} bigint").parquet(sink)


def _previous_result(spark: SparkSession, sink: str, batch_id: int, schema: str) -> DataFrame | None:
    """The result written by the newest batch before ``batch_id``, if any."""
    from ontime.sources import filesystem

    if not filesystem.exists(spark, sink):
        return None
    batches = [int(name.partition("=")[2]) for name in filesystem.list_dirs(spark, sink) if name.startswith(f"{BATCH}=")]
    before = max((b for b in batches if b < batch_id), default=None)
    return None if before is None else spark.read.schema(schema).parquet(f"{sink}/{BATCH}={before}")


def _state_folder(kind: str, sink: str):
    keys = STATE_KEYS[kind]

    def fold(touched: DataFrame, batch_id: int) -> None:
        spark = touched.sparkSession
        increment = state_increment(_new(touched), kind)
        previous = _previous_result(spark, sink, batch_id, STATE_SCHEMAS[kind])
        if keys:
            merged = merge_counts(previous, increment, keys)
        else:
            merged = merge_totals(previous, increment, list(increment.columns))
        _batch_writer(sink)(merged, batch_id)

    return fold


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(sink)
        )

    return write


def start_state(
    stream: DataFrame,
    mark: dt.date | None,
    kind: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query keeping one state (``airport_traffic``, ``delay_totals`` or
    ``weekday_on_time``) current in ``sink``.

    Each micro-batch counts the rows seen for the first time (see
    :func:`first_sightings`) and adds them to the result of the previous
    batch; the sum is written as this batch's partition. A replayed batch
    recomputes the same partition from the same predecessor.
    """
    if kind not in STATE_KINDS:
        raise ValueError(f"unknown state {kind!r}; expected one of {STATE_KINDS}")
    prefer_rocksdb(stream.sparkSession)
    touched = first_sightings(counted_rows(_selected(stream, mark), kind), counted=COUNTED_COLUMNS[kind])
    writer = touched.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_state_folder(kind, sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_quarantine(
    stream: DataFrame, mark: dt.date | None, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a query appending late rows, unchanged, to the Parquet folder ``sink``.

    The file sink commits each batch once through its log in the checkpoint,
    so a restart does not write a batch twice.
    """
    late = _late(stream, mark)
    writer = late.writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).option("path", sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_daily_windows(
    stream: DataFrame,
    mark: dt.date | None,
    sink: str,
    checkpoint: str,
    watermark: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query counting flown flights per flight day, with a watermark.

    The event time is the flight date. Rows older than the watermark (the
    latest date seen minus ``watermark``) are dropped, and a row seen again
    within it counts once: copies are combined on the map side, as in
    :func:`first_sightings`. Each batch writes the counts that it adds; see
    :func:`read_daily_windows`.
    """
    prefer_rocksdb(stream.sparkSession)
    timed = _selected(stream, mark).withColumn("event_time", F.to_timestamp(F.col(DATE)))
    timed = timed.withColumn("flown", as_flag(flown())).withWatermark("event_time", watermark)
    touched = first_sightings(timed, "event_time", counted=[DATE, "flown"])

    def count(batch: DataFrame, batch_id: int) -> None:
        # Dates come from the rows, since a timestamp's date depends on the time zone.
        added = _new(batch).groupBy(DATE).agg(
            F.count_if("flown").alias("flown_flights"), F.count(F.lit(1)).alias("flights")
        )
        _batch_writer(sink)(added, batch_id)

    writer = touched.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(count)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


@dataclass(frozen=True)
class LatestResult:
    """The newest complete result written by a state query."""

    batch_id: int | None
    frame: DataFrame


def read_latest(spark: SparkSession, sink: str, schema: str) -> LatestResult:
    """The rows of the newest batch partition of a state sink (columns of ``schema``)."""
    from ontime.sources import filesystem

    if not filesystem.exists(spark, sink):
        return LatestResult(None, spark.createDataFrame([], schema))
    table = _read_sink(spark, sink, schema)
    newest = table.agg(F.max(BATCH).alias("b")).first()["b"]
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    return LatestResult(newest, table.where(F.col(BATCH) == F.lit(newest)).select(*columns))


def read_daily_windows(spark: SparkSession, sink: str) -> DataFrame:
    """Per flight date, the flights that all batches of :func:`start_daily_windows` counted."""
    table = _read_sink(spark, sink, f"{DATE} date, flown_flights bigint, flights bigint")
    return table.groupBy(DATE).agg(F.sum("flown_flights").alias("flown_flights"), F.sum("flights").alias("flights"))
