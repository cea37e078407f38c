"""The refresh run continuously over a stream of flight rows.

Each micro-batch's new distinct rows (after the stored mark, with usable
codes) are summarised and folded into the store as a new snapshot, with the
seven reports republished. Whole-row repeats are removed over the whole
stream by a streaming aggregate (see
:func:`ontime.streaming.flights.first_sightings`), so a re-sent row counts
once.

A stream delivers each row once, so there is no cutoff and no held-back
day. Rows are late relative to the mark that the store had when the stream
first started; out-of-order rows after it count. The stored mark itself moves
to the latest date counted, so a later batch refresh doesn't count these
flights again. A batch refresh in turn makes all days that it has counted late
for the store's streams, and each micro-batch looks up that date anew.

Each snapshot records the last batch of every stream that feeds the store. A
batch replayed after a failure finds itself recorded: it is run for its state
alone and adds nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontime.functions.predicates import usable_code
from ontime.plans.prepare import DATE, with_flight_date
from ontime.plans.refresh import publish
from ontime.plans.states import increment_summary
from ontime.sources import filesystem
from ontime.sources.store import SnapshotStore
from ontime.streaming.flights import first_sightings, new_rows, prefer_rocksdb


def _stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """The id that Spark gave the stream of this checkpoint; None before its first start."""
    path = f"{checkpoint}/metadata"
    if not filesystem.exists(spark, path):
        return None
    return json.loads(spark.read.text(path).first()[0])["id"]


def start_refresh_stream(
    spark: SparkSession,
    stream: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    n: int = 10,
    order: str = "desc",
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that folds every micro-batch into ``store``."""
    prefer_rocksdb(spark)
    start = store.latest()
    known = start.streams().get(_stream_id(spark, checkpoint)) if start is not None else None
    mark = known["late_until"] if known else start.mark if start is not None else None
    dated = with_flight_date(stream)
    keep = F.col(DATE).isNotNull() & usable_code("origin_airport") & usable_code("destination_airport")
    if mark is not None:
        keep = keep & (F.col(DATE) > F.lit(mark))
    touched = first_sightings(dated.where(keep).drop(DATE))

    def fold(touched_batch: DataFrame, batch_id: int) -> None:
        current = store.latest()
        stream_id = _stream_id(spark, checkpoint)
        done = current.streams().get(stream_id) if current is not None else None
        if done and done["batch_id"] >= batch_id:
            # Spark requires that the batch's state is computed again.
            touched_batch.write.format("noop").mode("overwrite").save()
            return
        late = done["late_until"] if done else mark
        if not done and current is not None and not current.streams():
            late = current.mark  # only batch refreshes have moved it since the stream started
        batch = with_flight_date(new_rows(touched_batch))
        batch = batch if late is None else batch.where(F.col(DATE) > F.lit(late))
        # Only the sums are held for the jobs below; they are far fewer than the flights.
        summary = increment_summary(batch, DATE).persist()
        try:
            first, last = summary.agg(F.min(f"first_{DATE}"), F.max(f"last_{DATE}")).first()
            if first is None:
                return
            left, right = (current.left_bound_date, current.mark) if current is not None else (None, None)
            publish(
                spark,
                store,
                current,
                summary.drop(f"first_{DATE}", f"last_{DATE}"),
                min(first, left or first),
                max(last, right or last),
                airlines,
                airports,
                n,
                order,
                stream=(stream_id, batch_id, late),
            )
        finally:
            summary.unpersist()

    writer = touched.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(fold)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
