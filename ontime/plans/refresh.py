"""The incremental refresh: one delivery into the stored states and reports.

Steps, with the Spark work each costs:

1. Read the current snapshot's mark (a one-row file) and its six states.
2. Compute the delivery's date bounds: one scan of the three date columns.
3. Select and clean the increment, and aggregate it into the increment
   summary (see :mod:`ontime.plans.states`): one scan of the delivery and
   one shuffle of its distinct rows. The summary is written into the new
   version, which cuts the lineage and survives lost executors.
4. Merge the six states (old state UNION ALL new counts, summed per key)
   and write them; derive the seven reports from the states just written.
5. Write the mark last: this commits the version. Append the run log.

A failure before the mark discards the staged version and leaves the
previous snapshot in force; a retry then ends as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions.dates import flight_date
from ontime.functions.packed_rows import PACKED, pack_flight, unpack_flights
from ontime.functions.predicates import usable_code
from ontime.operators.ranking import descending
from ontime.plans import reports, states
from ontime.plans.checks import late_rows
from ontime.plans.prepare import DATE, Bounds, clean_flights, collect_bounds, in_window, with_flight_date
from ontime.schemas import FLIGHT_COLUMN_NAMES
from ontime.sources.csv import write_csv
from ontime.sources.store import (
    REPORT_DIR,
    STATE_DIR,
    STREAMS_DIR,
    STREAMS_SCHEMA,
    Snapshot,
    SnapshotStore,
    StoredTables,
)

MARK_RULES = ("legacy", "gapless")

SUMMARY_DIR = "increment_summary"
WITHDRAWN_DIR = "withdrawn_summary"
LATE_DIR = "quarantine/late"

# Reports whose row order is part of the result.
SORTED_REPORTS = {"top_airports", "top_airlines", "top_DayOfWeek"}


def next_mark(bounds: Bounds, mark: dt.date | None, rule: str) -> dt.date | None:
    """The mark a refresh stores.

    ``legacy`` stores the cutoff, even when it is earlier than the stored
    mark; as the cutoff day itself was not processed, the next delivery
    skips it. ``gapless`` stores the last day processed (cutoff - 1 day) and
    never moves the mark backwards, so consecutive deliveries lose no day.
    """
    if rule not in MARK_RULES:
        raise ValueError(f"mark rule must be one of {MARK_RULES}, got {rule!r}")
    if bounds.cutoff is None:
        return mark
    if rule == "legacy":
        return bounds.cutoff
    last_processed = bounds.cutoff - dt.timedelta(days=1)
    return last_processed if mark is None else max(mark, last_processed)


@dataclass(frozen=True)
class RefreshResult:
    """What a refresh committed (``version`` is None when nothing was published)."""

    version: int | None
    path: str | None
    left_bound_date: dt.date | None
    right_bound_date: dt.date | None
    clean_flights: int
    flown_flights: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = (self.left_bound_date, self.right_bound_date, self.clean_flights, self.flown_flights)
        return spark.createDataFrame(
            [row], "left_bound_date date, right_bound_date date, clean_flights bigint, flown_flights bigint"
        )


def build_reports(
    state: Callable[[str], DataFrame],
    airlines: DataFrame,
    airports: DataFrame,
    n: int,
    order: str,
    names: dict[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """The seven reports, by published name, from a state accessor.

    Each reference list is deduplicated once; ``names`` may
    carry lists already prepared by :func:`prepare_names`.
    """
    names = names or prepare_names(airlines, airports)
    totals = state("flights_count")
    return {
        "top_airports": reports.busiest_airports(state("top_airports"), names["airports"], n, order),
        "top_airlines": reports.punctual_airlines(state("top_airlines"), names["airlines"], n, order),
        "top_destination_airport": reports.destinations_per_origin(state("top_destination_airport"), n, order),
        "topAirCarry": reports.carriers_per_origin(state("topAirCarry"), n, order),
        "top_DayOfWeek": reports.weekday_ranking(state("top_DayOfWeek"), order),
        "flights_count": reports.delay_cause_counts(totals),
        "timeDelay_percentage": reports.delay_cause_shares(totals),
    }


def prepare_names(airlines: DataFrame, airports: DataFrame) -> dict[str, DataFrame]:
    """Both reference lists prepared for lookups: deduplicated, with the columns needed."""
    return {"airlines": reports.airline_names(airlines), "airports": reports.airport_names(airports)}


def _run_all(jobs: dict[str, Callable[[], None]], parallelism: int) -> None:
    """Run independent Spark write jobs from a few driver threads.

    Each write is a small job over a state or report; running them
    concurrently keeps the executors busy instead of waiting on one
    small job at a time.
    """
    if parallelism <= 1:
        for job in jobs.values():
            job()
        return
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(job) for job in jobs.values()]
        for f in futures:
            f.result()


def _collect_into(out: dict, key: str, make: Callable[[], object]) -> Callable[[], None]:
    def job() -> None:
        out[key] = make()

    return job


def publish(
    spark: SparkSession,
    store: SnapshotStore,
    current: Snapshot | StoredTables | None,
    summary: DataFrame,
    left_bound_date: dt.date | None,
    mark: dt.date | None,
    airlines: DataFrame,
    airports: DataFrame,
    n: int = 10,
    order: str = "desc",
    run_date: dt.date | None = None,
    before_commit: Callable[[str], None] | None = None,
    parallelism: int = 8,
    extras: dict[str, DataFrame] | None = None,
    stream: tuple[str, int, dt.date | None] | None = None,
    withdrawn: DataFrame | None = None,
    counted_until: dt.date | None = None,
) -> RefreshResult:
    """Stage and commit a snapshot: ``current`` states plus an increment summary.

    ``stream`` names the stream batch folded in, if it is one; the progress of
    all other streams is carried over from the store's newest snapshot. A
    delivery that counts every day up to ``counted_until`` makes flights of these
    days late for all streams, which would count them again. The flights that
    ``withdrawn`` summarises are taken out of the states.

    Writes the summary, the six merged states, the seven reports and any
    ``extras`` (Parquet) into a new version, then the mark, which commits
    it, then the run-log row. On any failure before the mark the staged
    version is removed and the error re-raised.
    """
    newest = store.latest()
    streams = {k: tuple(r) for k, r in newest.streams().items()} if newest is not None else {}
    if stream is not None:
        streams[stream[0]] = stream
    if counted_until is not None:
        streams = {k: (k, batch, max(late or counted_until, counted_until)) for k, (_, batch, late) in streams.items()}
    extras = dict(extras or {})
    if streams:
        extras[STREAMS_DIR] = spark.createDataFrame(list(streams.values()), STREAMS_SCHEMA).coalesce(1)
    version, path = store.stage()
    try:
        summary_path = f"{path}/{SUMMARY_DIR}"
        summary.write.parquet(summary_path)
        written = spark.read.schema(summary.schema).parquet(summary_path)
        if withdrawn is not None:
            withdrawn.write.parquet(f"{path}/{WITHDRAWN_DIR}")
            withdrawn = spark.read.schema(withdrawn.schema).parquet(f"{path}/{WITHDRAWN_DIR}")

        def write_state(name: str) -> Callable[[], None]:
            spec = states.STATES[name]
            old = current.state(name) if current is not None else None
            return lambda: spec.merge(old, written, withdrawn).write.parquet(f"{path}/{STATE_DIR}/{name}")

        # Independent jobs run together: the six state writes and the
        # run's flight counts. The two reference lists are only planned here.
        found: dict = {}
        jobs = {name: write_state(name) for name in states.STATES}
        jobs["totals"] = _collect_into(
            found,
            "totals",
            lambda: written.agg(
                F.coalesce(F.sum("clean_flights"), F.lit(0)).alias("clean"),
                F.coalesce(F.sum("flown_flights"), F.lit(0)).alias("flown"),
            ).first(),
        )
        jobs["airports"] = _collect_into(found, "airports", lambda: reports.airport_names(airports))
        jobs["airlines"] = _collect_into(found, "airlines", lambda: reports.airline_names(airlines))
        _run_all(jobs, parallelism)

        staged = Snapshot(spark, path, version, None, None)
        names = {"airports": found["airports"], "airlines": found["airlines"]}
        built = build_reports(staged.state, airlines, airports, n, order, names)

        def write_report(name: str, df: DataFrame) -> Callable[[], None]:
            # Sorted reports (at most n rows, or one per weekday) keep their
            # order in one part file. The per-origin reports grow with the
            # number of routes and need no order, so each window partition
            # writes its own part file.
            out = df.coalesce(1) if name in SORTED_REPORTS else df
            return lambda: write_csv(out, f"{path}/{REPORT_DIR}/{name}")

        jobs = {name: write_report(name, df) for name, df in built.items()}
        for name, df in extras.items():
            jobs[name] = (lambda d, nm: lambda: d.write.parquet(f"{path}/{nm}"))(df, name)
        _run_all(jobs, parallelism)

        totals = found["totals"]
        if before_commit is not None:
            before_commit(path)
        store.write_mark(path, left_bound_date, mark)
    except BaseException:
        store.discard(path)
        raise
    store.append_run_log(left_bound_date, mark, run_date)
    return RefreshResult(version, path, left_bound_date, mark, int(totals["clean"]), int(totals["flown"]))


def refresh(
    spark: SparkSession,
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    store: str | SnapshotStore,
    n: int = 10,
    order: str = "desc",
    mark_rule: str = "gapless",
    run_date: dt.date | None = None,
    before_commit: Callable[[str], None] | None = None,
    parallelism: int = 8,
    previous: Snapshot | StoredTables | None = None,
    keep_late: bool = False,
) -> RefreshResult:
    """Fold one flight delivery into the store and publish a new snapshot.

    ``mark_rule`` is ``"gapless"`` (default) or ``"legacy"``; see
    :func:`next_mark`. ``before_commit`` is called with the staged version
    folder once every report and state is written and before the mark is;
    raising from it aborts the run and discards the staged version.
    ``previous`` gives the mark and states to start from when they are not
    the store's newest snapshot (for example tables kept by another system).
    With ``keep_late``, the rows dropped as late (dated on or before the
    mark) are written unchanged into the snapshot's ``quarantine/late``.
    Returns what was committed. A delivery with no valid date publishes
    nothing and keeps the current snapshot.
    """
    descending(order)
    next_mark(Bounds(None, None), None, mark_rule)
    store = store if isinstance(store, SnapshotStore) else SnapshotStore(spark, store)
    current = previous if previous is not None else store.latest()
    mark = current.mark if current is not None else None

    bounds = collect_bounds(flights)
    if bounds.cutoff is None:
        return RefreshResult(None, None, None, None, 0, 0)

    summary = states.increment_summary(clean_flights(flights, mark, bounds.cutoff, states.MEASURED_COLUMNS))
    extras = {LATE_DIR: late_rows(flights, mark).select(*FLIGHT_COLUMN_NAMES)} if keep_late else None
    new_mark = next_mark(bounds, mark, mark_rule)
    return publish(
        spark,
        store,
        current,
        summary,
        bounds.min_date,
        new_mark,
        airlines,
        airports,
        n,
        order,
        run_date,
        before_commit,
        parallelism,
        extras,
        counted_until=new_mark if mark is None or new_mark > mark else None,
    )


def uncounted_flights(deliveries: list[DataFrame], mark_rule: str) -> DataFrame:
    """Flight days of which refreshes of the deliveries, in turn from an empty store, miss flights.

    Returns ``full_date``, ``delivered_flights`` (distinct rows of all
    deliveries with a real date and usable codes), ``counted_flights`` and
    ``uncounted_flights``; days counted in full are absent. All deliveries are
    grouped once, and copies of a row combine before the shuffle.
    """
    mark, tagged = None, []
    for flights in deliveries:
        bounds = collect_bounds(flights)
        usable = with_flight_date(flights).where(
            F.col(DATE).isNotNull() & usable_code("origin_airport") & usable_code("destination_airport")
        )
        counted = F.coalesce(in_window(mark, bounds.cutoff), F.lit(False)).cast("long")
        tagged.append(usable.select(*pack_flight(), counted.alias("counted")))
        mark = next_mark(bounds, mark, mark_rule)
    rows = reduce(DataFrame.unionByName, tagged).groupBy(*PACKED).agg(F.max("counted").alias("counted"))
    days = unpack_flights(rows).groupBy(flight_date().alias(DATE)).agg(
        F.count("*").alias("delivered_flights"), F.sum("counted").alias("counted_flights")
    )
    missed = F.col("delivered_flights") - F.col("counted_flights")
    return days.withColumn("uncounted_flights", missed).where("uncounted_flights > 0")
