"""Data-quality checks and quarantines for deliveries and reference lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.dates import flight_date
from ontime.functions.packed_rows import PACKED, flight_key, pack_flight, unpack_flights
from ontime.functions.predicates import usable_code
from ontime.llm.bit_filter import with_possible
from ontime.operators.aggregates import stack_columns
from ontime.plans.prepare import DATE, month_at_least, month_at_most, with_flight_date
from ontime.schemas import FLIGHT_COLUMN_NAMES

# Reasons a delivered row is not counted, in the order they are tested.
QUALITY_REASONS = ["invalid_date", "late", "held_back", "bad_code", "duplicate", "clean"]


def airport_code_usability(flights: DataFrame) -> DataFrame:
    """Per distinct airport code of any row (NULL one value): ``code, valid, rows``.

    ``rows`` counts the row once as origin and once as destination, repeats
    included. Counting is pre-aggregated per executor, so a hub code costs one
    row per partition in the shuffle.
    """
    stacked = stack_columns(flights, ["origin_airport", "destination_airport"], "code")
    counts = stacked.groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("code", usable_code("code").alias("valid"), "rows")


def invalid_dates(flights: DataFrame) -> DataFrame:
    """Every row whose year, month and day form no real date, columns unchanged."""
    return flights.where(flight_date().isNull()).select(*FLIGHT_COLUMN_NAMES)


def rows_per_date(flights: DataFrame, condition) -> DataFrame:
    """``full_date, rows`` for the rows meeting ``condition`` (a predicate on ``full_date``)."""
    dated = with_flight_date(flights)
    return dated.where(condition(F.col(DATE))).groupBy(DATE).agg(F.count(F.lit(1)).alias("rows"))


def late_rows(flights: DataFrame, mark: dt.date | None) -> DataFrame:
    """Rows dated on or before the mark, columns unchanged plus ``full_date``.

    The bound is also stated on ``year`` and ``month`` so the scan skips row
    groups (and year/month folders) that hold only later flights.
    """
    dated = with_flight_date(flights)
    if mark is None:
        return dated.where(F.lit(False))
    return dated.where(month_at_most(mark) & (F.col(DATE) <= F.lit(mark)))


def late_flights(flights: DataFrame, mark: dt.date | None) -> DataFrame:
    """Quarantine summary: rows per date dated on or before the mark."""
    return late_rows(flights, mark).groupBy(DATE).agg(F.count(F.lit(1)).alias("rows"))


def held_back_days(flights: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Rows per date on or after the cutoff: the days left for the next delivery.

    The cutoff is also stated on ``year`` and ``month``, for the scan.
    """
    if cutoff is None:
        return rows_per_date(flights, lambda d: F.lit(False))
    return rows_per_date(flights, lambda d: month_at_least(cutoff) & (d >= F.lit(cutoff)))


def flight_quality_report(
    flights: DataFrame, mark: dt.date | None, cutoff: dt.date | None
) -> DataFrame:
    """Account for every row: ``reason, rows`` for the six reasons, zeros included.

    Each row gets the first reason that applies: invalid date, late (on or
    before the mark), held back (on or after the cutoff), bad airport code,
    then among the rest one ``clean`` row per distinct row and ``duplicate``
    for every extra copy. Rows with an earlier reason have their columns
    blanked before the grouping, so they collapse to one group per reason in
    the map-side aggregate; only candidate rows travel whole.
    """
    d = flight_date()
    late = (d <= F.lit(mark)) if mark is not None else F.lit(False)
    held = (d >= F.lit(cutoff)) if cutoff is not None else F.lit(True)
    codes_ok = usable_code("origin_airport") & usable_code("destination_airport")
    reason = (
        F.when(d.isNull(), "invalid_date")
        .when(late, "late")
        .when(held, "held_back")
        .when(~codes_ok, "bad_code")
    )
    tagged = flights.select(reason.alias("reason"), *FLIGHT_COLUMN_NAMES)
    blanked = tagged.select(
        "reason", *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in FLIGHT_COLUMN_NAMES]
    )
    groups = blanked.groupBy("reason", *FLIGHT_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    per_reason = groups.groupBy("reason").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    # At most five rows. The candidates' row splits into one clean row per
    # distinct row and the extra copies; every other reason keeps its count.
    # One aggregate feeds all six answers, so the flights are scanned once.
    entry = F.struct(F.col("reason").alias("reason"), F.col("rows").cast("long").alias("rows"))
    split = F.array(
        F.struct(F.lit("clean").alias("reason"), F.col("distinct_rows").cast("long").alias("rows")),
        F.struct(
            F.lit("duplicate").alias("reason"), (F.col("rows") - F.col("distinct_rows")).cast("long").alias("rows")
        ),
    )
    observed = per_reason.select(
        F.explode(F.when(F.col("reason").isNull(), split).otherwise(F.array(entry))).alias("r")
    ).select("r.reason", "r.rows")
    spark = flights.sparkSession
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(QUALITY_REASONS)], "reason string, position int")
    report = F.broadcast(reasons).join(observed, "reason", "left")
    return report.orderBy("position").select("reason", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def weekday_mismatches(flights: DataFrame) -> DataFrame:
    """Rows whose supplied weekday disagrees with their date's ISO weekday.

    The weekday ranking trusts the supplied ``day_of_week``; this shows how
    often it differs from the calendar: ``day_of_week`` (supplied),
    ``calendar_day_of_week`` and ``rows``, over rows with a real date and a
    supplied weekday.
    """
    dated = flights.select("day_of_week", flight_date().alias(DATE))
    calendar = (F.weekday(F.col(DATE)) + 1).alias("calendar_day_of_week")
    both = dated.where(F.col(DATE).isNotNull() & F.col("day_of_week").isNotNull()).select("day_of_week", calendar)
    differing = both.where(F.col("day_of_week") != F.col("calendar_day_of_week"))
    return differing.groupBy("day_of_week", "calendar_day_of_week").agg(F.count(F.lit(1)).alias("rows"))


def conflicting_codes(airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Codes with two or more distinct rows in a reference list: ``source, iata_code, variants``.

    Such codes would duplicate report rows in lookups. NULL is a code.
    """

    def conflicts(df: DataFrame, source: str) -> DataFrame:
        per_code = df.distinct().groupBy("iata_code").agg(F.count(F.lit(1)).alias("variants"))
        return per_code.where(F.col("variants") > 1).select(
            F.lit(source).alias("source"), "iata_code", F.col("variants").cast("long")
        )

    return conflicts(airports, "airports").unionByName(conflicts(airlines, "airlines"))


def unknown_airport_codes(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes of clean flights with no airport row: ``code, flights`` (once per endpoint).

    Codes are counted first, so the anti-join sees one row per code.
    """
    stacked = stack_columns(clean, ["origin_airport", "destination_airport"], "code")
    counts = stacked.groupBy("code").agg(F.count(F.lit(1)).alias("flights"))
    known = airports.select("iata_code").distinct()
    return counts.join(known, counts["code"] == known["iata_code"], "left_anti")


def unknown_airline_codes(clean: DataFrame, airlines: DataFrame) -> DataFrame:
    """Carrier codes of clean flights with no carrier row, NULL included: ``airline, flights``."""
    counts = clean.groupBy("airline").agg(F.count(F.lit(1)).alias("flights"))
    known = airlines.select("iata_code").distinct()
    return counts.join(known, counts["airline"] == known["iata_code"], "left_anti")


def delivery_overlap(previous: DataFrame, update: DataFrame) -> DataFrame:
    """Rows of ``update`` equal in all 31 columns to some ``previous`` row, per date.

    Returns ``full_date, resent_rows`` (NULL date a group), copies counted.
    Both deliveries are tagged and grouped together by all 31 columns: a
    group seen in ``previous`` contributes its number of ``update`` copies.
    Grouping treats NULL as equal to NULL, which is the row equality wanted,
    and it is a single shuffle whose map-side combine collapses repeated
    rows, so even a row repeated a third of the table cannot skew it. Equal
    rows are of one month, so the scan of ``previous`` skips the months outside
    the update's (but not rows without a year or month).
    """
    no_month = F.col("year").isNull() | F.col("month").isNull()
    month = F.when(~no_month, F.struct("year", "month"))
    first, last = update.agg(F.min(month), F.max(month)).first()
    months = no_month if first is None else no_month | (month_at_least(first) & month_at_most(last))
    prev = previous.where(months).select(*pack_flight(), F.lit(1).alias("__in_previous"), F.lit(0).alias("__copies"))
    upd = update.select(*pack_flight(), F.lit(0).alias("__in_previous"), F.lit(1).alias("__copies"))
    groups = prev.unionByName(upd).groupBy(*PACKED).agg(
        F.max("__in_previous").alias("__in_previous"), F.sum("__copies").alias("__copies")
    )
    resent = groups.where((F.col("__in_previous") == 1) & (F.col("__copies") > 0))
    dated = unpack_flights(resent).withColumn(DATE, flight_date())
    return dated.groupBy(DATE).agg(F.sum("__copies").cast("long").alias("resent_rows"))


# What tells one scheduled flight from another, beside its date.
FLIGHT_IDENTITY = ["airline", "flight_number", "origin_airport", "destination_airport", "scheduled_airport"]


def possible_conflicts(flights: DataFrame) -> DataFrame:
    """The flights without nearly all that have no other, different row of the same flight; columns unchanged.

    Takes flights with ``full_date``, repeats included. Two numbers for each row
    tell which scheduled flights have different rows, so that only these flights
    need be compared in all columns. A few others stay, by chance.
    """
    names = [part for c in (DATE, *FLIGHT_IDENTITY) for part in (F.col(c), F.col(c).isNull())]
    keyed = flights.withColumn("scheduled_flight", F.xxhash64(*names))
    rows = keyed.select("scheduled_flight", flight_key()[0])
    ends = rows.groupBy("scheduled_flight").agg(F.min("key_1").alias("low"), F.max("key_1").alias("high"))
    return with_possible(keyed, ends.where("low <> high"), "scheduled_flight").where("possible").select(*flights.columns)


def conflicting_flight_records(clean: DataFrame) -> DataFrame:
    """Flights with two or more clean rows: each counts several times in every report.

    Rows are of one flight when date, airline, flight number, both airports and
    the scheduled departure agree, NULL equal to NULL. Returns these,
    ``records`` and ``differing_columns``: the other columns, in source order,
    in which the rows don't all agree; NULL differs from any value.
    """
    others = [c for c in FLIGHT_COLUMN_NAMES if c not in (*FLIGHT_IDENTITY, "year", "month", "day")]
    ranges = [F.struct(F.min(c).alias("low"), F.max(c).alias("high"), F.count(c).alias("known")).alias(c) for c in others]
    flights = clean.groupBy(DATE, *FLIGHT_IDENTITY).agg(F.count("*").alias("records"), *ranges).where("records > 1")
    differs = [
        F.when((F.col(f"{c}.low") != F.col(f"{c}.high")) | F.col(f"{c}.known").between(1, F.col("records") - 1), c)
        for c in others
    ]
    return flights.select(DATE, *FLIGHT_IDENTITY, "records", F.array_compact(F.array(*differs)).alias("differing_columns"))
