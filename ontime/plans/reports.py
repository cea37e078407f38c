"""Reports: rankings and projections of the state tables, plus flight-level views.

The seven published reports read only state tables, so they cost the same
whatever the size of the flight history: top airports, top airlines, top
destinations and carriers per origin, weekdays, delay cause counts and
delay cause shares. Rankings use counts, not rates; a key with no
qualifying flight is absent rather than zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.predicates import arrived_on_time, as_flag, departed_on_time, flown, fully_on_time
from ontime.functions.shares import percent, positive_part
from ontime.operators.joins import lookup, reference_table
from ontime.operators.ranking import rank_within, sort_by, top_n, top_n_per_group
from ontime.schemas import DELAY_CAUSES, DELAY_COUNT_COLUMNS


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct (NULL equal to NULL), values unchanged."""
    return df.distinct()


def airport_names(airports: DataFrame) -> DataFrame:
    """The airport list prepared for lookups: distinct rows, ``iata_code, airport, city``."""
    return reference_table(airports, "iata_code", ["airport", "city"])


def airline_names(airlines: DataFrame) -> DataFrame:
    """The carrier list prepared for lookups: distinct rows, ``iata_code, airline_name``."""
    return reference_table(airlines.withColumnRenamed("airline", "airline_name"), "iata_code", ["airline_name"])


def busiest_airports(
    airport_state: DataFrame, names: DataFrame, n: int = 10, order: str = "desc"
) -> DataFrame:
    """Top (or bottom) ``n`` airports by flown flights touching them: ``airport, count``.

    ``names`` comes from :func:`airport_names`. An unknown code keeps its own
    row with a NULL name, and a code with two airport rows gives two rows,
    both before the cut. Ties at the cut go to the smaller code, then the
    smaller name.
    """
    named = lookup(airport_state, names, "origin_airport", "iata_code", ["airport"])
    ranked = top_n(named, "count", n, order, tiebreak=["origin_airport", "airport"])
    return ranked.select("airport", "count")


def punctual_airlines(
    airline_state: DataFrame, names: DataFrame, n: int = 10, order: str = "desc"
) -> DataFrame:
    """Top (or bottom) ``n`` carriers by fully on-time flights: ``airline`` (name), ``count``.

    ``names`` comes from :func:`airline_names`. Unknown and NULL codes get a
    NULL name; a code with two names gives two rows with the same count.
    Names are returned as stored.
    """
    named = lookup(
        airline_state.withColumnRenamed("airline", "code"), names, "code", "iata_code", ["airline_name"]
    )
    ranked = top_n(named, "count", n, order, tiebreak=["code", "airline_name"])
    return ranked.select(F.col("airline_name").alias("airline"), "count")


def destinations_per_origin(route_state: DataFrame, n: int = 10, order: str = "desc") -> DataFrame:
    """Per origin, the destinations ranked ``<= n`` by on-time departures, ties kept."""
    ranked = top_n_per_group(route_state, ["origin_airport"], "count", n, order)
    return ranked.select("origin_airport", "destination_airport", "count", "rank")


def carriers_per_origin(carrier_state: DataFrame, n: int = 10, order: str = "desc") -> DataFrame:
    """Per origin, the carriers ranked ``<= n`` by on-time departures, ties kept."""
    ranked = top_n_per_group(carrier_state, ["origin_airport"], "count", n, order)
    return ranked.select("origin_airport", "airline", "count", "rank")


def ranked_destinations(route_state: DataFrame, order: str = "desc") -> DataFrame:
    """Every route with its rank within its origin, no cut."""
    ranked = rank_within(route_state, ["origin_airport"], "count", order)
    return ranked.select("origin_airport", "destination_airport", "count", "rank")


def weekday_ranking(weekday_state: DataFrame, order: str = "desc") -> DataFrame:
    """All weekdays sorted by on-time arrivals; ties by weekday ascending."""
    return sort_by(weekday_state.select("day_of_week", "count"), "count", order, tiebreak=["day_of_week"])


def delay_cause_counts(delay_totals: DataFrame) -> DataFrame:
    """One row: the number of flights with positive minutes per cause."""
    return delay_totals.select(*DELAY_COUNT_COLUMNS)


def delay_cause_shares(delay_totals: DataFrame) -> DataFrame:
    """One row: each cause's minutes as a percentage of positive arrival delay.

    Shares need not total 100, since arrivals can be late with no cause.
    NULL when the total is 0 or NULL.
    """
    return delay_totals.select(*[percent(c, "total_delay").alias(c) for c in DELAY_CAUSES])


def top_routes(route_state: DataFrame, n: int = 10, order: str = "desc") -> DataFrame:
    """Global top ``n`` routes by on-time departures."""
    ranked = top_n(route_state, "count", n, order, tiebreak=["origin_airport", "destination_airport"])
    return ranked.select("origin_airport", "destination_airport", "count")


# Reports over clean flights ------------------------------------------------


FLAGGED_COLUMNS = ["origin_airport", "destination_airport", "airline", "departure_delay", "arrival_delay", "cancelled"]


def punctuality_flags(clean: DataFrame) -> DataFrame:
    """Each clean flight with its flown and on-time flags (NULL operands read false)."""
    return clean.select(
        *FLAGGED_COLUMNS,
        as_flag(flown()).alias("flown"),
        as_flag(fully_on_time()).alias("fully_on_time"),
        as_flag(departed_on_time()).alias("departed_on_time"),
        as_flag(arrived_on_time()).alias("arrived_on_time"),
    )


def daily_flight_counts(clean: DataFrame) -> DataFrame:
    """Per flight date: clean, flown and cancelled flights."""
    return clean.groupBy("full_date").agg(
        F.count(F.lit(1)).alias("clean_flights"),
        F.sum(F.when(as_flag(flown()), 1).otherwise(0)).cast("long").alias("flown_flights"),
        F.sum(F.when(as_flag(F.col("cancelled") == 1), 1).otherwise(0)).cast("long").alias("cancelled_flights"),
    )


def delay_cause_shares_by(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Delay cause shares per group of clean flights, cancelled ones included."""
    sums = clean.groupBy(*keys).agg(
        F.sum(positive_part("arrival_delay")).cast("long").alias("total_delay"),
        *[F.sum(positive_part(c)).cast("long").alias(c) for c in DELAY_CAUSES],
    )
    return sums.select(*keys, *[percent(c, "total_delay").alias(c) for c in DELAY_CAUSES])


def monthly_delay_cause_shares(clean: DataFrame) -> DataFrame:
    """Delay cause shares per calendar month of the flight date."""
    dated = clean.withColumn("year", F.year("full_date")).withColumn("month", F.month("full_date"))
    return delay_cause_shares_by(dated, ["year", "month"])


def airline_delay_cause_shares(clean: DataFrame) -> DataFrame:
    """Delay cause shares per carrier code (NULL a group)."""
    return delay_cause_shares_by(clean, ["airline"])


def departure_punctuality(clean: DataFrame) -> DataFrame:
    """Per origin with a flown flight: flown, on-time departures and their percentage."""
    flown_rows = clean.where(flown())
    counts = flown_rows.groupBy("origin_airport").agg(
        F.count(F.lit(1)).alias("flown"),
        F.sum(F.when(as_flag(F.col("departure_delay") <= 0), 1).otherwise(0)).cast("long").alias("on_time"),
    )
    return counts.select("origin_airport", "flown", "on_time", percent("on_time", "flown").alias("on_time_pct"))


def cancellation_reasons(clean: DataFrame) -> DataFrame:
    """Cancelled clean flights per carrier and cancellation reason (NULLs are groups)."""
    cancelled = clean.where(F.col("cancelled") == 1)
    return cancelled.groupBy("airline", "cancellation_reason").agg(F.count(F.lit(1)).alias("cancelled_flights"))


def scheduled_hour(hhmm: str = "scheduled_airport") -> F.Column:
    """Hour of a clock time given as hhmm (0 to 2400, where 2400 is hour 0); NULL when out of range."""
    t = F.col(hhmm)
    valid = t.between(0, 2400) & ((t % 100) < 60)
    return F.when(valid, (t / 100).cast("int") % 24)


def departure_punctuality_by_hour(clean: DataFrame) -> DataFrame:
    """Per scheduled departure hour: flown flights, on-time departures and their percentage."""
    flown_rows = clean.where(flown()).withColumn("hour", scheduled_hour())
    counts = flown_rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("flown"),
        F.sum(F.when(as_flag(F.col("departure_delay") <= 0), 1).otherwise(0)).cast("long").alias("on_time"),
    )
    return counts.select("hour", "flown", "on_time", percent("on_time", "flown").alias("on_time_pct"))


def airline_scorecard(clean: DataFrame) -> DataFrame:
    """Rates per carrier code (NULL a group), so that carriers of different size compare.

    ``clean_flights``, ``flown_flights``, ``cancelled_pct`` of the clean and
    ``on_time_pct`` of the flown flights (NULL without any), and the median and
    the 90th percentile of the flown flights' arrival delays: the smallest
    delay that at least so many of them don't exceed. Delays are whole minutes,
    so a carrier's percentiles need one counter per occurring minute.
    """
    delay = F.when(flown(), F.col("arrival_delay")).alias("delay")
    flags = clean.select(
        "airline",
        F.when(F.col("cancelled") == 1, 1).otherwise(0).alias("cancelled"),
        as_flag(flown()).cast("int").alias("flown"),
        as_flag(flown() & fully_on_time()).cast("int").alias("on_time"),
        delay,
    )
    totals = flags.groupBy("airline").agg(
        F.count("*").alias("clean_flights"),
        F.sum("flown").alias("flown_flights"),
        F.sum("cancelled").alias("cancelled"),
        F.sum("on_time").alias("on_time"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("int").alias("median_arrival_delay"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY delay)").cast("int").alias("p90_arrival_delay"),
    )
    return totals.select(
        "airline",
        "clean_flights",
        "flown_flights",
        percent("cancelled", "clean_flights").alias("cancelled_pct"),
        percent("on_time", "flown_flights").alias("on_time_pct"),
        "median_arrival_delay",
        "p90_arrival_delay",
    )
