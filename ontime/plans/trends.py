"""Reports over time: current form, delays handed on by aircraft, and what a refresh changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.predicates import flown
from ontime.functions.shares import positive_part
from ontime.plans.prepare import DATE
from ontime.plans.states import flight_measures
from ontime.sources.store import Snapshot

# Which counts make up each ranked report: its name, its key columns and the flights counted.
RANKED = [
    ("top_airports", "origin_airport", None, "flown_flights"),
    ("top_airports", "destination_airport", None, "flown_flights"),
    ("top_airlines", "airline", None, "fully_on_time"),
    ("top_destination_airport", "origin_airport", "destination_airport", "departed_on_time"),
    ("topAirCarry", "origin_airport", "airline", "departed_on_time"),
    ("top_DayOfWeek", "day_of_week", None, "arrived_on_time"),
]
DAY_MINUTES = 24 * 60
# Columns of a clean flight that delays are followed by.
LINKED_COLUMNS = [
    DATE, "tail_number", "scheduled_airport", "cancelled", "airline", "origin_airport", "destination_airport",
    "departure_delay", "arrival_delay", "late_aircraft_delay",
]


def recent_rankings(clean: DataFrame, days: int = 28, n: int = 10, dates: DataFrame | None = None) -> DataFrame:
    """The five ranked reports over the ``days`` up to each date that has a clean flight.

    Returns ``report, full_date, key_1, key_2, count, rank``: entries with a rank
    of at most ``n``, ties kept, and all weekdays. Destinations and carriers are
    ranked within their origin. ``dates`` may give the dates of the clean flights
    as ``full_date``, if they are to be had without finding the clean flights again.

    Flights are summed per day first. A day's sum enters the windows on that day
    and leaves them ``days`` later, so a running total of both gives each window's
    count, which holds until the next change.
    """

    def entry(report: str, key_1: str, key_2: str | None, measure: str):
        second = F.col(key_2) if key_2 else F.lit(None)
        keys = F.col(key_1).cast("string").alias("key_1"), second.cast("string").alias("key_2")
        return F.struct(F.lit(report).alias("report"), *keys, F.col(measure).alias("count"))

    entries = flight_measures(clean, DATE).select(DATE, F.inline(F.array(*[entry(*r) for r in RANKED])))
    keys = ["report", "key_1", "key_2"]
    daily = entries.where("count > 0").groupBy(DATE, *keys).agg(F.sum("count").alias("count"))
    enters = F.struct(F.col(DATE), F.col("count"))
    leaves = F.struct(F.date_add(DATE, days).alias(DATE), (-F.col("count")).alias("count"))
    changes = daily.select(*keys, F.inline(F.array(enters, leaves)))
    so_far = Window.partitionBy(*keys).orderBy(DATE)
    totals = changes.select(*keys, DATE, F.sum("count").over(so_far).alias("count"), F.lead(DATE).over(so_far).alias("next"))
    # Of two changes on one day, which have the same total, only the last holds for a time.
    held = totals.where((F.col("count") > 0) & (F.col("next") > F.col(DATE)))
    spread = held.select(*keys, "count", F.explode(F.sequence(DATE, F.date_sub("next", 1))).alias(DATE))
    counts = spread.join((clean if dates is None else dates).select(DATE).distinct(), DATE)
    per_origin = F.when(F.col("report").isin("top_destination_airport", "topAirCarry"), F.col("key_1"))
    rank = F.rank().over(Window.partitionBy("report", DATE, per_origin).orderBy(F.col("count").desc()))
    ranked = counts.select("report", DATE, "key_1", "key_2", "count", rank.alias("rank"))
    return ranked.where((F.col("rank") <= n) | (F.col("report") == "top_DayOfWeek"))


def inherited_delays(clean: DataFrame) -> DataFrame:
    """Departure delay that carriers' flights take over from their aircraft's previous flight.

    A flight's previous one is the same aircraft's latest earlier scheduled
    departure, at most 24 hours before; the link is broken if it ended at another
    airport. Flights without a tail number or a real clock time don't take part,
    nor do those that share both. Returns for each ``airline`` with a link
    ``linked_flights``, ``broken_links`` and, over the unbroken ones,
    ``inherited_minutes`` (the smaller of the previous arrival's and the own
    departure's delay) and ``reported_minutes`` (late-aircraft minutes stated).

    The flights of one aircraft are compared a week at a time, so a tail number
    that very many rows have is spread over many tasks. A week's flights are joined
    by those of the day before it, which only serve as previous flights.
    """
    time = F.col("scheduled_airport")
    minute = F.unix_date(DATE).cast("long") * DAY_MINUTES + F.floor(time / 100) * 60 + time % 100
    real = (F.col("tail_number") != "") & time.between(0, 2400) & (time % 100 < 60)
    details = ["airline", "origin_airport", "destination_airport", "departure_delay", "arrival_delay", "late_aircraft_delay"]
    flights = clean.where(flown() & real).select("tail_number", minute.alias("minute"), F.struct(*details).alias("flight"))
    own, next_day = (F.floor((F.col("minute") + m) / (7 * DAY_MINUTES)) for m in (0, DAY_MINUTES))
    weeks = flights.select("*", own.alias("own"), F.explode(F.array_distinct(F.array(own, next_day))).alias("week"))
    in_turn = Window.partitionBy("tail_number", "week").orderBy("minute")
    shared = [F.coalesce(near("minute").over(in_turn) == F.col("minute"), F.lit(False)) for near in (F.lag, F.lead)]
    alone = weeks.withColumn("shared", shared[0] | shared[1]).where("NOT shared")
    earlier = F.lag(F.struct("minute", "flight")).over(in_turn)
    links = alone.withColumn("before", earlier).where((F.col("week") == F.col("own")) & (F.col("minute") - F.col("before.minute") <= DAY_MINUTES))
    whole = F.col("before.flight.destination_airport") == F.col("flight.origin_airport")
    arrival, departure = F.col("before.flight.arrival_delay"), F.col("flight.departure_delay")
    inherited = F.when(whole & (arrival > 0) & (departure > 0), F.least(arrival, departure)).otherwise(0)
    reported = F.when(whole, positive_part("flight.late_aircraft_delay")).otherwise(0)
    return links.groupBy(F.col("flight.airline").alias("airline")).agg(
        F.count("*").alias("linked_flights"),
        F.sum(F.when(whole, 0).otherwise(1)).alias("broken_links"),
        F.sum(inherited).alias("inherited_minutes"),
        F.sum(reported).alias("reported_minutes"),
    )


def ranking_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Destinations and carriers whose rank at an origin differs between two published snapshots.

    Returns ``report, origin_airport, code, rank_before, rank_after``, a rank
    being NULL where the report doesn't list the code. NULL is a code of its own.
    """
    codes = {"top_destination_airport": "destination_airport", "topAirCarry": "airline"}
    listed = None
    for name, code in codes.items():
        for snapshot, column in ((before, "rank_before"), (after, "rank_after")):
            ranks = [F.col("rank").alias(c) if c == column else F.lit(None).cast("int").alias(c) for c in ("rank_before", "rank_after")]
            rows = snapshot.report(name).select(F.lit(name).alias("report"), "origin_airport", F.col(code).alias("code"), *ranks)
            listed = rows if listed is None else listed.unionByName(rows)
    both = listed.groupBy("report", "origin_airport", "code").agg(
        F.max("rank_before").alias("rank_before"), F.max("rank_after").alias("rank_after")
    )
    return both.where(~F.col("rank_before").eqNullSafe(F.col("rank_after")))
