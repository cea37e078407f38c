"""Jobs over one delivery: first-run states and reports, merges, checks.

"First run" jobs treat the delivery as the only one: clean flights are those
before the cutoff, with no lower date limit. Merge and cumulative jobs add
the delivery's increment (after the stored mark) to the stored states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators.joins import lookup
from ontime.plans import checks, reports, states, trends
from ontime.plans.prepare import clean_flights, collect_bounds, with_flight_date
from ontime.plans.prepare import select_increment as select_rows
from ontime.plans.prepare import date_bounds as bounds_of
from ontime.plans.refresh import uncounted_flights as count_missed
from ontime.schemas import FLIGHT_COLUMN_NAMES
from ontime.sources.store import given_state
from ontime.sources.tables import mark_of, read_airlines, read_airports, read_flights, read_table


def _airport_names(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airport_names(read_airports(spark, folder))


def _airline_names(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airline_names(read_airlines(spark, folder))


def _first_run_clean(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    flights = read_flights(spark, folder)
    bounds = collect_bounds(flights)
    return clean_flights(flights, None, bounds.cutoff, columns)


def _first_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return states.flight_measures(_first_run_clean(spark, folder, states.MEASURED_COLUMNS))


def _stored_mark(spark: SparkSession, folder: str):
    return mark_of(read_table(spark, folder, "collecting_date"))


def _increment_clean(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    flights = read_flights(spark, folder)
    bounds = collect_bounds(flights)
    return clean_flights(flights, _stored_mark(spark, folder), bounds.cutoff, columns)


def _merged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    summary = states.flight_measures(_increment_clean(spark, folder, states.MEASURED_COLUMNS))
    return states.STATES[name].merge(given_state(spark, folder, name), summary)


# First-run states -----------------------------------------------------------


def airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Flown flights per airport code, once per endpoint."""
    return states.airport_traffic(_first_run_summary(spark, folder))


def airline_on_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fully on-time flown flights per carrier code."""
    return states.airline_on_time(_first_run_summary(spark, folder))


def route_on_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """On-time departures per route."""
    return states.route_on_time(_first_run_summary(spark, folder))


def carrier_on_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """On-time departures per origin and carrier."""
    return states.carrier_on_time(_first_run_summary(spark, folder))


def weekday_on_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """On-time arrivals per supplied weekday."""
    return states.weekday_on_time(_first_run_summary(spark, folder))


def delay_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of positive delay minutes and delayed-flight counts."""
    return states.delay_totals(_first_run_summary(spark, folder))


# First-run reports ------------------------------------------------------------


def top_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Ten busiest airports by flown flights, with names."""
    return reports.busiest_airports(airport_traffic(spark, folder), _airport_names(spark, folder), 10, "desc")


def bottom_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Ten least busy airports by flown flights, with names."""
    return reports.busiest_airports(airport_traffic(spark, folder), _airport_names(spark, folder), 10, "asc")


def top_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most punctual carriers, with names."""
    state = airline_on_time_counts(spark, folder)
    return reports.punctual_airlines(state, _airline_names(spark, folder), 10, "desc")


def bottom_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """Ten least punctual carriers, with names."""
    state = airline_on_time_counts(spark, folder)
    return reports.punctual_airlines(state, _airline_names(spark, folder), 10, "asc")


def top_destinations_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin, the ten destinations with most on-time departures, ties kept."""
    return reports.destinations_per_origin(route_on_time_counts(spark, folder), 10, "desc")


def bottom_destinations_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin, the ten destinations with fewest on-time departures, ties kept."""
    return reports.destinations_per_origin(route_on_time_counts(spark, folder), 10, "asc")


def top_carriers_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin, the ten carriers with most on-time departures, ties kept."""
    return reports.carriers_per_origin(carrier_on_time_counts(spark, folder), 10, "desc")


def bottom_carriers_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin, the ten carriers with fewest on-time departures, ties kept."""
    return reports.carriers_per_origin(carrier_on_time_counts(spark, folder), 10, "asc")


def weekday_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Supplied weekdays sorted by on-time arrivals, most first."""
    return reports.weekday_ranking(weekday_on_time_counts(spark, folder), "desc")


def delay_cause_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: delayed flights per cause."""
    return reports.delay_cause_counts(delay_totals(spark, folder))


def delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    """One row: each cause's share of positive arrival-delay minutes."""
    return reports.delay_cause_shares(delay_totals(spark, folder))


def rank_in_group(spark: SparkSession, folder: str) -> DataFrame:
    """Every route ranked within its origin, no cut."""
    return reports.ranked_destinations(route_on_time_counts(spark, folder), "desc")


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten routes with most on-time departures."""
    return reports.top_routes(route_on_time_counts(spark, folder), 10, "desc")


def airport_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Airport traffic with airport name and city; unknown codes kept."""
    names = _airport_names(spark, folder)
    named = lookup(airport_traffic(spark, folder), names, "origin_airport", "iata_code", ["airport", "city"])
    return named.select("origin_airport", "airport", "city", "count")


def airline_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Airline punctuality counts with carrier names; unknown codes kept."""
    names = _airline_names(spark, folder)
    state = airline_on_time_counts(spark, folder).withColumnRenamed("airline", "code")
    named = lookup(state, names, "code", "iata_code", ["airline_name"])
    return named.select("code", F.col("airline_name").alias("airline"), "count")


def punctuality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean flight with its flown and on-time flags."""
    return reports.punctuality_flags(_first_run_clean(spark, folder, reports.FLAGGED_COLUMNS))


def daily_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, flown and cancelled flights per flight date."""
    return reports.daily_flight_counts(_first_run_clean(spark, folder))


def monthly_delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Delay cause shares per calendar month of the flight date."""
    return reports.monthly_delay_cause_shares(_first_run_clean(spark, folder))


def airline_delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Delay cause shares per carrier code."""
    return reports.airline_delay_cause_shares(_first_run_clean(spark, folder))


def airport_departure_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Flown flights, on-time departures and their percentage per origin."""
    return reports.departure_punctuality(_first_run_clean(spark, folder))


def cancellation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled clean flights per carrier and cancellation reason."""
    return reports.cancellation_reasons(_first_run_clean(spark, folder))


def departure_punctuality_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """On-time departure rate per scheduled departure hour."""
    return reports.departure_punctuality_by_hour(_first_run_clean(spark, folder))


def airline_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellations, punctuality and typical and bad arrival delays per carrier, as rates."""
    return reports.airline_scorecard(_first_run_clean(spark, folder))


def conflicting_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flights reported more than once with different details, and the columns that differ."""
    flights = read_flights(spark, folder)
    cutoff = collect_bounds(flights).cutoff
    suspects = checks.possible_conflicts(select_rows(flights, None, cutoff))
    return checks.conflicting_flight_records(clean_flights(suspects, None, cutoff))


def uncounted_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flight days with flights that neither of two refreshes, ``flights`` then ``flights_update``, counted."""
    deliveries = [read_flights(spark, folder), read_flights(spark, folder, "flights_update")]
    return count_missed(deliveries, "legacy")


def weekday_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Supplied weekdays that differ from the calendar, counted per pair."""
    return checks.weekday_mismatches(read_flights(spark, folder))


# Merges into stored state and cumulative reports ------------------------------


def merge_airport_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stored airport traffic plus the delivery's increment, every key kept."""
    return _merged(spark, folder, "top_airports")


def merge_airline_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stored carrier punctuality plus the delivery's increment, every key kept."""
    return _merged(spark, folder, "top_airlines")


def merge_route_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stored route on-time departures plus the delivery's increment, every key kept."""
    return _merged(spark, folder, "top_destination_airport")


def merge_carrier_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stored origin-and-carrier counts plus the delivery's increment, every key kept."""
    return _merged(spark, folder, "topAirCarry")


def merge_weekday_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stored weekday on-time arrivals plus the delivery's increment (text keys read as integers)."""
    return _merged(spark, folder, "top_DayOfWeek")


def merge_delay_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored one-row delay totals plus the delivery's increment."""
    return _merged(spark, folder, "flights_count")


def cumulative_top_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest airports over all deliveries so far, with names."""
    state = merge_airport_state(spark, folder)
    return reports.busiest_airports(state, _airport_names(spark, folder), 10, "desc")


def cumulative_top_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """Most punctual carriers over all deliveries so far, with names."""
    state = merge_airline_state(spark, folder)
    return reports.punctual_airlines(state, _airline_names(spark, folder), 10, "desc")


def cumulative_destinations_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Top destinations per origin over all deliveries so far, ties kept."""
    return reports.destinations_per_origin(merge_route_state(spark, folder), 10, "desc")


def cumulative_carriers_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Top carriers per origin over all deliveries so far, ties kept."""
    return reports.carriers_per_origin(merge_carrier_state(spark, folder), 10, "desc")


def cumulative_weekday_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays by on-time arrivals over all deliveries so far, sorted."""
    return reports.weekday_ranking(merge_weekday_state(spark, folder), "desc")


def cumulative_delay_cause_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed flights per cause over all deliveries so far."""
    return reports.delay_cause_counts(merge_delay_totals(spark, folder))


def cumulative_delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Cause shares of delay minutes over all deliveries so far."""
    return reports.delay_cause_shares(merge_delay_totals(spark, folder))


# Selection, cleaning and quarantines ------------------------------------------


def flight_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight's date parts and calendar date."""
    return with_flight_date(read_flights(spark, folder)).select("year", "month", "day", "full_date")


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest date and cutoff of the delivery."""
    return bounds_of(read_flights(spark, folder))


def select_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Flights after the stored mark and before the cutoff, with usable codes."""
    flights = read_flights(spark, folder)
    bounds = collect_bounds(flights)
    return select_rows(flights, _stored_mark(spark, folder), bounds.cutoff)


def deduplicate_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The clean flights of the increment: distinct selected rows, 31 columns."""
    return _increment_clean(spark, folder).select(*FLIGHT_COLUMN_NAMES)


def late_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per date dated on or before the stored mark (dropped as late)."""
    return checks.late_flights(read_flights(spark, folder), _stored_mark(spark, folder))


def held_back_days(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per date on or after the cutoff (left for the next delivery)."""
    flights = read_flights(spark, folder)
    return checks.held_back_days(flights, collect_bounds(flights).cutoff)


def valid_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every airport code of the delivery with its usability and row count."""
    return checks.airport_code_usability(read_flights(spark, folder))


def invalid_flight_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose year, month and day form no real date."""
    return checks.invalid_dates(read_flights(spark, folder))


def flight_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row accounted for by the first reason that applies."""
    flights = read_flights(spark, folder)
    return checks.flight_quality_report(flights, _stored_mark(spark, folder), collect_bounds(flights).cutoff)


def deduplicate_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The airport list without whole-row repeats."""
    return reports.distinct_rows(read_airports(spark, folder))


def deduplicate_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """The carrier list without whole-row repeats."""
    return reports.distinct_rows(read_airlines(spark, folder))


def conflicting_dimension_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Reference codes that still have two or more distinct rows."""
    return checks.conflicting_codes(read_airports(spark, folder), read_airlines(spark, folder))


def unknown_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes of clean flights missing from the airport list."""
    return checks.unknown_airport_codes(_first_run_clean(spark, folder), read_airports(spark, folder))


def unknown_airline_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier codes of clean flights missing from the carrier list, NULL included."""
    return checks.unknown_airline_codes(_first_run_clean(spark, folder), read_airlines(spark, folder))


def delivery_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``flights_update`` re-sent unchanged from ``flights``, per date."""
    previous = read_flights(spark, folder)
    update = read_flights(spark, folder, "flights_update")
    return checks.delivery_overlap(previous, update)


def advance_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The mark a refresh of the delivery stores, under the legacy and gapless rules.

    The legacy rule stores the cutoff even when it is earlier than the
    stored mark; the gapless rule stores the last day processed and never
    moves backwards.
    """
    bounds = bounds_of(read_flights(spark, folder))
    mark = _stored_mark(spark, folder)
    gapless = F.date_sub(F.col("cutoff"), 1)
    if mark is not None:
        gapless = F.greatest(F.lit(mark), gapless)
    return bounds.select(
        F.col("min_date").alias("left_bound_date"),
        F.col("cutoff").alias("right_bound_date"),
        gapless.alias("gapless_right_bound_date"),
    )


def rankings_last_28_days(spark: SparkSession, folder: str) -> DataFrame:
    """The five ranked reports over the 28 days up to each flight date."""
    flights = read_flights(spark, folder)
    cutoff = collect_bounds(flights).cutoff
    dates = select_rows(flights, None, cutoff)  # repeats have the same dates
    return trends.recent_rankings(clean_flights(flights, None, cutoff), dates=dates)


def inherited_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Departure delay per carrier that comes from the aircraft's previous flight."""
    return trends.inherited_delays(_first_run_clean(spark, folder, trends.LINKED_COLUMNS))
