WITH first_delivery AS (
    SELECT year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_airport, departure_time, departure_delay, taxi_out, wheels_off, scheduled_time, elapsed_air_time, air_time, air_distance, wheels_on, taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay,
           CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                THEN CAST(try_strptime(concat(year, '-', month, '-', day), '%Y-%m-%d') AS DATE)
           END AS full_date
    FROM flights
    WHERE origin_airport IS NOT NULL AND NOT regexp_full_match(origin_airport, '[0-9]+')
      AND destination_airport IS NOT NULL AND NOT regexp_full_match(destination_airport, '[0-9]+')
),
first_bounds AS (
    SELECT max(CAST(try_strptime(concat(year, '-', month, '-', day), '%Y-%m-%d') AS DATE)) - 1 AS cutoff
    FROM flights
    WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
),
second_delivery AS (
    SELECT year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_airport, departure_time, departure_delay, taxi_out, wheels_off, scheduled_time, elapsed_air_time, air_time, air_distance, wheels_on, taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay,
           CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                THEN CAST(try_strptime(concat(year, '-', month, '-', day), '%Y-%m-%d') AS DATE)
           END AS full_date
    FROM flights_update
    WHERE origin_airport IS NOT NULL AND NOT regexp_full_match(origin_airport, '[0-9]+')
      AND destination_airport IS NOT NULL AND NOT regexp_full_match(destination_airport, '[0-9]+')
),
second_bounds AS (
    SELECT max(CAST(try_strptime(concat(year, '-', month, '-', day), '%Y-%m-%d') AS DATE)) - 1 AS cutoff
    FROM flights_update
    WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
),
counted AS (
    SELECT DISTINCT *, 1 AS run FROM first_delivery WHERE full_date < (SELECT cutoff FROM first_bounds)
    UNION ALL
    SELECT DISTINCT *, 2 FROM second_delivery
    WHERE full_date < (SELECT cutoff FROM second_bounds) AND full_date > (SELECT cutoff - 1 FROM first_bounds)
),
entries AS (
    SELECT 'top_destination_airport' AS report, origin_airport, destination_airport AS code, run FROM counted
    WHERE cancelled = 0 AND departure_delay <= 0
    UNION ALL
    SELECT 'topAirCarry', origin_airport, airline, run FROM counted WHERE cancelled = 0 AND departure_delay <= 0
),
ranked AS (
    SELECT r.run, report, origin_airport, code,
           rank() OVER (PARTITION BY r.run, report, origin_airport ORDER BY count(*) DESC) AS rank
    FROM entries e JOIN (VALUES (1), (2)) r(run) ON e.run <= r.run
    GROUP BY r.run, report, origin_airport, code
    QUALIFY rank <= 10
)
SELECT report, origin_airport, code, CAST(max(rank) FILTER (run = 1) AS INTEGER) AS rank_before,
       CAST(max(rank) FILTER (run = 2) AS INTEGER) AS rank_after
FROM ranked
GROUP BY report, origin_airport, code
HAVING rank_before IS DISTINCT FROM rank_after
