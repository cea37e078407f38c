WITH dated AS (
    SELECT *,
           CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                THEN CAST(try_strptime(concat(year, '-', month, '-', day), '%Y-%m-%d') AS DATE)
           END AS full_date
    FROM flights
),
bounds AS (
    SELECT min(full_date) AS min_date, max(full_date) - 1 AS cutoff FROM dated
),
clean1 AS (
    SELECT DISTINCT year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_airport, departure_time, departure_delay, taxi_out, wheels_off, scheduled_time, elapsed_air_time, air_time, air_distance, wheels_on, taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay, full_date
    FROM dated
    WHERE full_date < (SELECT cutoff FROM bounds)
      AND origin_airport IS NOT NULL AND NOT regexp_full_match(origin_airport, '[0-9]+')
      AND destination_airport IS NOT NULL AND NOT regexp_full_match(destination_airport, '[0-9]+')
),
dated2 AS (
    SELECT *,
           CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                THEN CAST(try_strptime(concat(year, '-', month, '-', day), '%Y-%m-%d') AS DATE)
           END AS full_date
    FROM flights_update
),
bounds2 AS (
    SELECT min(full_date) AS min_date, max(full_date) - 1 AS cutoff FROM dated2
),
clean2 AS (
    SELECT DISTINCT year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_airport, departure_time, departure_delay, taxi_out, wheels_off, scheduled_time, elapsed_air_time, air_time, air_distance, wheels_on, taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay, full_date
    FROM dated2
    WHERE full_date < (SELECT cutoff FROM bounds2)
      AND full_date > (SELECT cutoff FROM bounds)
      AND origin_airport IS NOT NULL AND NOT regexp_full_match(origin_airport, '[0-9]+')
      AND destination_airport IS NOT NULL AND NOT regexp_full_match(destination_airport, '[0-9]+')
)
SELECT 1 AS run, b1.min_date AS left_bound_date, b1.cutoff AS right_bound_date,
       (SELECT CAST(count(*) AS BIGINT) FROM clean1) AS clean_flights,
       (SELECT CAST(count(*) FILTER (WHERE cancelled = 0) AS BIGINT) FROM clean1) AS flown_flights
FROM bounds b1
UNION ALL
SELECT 2 AS run, b2.min_date, b2.cutoff,
       (SELECT CAST(count(*) AS BIGINT) FROM clean2),
       (SELECT CAST(count(*) FILTER (WHERE cancelled = 0) AS BIGINT) FROM clean2)
FROM bounds b1, bounds2 b2
