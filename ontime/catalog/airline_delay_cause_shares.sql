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
clean AS (
    SELECT DISTINCT year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_airport, departure_time, departure_delay, taxi_out, wheels_off, scheduled_time, elapsed_air_time, air_time, air_distance, wheels_on, taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay, full_date
    FROM dated
    WHERE full_date < (SELECT cutoff FROM bounds)
      AND origin_airport IS NOT NULL AND NOT regexp_full_match(origin_airport, '[0-9]+')
      AND destination_airport IS NOT NULL AND NOT regexp_full_match(destination_airport, '[0-9]+')
)
SELECT airline,
       CASE WHEN t = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * s_air_system_delay / t AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS air_system_delay,
       CASE WHEN t = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * s_security_delay / t AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS security_delay,
       CASE WHEN t = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * s_airline_delay / t AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS airline_delay,
       CASE WHEN t = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * s_late_aircraft_delay / t AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS late_aircraft_delay,
       CASE WHEN t = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * s_weather_delay / t AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS weather_delay
FROM (
    SELECT airline,
           sum(CASE WHEN arrival_delay > 0 THEN arrival_delay ELSE 0 END) AS t,
           sum(CASE WHEN air_system_delay > 0 THEN air_system_delay ELSE 0 END) AS s_air_system_delay,
           sum(CASE WHEN security_delay > 0 THEN security_delay ELSE 0 END) AS s_security_delay,
           sum(CASE WHEN airline_delay > 0 THEN airline_delay ELSE 0 END) AS s_airline_delay,
           sum(CASE WHEN late_aircraft_delay > 0 THEN late_aircraft_delay ELSE 0 END) AS s_late_aircraft_delay,
           sum(CASE WHEN weather_delay > 0 THEN weather_delay ELSE 0 END) AS s_weather_delay
    FROM clean
    GROUP BY ALL
) g
