-- Rows of each published dataset: the seven reports, six states and the mark.
SELECT 'output/top_airports' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_counts AS (
        SELECT code AS origin_airport, CAST(count(*) AS BIGINT) AS "count"
        FROM (
            SELECT origin_airport AS code FROM clean WHERE cancelled = 0
            UNION ALL
            SELECT destination_airport FROM clean WHERE cancelled = 0
        ) e
        GROUP BY code
    ),
    airports_d AS (SELECT DISTINCT * FROM airports)
    SELECT a.airport AS airport, s."count" AS "count"
    FROM new_counts s
    LEFT JOIN airports_d a ON s.origin_airport = a.iata_code
    ORDER BY s."count" DESC, s.origin_airport ASC NULLS FIRST, a.airport ASC NULLS FIRST
    LIMIT 10
) AS d
UNION ALL
SELECT 'output/top_airlines' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_counts AS (
        SELECT airline, CAST(count(*) AS BIGINT) AS "count"
        FROM clean
        WHERE cancelled = 0 AND departure_delay <= 0 AND arrival_delay <= 0
        GROUP BY airline
    ),
    airlines_d AS (SELECT DISTINCT * FROM airlines)
    SELECT a.airline AS airline, s."count" AS "count"
    FROM new_counts s
    LEFT JOIN airlines_d a ON s.airline = a.iata_code
    ORDER BY s."count" DESC, s.airline ASC NULLS FIRST, a.airline ASC NULLS FIRST
    LIMIT 10
) AS d
UNION ALL
SELECT 'output/top_destination_airport' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_counts AS (
        SELECT origin_airport, destination_airport, CAST(count(*) AS BIGINT) AS "count"
        FROM clean
        WHERE cancelled = 0 AND departure_delay <= 0
        GROUP BY origin_airport, destination_airport
    )
    SELECT origin_airport, destination_airport, "count", "rank"
    FROM (
        SELECT origin_airport, destination_airport, "count",
               CAST(rank() OVER (PARTITION BY origin_airport ORDER BY "count" DESC) AS INTEGER) AS "rank"
        FROM new_counts
    ) r
    WHERE "rank" <= 10
) AS d
UNION ALL
SELECT 'output/topAirCarry' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_counts AS (
        SELECT origin_airport, airline, CAST(count(*) AS BIGINT) AS "count"
        FROM clean
        WHERE cancelled = 0 AND departure_delay <= 0
        GROUP BY origin_airport, airline
    )
    SELECT origin_airport, airline, "count", "rank"
    FROM (
        SELECT origin_airport, airline, "count",
               CAST(rank() OVER (PARTITION BY origin_airport ORDER BY "count" DESC) AS INTEGER) AS "rank"
        FROM new_counts
    ) r
    WHERE "rank" <= 10
) AS d
UNION ALL
SELECT 'output/top_DayOfWeek' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_counts AS (
        SELECT day_of_week, CAST(count(*) AS BIGINT) AS "count"
        FROM clean
        WHERE cancelled = 0 AND arrival_delay <= 0
        GROUP BY day_of_week
    )
    SELECT day_of_week, "count"
    FROM new_counts
    ORDER BY "count" DESC, day_of_week ASC NULLS FIRST
) AS d
UNION ALL
SELECT 'output/flights_count' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_totals AS (
        SELECT CAST(sum(CASE WHEN arrival_delay > 0 THEN arrival_delay ELSE 0 END) AS BIGINT) AS total_delay,
               CAST(sum(CASE WHEN air_system_delay > 0 THEN air_system_delay ELSE 0 END) AS BIGINT) AS air_system_delay,
               CAST(sum(CASE WHEN security_delay > 0 THEN security_delay ELSE 0 END) AS BIGINT) AS security_delay,
               CAST(sum(CASE WHEN airline_delay > 0 THEN airline_delay ELSE 0 END) AS BIGINT) AS airline_delay,
               CAST(sum(CASE WHEN late_aircraft_delay > 0 THEN late_aircraft_delay ELSE 0 END) AS BIGINT) AS late_aircraft_delay,
               CAST(sum(CASE WHEN weather_delay > 0 THEN weather_delay ELSE 0 END) AS BIGINT) AS weather_delay,
               CAST(sum(CASE WHEN air_system_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS air_system_delay_cnt,
               CAST(sum(CASE WHEN security_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS security_delay_cnt,
               CAST(sum(CASE WHEN airline_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS airline_delay_cnt,
               CAST(sum(CASE WHEN late_aircraft_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS late_aircraft_delay_cnt,
               CAST(sum(CASE WHEN weather_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS weather_delay_cnt
        FROM clean
    )
    SELECT air_system_delay_cnt, security_delay_cnt, airline_delay_cnt, late_aircraft_delay_cnt, weather_delay_cnt
    FROM new_totals
) AS d
UNION ALL
SELECT 'output/timeDelay_percentage' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_totals AS (
        SELECT CAST(sum(CASE WHEN arrival_delay > 0 THEN arrival_delay ELSE 0 END) AS BIGINT) AS total_delay,
               CAST(sum(CASE WHEN air_system_delay > 0 THEN air_system_delay ELSE 0 END) AS BIGINT) AS air_system_delay,
               CAST(sum(CASE WHEN security_delay > 0 THEN security_delay ELSE 0 END) AS BIGINT) AS security_delay,
               CAST(sum(CASE WHEN airline_delay > 0 THEN airline_delay ELSE 0 END) AS BIGINT) AS airline_delay,
               CAST(sum(CASE WHEN late_aircraft_delay > 0 THEN late_aircraft_delay ELSE 0 END) AS BIGINT) AS late_aircraft_delay,
               CAST(sum(CASE WHEN weather_delay > 0 THEN weather_delay ELSE 0 END) AS BIGINT) AS weather_delay,
               CAST(sum(CASE WHEN air_system_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS air_system_delay_cnt,
               CAST(sum(CASE WHEN security_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS security_delay_cnt,
               CAST(sum(CASE WHEN airline_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS airline_delay_cnt,
               CAST(sum(CASE WHEN late_aircraft_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS late_aircraft_delay_cnt,
               CAST(sum(CASE WHEN weather_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS weather_delay_cnt
        FROM clean
    )
    SELECT CASE WHEN total_delay = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * air_system_delay / total_delay AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS air_system_delay,
           CASE WHEN total_delay = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * security_delay / total_delay AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS security_delay,
           CASE WHEN total_delay = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * airline_delay / total_delay AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS airline_delay,
           CASE WHEN total_delay = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * late_aircraft_delay / total_delay AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS late_aircraft_delay,
           CASE WHEN total_delay = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * weather_delay / total_delay AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS weather_delay
    FROM new_totals
) AS d
UNION ALL
SELECT 'aggoutput/top_airports' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_counts AS (
        SELECT code AS origin_airport, CAST(count(*) AS BIGINT) AS "count"
        FROM (
            SELECT origin_airport AS code FROM clean WHERE cancelled = 0
            UNION ALL
            SELECT destination_airport FROM clean WHERE cancelled = 0
        ) e
        GROUP BY code
    )
    SELECT origin_airport, "count" FROM new_counts
) AS d
UNION ALL
SELECT 'aggoutput/top_airlines' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_counts AS (
        SELECT airline, CAST(count(*) AS BIGINT) AS "count"
        FROM clean
        WHERE cancelled = 0 AND departure_delay <= 0 AND arrival_delay <= 0
        GROUP BY airline
    )
    SELECT airline, "count" FROM new_counts
) AS d
UNION ALL
SELECT 'aggoutput/top_destination_airport' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_counts AS (
        SELECT origin_airport, destination_airport, CAST(count(*) AS BIGINT) AS "count"
        FROM clean
        WHERE cancelled = 0 AND departure_delay <= 0
        GROUP BY origin_airport, destination_airport
    )
    SELECT origin_airport, destination_airport, "count" FROM new_counts
) AS d
UNION ALL
SELECT 'aggoutput/topAirCarry' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_counts AS (
        SELECT origin_airport, airline, CAST(count(*) AS BIGINT) AS "count"
        FROM clean
        WHERE cancelled = 0 AND departure_delay <= 0
        GROUP BY origin_airport, airline
    )
    SELECT origin_airport, airline, "count" FROM new_counts
) AS d
UNION ALL
SELECT 'aggoutput/top_DayOfWeek' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_counts AS (
        SELECT day_of_week, CAST(count(*) AS BIGINT) AS "count"
        FROM clean
        WHERE cancelled = 0 AND arrival_delay <= 0
        GROUP BY day_of_week
    )
    SELECT day_of_week, "count" FROM new_counts
) AS d
UNION ALL
SELECT 'aggoutput/flights_count' AS dataset, CAST(count(*) AS BIGINT) AS "rows"
FROM (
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
    ),
    new_totals AS (
        SELECT CAST(sum(CASE WHEN arrival_delay > 0 THEN arrival_delay ELSE 0 END) AS BIGINT) AS total_delay,
               CAST(sum(CASE WHEN air_system_delay > 0 THEN air_system_delay ELSE 0 END) AS BIGINT) AS air_system_delay,
               CAST(sum(CASE WHEN security_delay > 0 THEN security_delay ELSE 0 END) AS BIGINT) AS security_delay,
               CAST(sum(CASE WHEN airline_delay > 0 THEN airline_delay ELSE 0 END) AS BIGINT) AS airline_delay,
               CAST(sum(CASE WHEN late_aircraft_delay > 0 THEN late_aircraft_delay ELSE 0 END) AS BIGINT) AS late_aircraft_delay,
               CAST(sum(CASE WHEN weather_delay > 0 THEN weather_delay ELSE 0 END) AS BIGINT) AS weather_delay,
               CAST(sum(CASE WHEN air_system_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS air_system_delay_cnt,
               CAST(sum(CASE WHEN security_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS security_delay_cnt,
               CAST(sum(CASE WHEN airline_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS airline_delay_cnt,
               CAST(sum(CASE WHEN late_aircraft_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS late_aircraft_delay_cnt,
               CAST(sum(CASE WHEN weather_delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS weather_delay_cnt
        FROM clean
    )
    SELECT * FROM new_totals
) AS d
UNION ALL
SELECT 'collectingDate' AS dataset, CAST(1 AS BIGINT) AS "rows"
