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
mark AS (
    SELECT max(right_bound_date) AS m FROM collecting_date
),
tagged AS (
    SELECT *,
           CASE WHEN full_date IS NULL THEN 'invalid_date'
                WHEN full_date <= (SELECT m FROM mark) THEN 'late'
                WHEN full_date >= (SELECT cutoff FROM bounds) THEN 'held_back'
                WHEN NOT (origin_airport IS NOT NULL AND NOT regexp_full_match(origin_airport, '[0-9]+')
      AND destination_airport IS NOT NULL AND NOT regexp_full_match(destination_airport, '[0-9]+')) OR origin_airport IS NULL OR destination_airport IS NULL THEN 'bad_code'
           END AS reason
    FROM dated
),
candidates AS (
    SELECT CAST(count(*) AS BIGINT) AS all_rows,
           CAST((SELECT count(*) FROM (SELECT DISTINCT year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_airport, departure_time, departure_delay, taxi_out, wheels_off, scheduled_time, elapsed_air_time, air_time, air_distance, wheels_on, taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay FROM tagged WHERE reason IS NULL) d) AS BIGINT) AS distinct_rows
    FROM tagged WHERE reason IS NULL
),
counted AS (
    SELECT reason, CAST(count(*) AS BIGINT) AS "rows" FROM tagged WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'clean', distinct_rows FROM candidates
    UNION ALL SELECT 'duplicate', all_rows - distinct_rows FROM candidates
),
reasons(reason) AS (
    VALUES ('invalid_date'), ('late'), ('held_back'), ('bad_code'), ('duplicate'), ('clean')
)
SELECT r.reason, CAST(coalesce(c."rows", 0) AS BIGINT) AS "rows"
FROM reasons r LEFT JOIN counted c ON r.reason = c.reason
