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
clean AS (
    SELECT DISTINCT * FROM first_delivery WHERE full_date < (SELECT cutoff FROM first_bounds)
),
entries AS (
    SELECT 'top_airports' AS report, full_date AS d, origin_airport AS key_1, CAST(NULL AS VARCHAR) AS key_2 FROM clean WHERE cancelled = 0
    UNION ALL SELECT 'top_airports', full_date, destination_airport, NULL FROM clean WHERE cancelled = 0
    UNION ALL SELECT 'top_airlines', full_date, airline, NULL FROM clean WHERE cancelled = 0 AND departure_delay <= 0 AND arrival_delay <= 0
    UNION ALL SELECT 'top_destination_airport', full_date, origin_airport, destination_airport FROM clean WHERE cancelled = 0 AND departure_delay <= 0
    UNION ALL SELECT 'topAirCarry', full_date, origin_airport, airline FROM clean WHERE cancelled = 0 AND departure_delay <= 0
    UNION ALL SELECT 'top_DayOfWeek', full_date, CAST(day_of_week AS VARCHAR), NULL FROM clean WHERE cancelled = 0 AND arrival_delay <= 0
),
daily AS (SELECT report, d, key_1, key_2, count(*) AS n FROM entries GROUP BY ALL),
windows AS (
    SELECT report, e.full_date, key_1, key_2, CAST(sum(n) AS BIGINT) AS "count"
    FROM (SELECT DISTINCT full_date FROM clean) e JOIN daily ON d BETWEEN e.full_date - 27 AND e.full_date
    GROUP BY ALL
)
SELECT report, full_date, key_1, key_2, "count",
       CAST(rank() OVER (PARTITION BY report, full_date, CASE WHEN report IN ('top_destination_airport', 'topAirCarry') THEN key_1 END
                         ORDER BY "count" DESC) AS INTEGER) AS rank
FROM windows
QUALIFY rank <= 10 OR report = 'top_DayOfWeek'
