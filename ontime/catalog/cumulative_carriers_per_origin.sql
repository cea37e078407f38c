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
clean AS (
    SELECT DISTINCT year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_airport, departure_time, departure_delay, taxi_out, wheels_off, scheduled_time, elapsed_air_time, air_time, air_distance, wheels_on, taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay, full_date
    FROM dated
    WHERE full_date < (SELECT cutoff FROM bounds)
      AND full_date > (SELECT m FROM mark)
      AND origin_airport IS NOT NULL AND NOT regexp_full_match(origin_airport, '[0-9]+')
      AND destination_airport IS NOT NULL AND NOT regexp_full_match(destination_airport, '[0-9]+')
),
new_counts AS (
    SELECT origin_airport, airline, CAST(count(*) AS BIGINT) AS "count"
    FROM clean
    WHERE cancelled = 0 AND departure_delay <= 0
    GROUP BY origin_airport, airline
),
merged AS (
    SELECT origin_airport, airline, CAST(sum("count") AS BIGINT) AS "count"
    FROM (
        SELECT origin_airport, airline, CAST("count" AS BIGINT) AS "count" FROM agg_carriers
        UNION ALL
        SELECT origin_airport, airline, "count" FROM new_counts
    ) u
    GROUP BY origin_airport, airline
)
SELECT origin_airport, airline, "count", "rank"
FROM (
    SELECT origin_airport, airline, "count",
           CAST(rank() OVER (PARTITION BY origin_airport ORDER BY "count" DESC) AS INTEGER) AS "rank"
    FROM merged
) r
WHERE "rank" <= 10
