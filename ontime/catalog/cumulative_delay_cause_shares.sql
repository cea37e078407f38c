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
),
merged AS (
    SELECT CAST(sum(total_delay) AS BIGINT) AS total_delay,
           CAST(sum(air_system_delay) AS BIGINT) AS air_system_delay,
           CAST(sum(security_delay) AS BIGINT) AS security_delay,
           CAST(sum(airline_delay) AS BIGINT) AS airline_delay,
           CAST(sum(late_aircraft_delay) AS BIGINT) AS late_aircraft_delay,
           CAST(sum(weather_delay) AS BIGINT) AS weather_delay,
           CAST(sum(air_system_delay_cnt) AS BIGINT) AS air_system_delay_cnt,
           CAST(sum(security_delay_cnt) AS BIGINT) AS security_delay_cnt,
           CAST(sum(airline_delay_cnt) AS BIGINT) AS airline_delay_cnt,
           CAST(sum(late_aircraft_delay_cnt) AS BIGINT) AS late_aircraft_delay_cnt,
           CAST(sum(weather_delay_cnt) AS BIGINT) AS weather_delay_cnt
    FROM (
        SELECT CAST(total_delay AS BIGINT) AS total_delay, CAST(air_system_delay AS BIGINT) AS air_system_delay, CAST(security_delay AS BIGINT) AS security_delay, CAST(airline_delay AS BIGINT) AS airline_delay, CAST(late_aircraft_delay AS BIGINT) AS late_aircraft_delay, CAST(weather_delay AS BIGINT) AS weather_delay, CAST(air_system_delay_cnt AS BIGINT) AS air_system_delay_cnt, CAST(security_delay_cnt AS BIGINT) AS security_delay_cnt, CAST(airline_delay_cnt AS BIGINT) AS airline_delay_cnt, CAST(late_aircraft_delay_cnt AS BIGINT) AS late_aircraft_delay_cnt, CAST(weather_delay_cnt AS BIGINT) AS weather_delay_cnt FROM agg_delays
        UNION ALL
        SELECT total_delay, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay, air_system_delay_cnt, security_delay_cnt, airline_delay_cnt, late_aircraft_delay_cnt, weather_delay_cnt FROM new_totals
    ) u
)
SELECT CASE WHEN total_delay = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * air_system_delay / total_delay AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS air_system_delay,
       CASE WHEN total_delay = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * security_delay / total_delay AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS security_delay,
       CASE WHEN total_delay = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * airline_delay / total_delay AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS airline_delay,
       CASE WHEN total_delay = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * late_aircraft_delay / total_delay AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS late_aircraft_delay,
       CASE WHEN total_delay = 0 THEN NULL ELSE CAST(round(CAST(CAST(100 * weather_delay / total_delay AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS weather_delay
FROM merged
