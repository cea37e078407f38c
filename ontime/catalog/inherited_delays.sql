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
timed AS (
    SELECT *, full_date + to_minutes(scheduled_airport // 100 * 60 + scheduled_airport % 100) AS departure
    FROM clean
    WHERE cancelled = 0 AND tail_number <> '' AND scheduled_airport BETWEEN 0 AND 2400 AND scheduled_airport % 100 < 60
),
single AS (SELECT * FROM timed QUALIFY count(*) OVER (PARTITION BY tail_number, departure) = 1),
linked AS (
    SELECT f.airline, p.destination_airport <> f.origin_airport AS broken, f.late_aircraft_delay AS stated,
           CASE WHEN p.arrival_delay > 0 AND f.departure_delay > 0 THEN least(p.arrival_delay, f.departure_delay) ELSE 0 END AS taken
    FROM single f ASOF JOIN single p ON f.tail_number = p.tail_number AND f.departure > p.departure
    WHERE f.departure - p.departure <= INTERVAL 24 HOURS
)
SELECT airline, count(*) AS linked_flights, CAST(count(*) FILTER (broken) AS BIGINT) AS broken_links,
       CAST(sum(CASE WHEN broken THEN 0 ELSE taken END) AS BIGINT) AS inherited_minutes,
       CAST(sum(CASE WHEN NOT broken AND stated > 0 THEN stated ELSE 0 END) AS BIGINT) AS reported_minutes
FROM linked
GROUP BY airline
