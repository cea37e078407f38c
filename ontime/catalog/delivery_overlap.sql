WITH dated AS (
    SELECT *,
           CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                THEN CAST(try_strptime(concat(year, '-', month, '-', day), '%Y-%m-%d') AS DATE)
           END AS full_date
    FROM flights_update
),
previous AS (SELECT DISTINCT year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_airport, departure_time, departure_delay, taxi_out, wheels_off, scheduled_time, elapsed_air_time, air_time, air_distance, wheels_on, taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay FROM flights)
SELECT full_date, CAST(count(*) AS BIGINT) AS resent_rows
FROM dated u
WHERE EXISTS (
    SELECT 1 FROM previous p
    WHERE u.year IS NOT DISTINCT FROM p.year
      AND u.month IS NOT DISTINCT FROM p.month
      AND u.day IS NOT DISTINCT FROM p.day
      AND u.day_of_week IS NOT DISTINCT FROM p.day_of_week
      AND u.airline IS NOT DISTINCT FROM p.airline
      AND u.flight_number IS NOT DISTINCT FROM p.flight_number
      AND u.tail_number IS NOT DISTINCT FROM p.tail_number
      AND u.origin_airport IS NOT DISTINCT FROM p.origin_airport
      AND u.destination_airport IS NOT DISTINCT FROM p.destination_airport
      AND u.scheduled_airport IS NOT DISTINCT FROM p.scheduled_airport
      AND u.departure_time IS NOT DISTINCT FROM p.departure_time
      AND u.departure_delay IS NOT DISTINCT FROM p.departure_delay
      AND u.taxi_out IS NOT DISTINCT FROM p.taxi_out
      AND u.wheels_off IS NOT DISTINCT FROM p.wheels_off
      AND u.scheduled_time IS NOT DISTINCT FROM p.scheduled_time
      AND u.elapsed_air_time IS NOT DISTINCT FROM p.elapsed_air_time
      AND u.air_time IS NOT DISTINCT FROM p.air_time
      AND u.air_distance IS NOT DISTINCT FROM p.air_distance
      AND u.wheels_on IS NOT DISTINCT FROM p.wheels_on
      AND u.taxi_in IS NOT DISTINCT FROM p.taxi_in
      AND u.scheduled_arrival IS NOT DISTINCT FROM p.scheduled_arrival
      AND u.arrival_time IS NOT DISTINCT FROM p.arrival_time
      AND u.arrival_delay IS NOT DISTINCT FROM p.arrival_delay
      AND u.diverted IS NOT DISTINCT FROM p.diverted
      AND u.cancelled IS NOT DISTINCT FROM p.cancelled
      AND u.cancellation_reason IS NOT DISTINCT FROM p.cancellation_reason
      AND u.air_system_delay IS NOT DISTINCT FROM p.air_system_delay
      AND u.security_delay IS NOT DISTINCT FROM p.security_delay
      AND u.airline_delay IS NOT DISTINCT FROM p.airline_delay
      AND u.late_aircraft_delay IS NOT DISTINCT FROM p.late_aircraft_delay
      AND u.weather_delay IS NOT DISTINCT FROM p.weather_delay
)
GROUP BY full_date
