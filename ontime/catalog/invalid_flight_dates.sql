WITH dated AS (
    SELECT *,
           CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                THEN CAST(try_strptime(concat(year, '-', month, '-', day), '%Y-%m-%d') AS DATE)
           END AS full_date
    FROM flights
)
SELECT year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_airport, departure_time, departure_delay, taxi_out, wheels_off, scheduled_time, elapsed_air_time, air_time, air_distance, wheels_on, taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay FROM dated WHERE full_date IS NULL
