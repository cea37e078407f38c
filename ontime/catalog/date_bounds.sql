WITH dated AS (
    SELECT *,
           CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                THEN CAST(try_strptime(concat(year, '-', month, '-', day), '%Y-%m-%d') AS DATE)
           END AS full_date
    FROM flights
)
SELECT min(full_date) AS min_date, max(full_date) - 1 AS cutoff FROM dated
