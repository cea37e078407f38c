WITH dated AS (
    SELECT *,
           CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                THEN CAST(try_strptime(concat(year, '-', month, '-', day), '%Y-%m-%d') AS DATE)
           END AS full_date
    FROM flights
)
SELECT day_of_week, CAST(isodow(full_date) AS INTEGER) AS calendar_day_of_week, CAST(count(*) AS BIGINT) AS "rows"
FROM dated
WHERE full_date IS NOT NULL AND day_of_week IS NOT NULL AND day_of_week <> isodow(full_date)
GROUP BY 1, 2
