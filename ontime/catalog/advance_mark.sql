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
)
SELECT min_date AS left_bound_date,
       cutoff AS right_bound_date,
       CASE WHEN (SELECT m FROM mark) IS NULL THEN cutoff - 1
            ELSE greatest((SELECT m FROM mark), cutoff - 1) END AS gapless_right_bound_date
FROM bounds
