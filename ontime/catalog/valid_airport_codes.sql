SELECT code,
       code IS NOT NULL AND NOT regexp_full_match(code, '[0-9]+') AS valid,
       CAST(count(*) AS BIGINT) AS "rows"
FROM (
    SELECT origin_airport AS code FROM flights
    UNION ALL
    SELECT destination_airport FROM flights
) e
GROUP BY code
