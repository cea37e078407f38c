SELECT 'airports' AS source, iata_code, CAST(count(*) AS BIGINT) AS variants
FROM (SELECT DISTINCT * FROM airports) a
GROUP BY iata_code
HAVING count(*) > 1
UNION ALL
SELECT 'airlines' AS source, iata_code, CAST(count(*) AS BIGINT) AS variants
FROM (SELECT DISTINCT * FROM airlines) a
GROUP BY iata_code
HAVING count(*) > 1
