-- Used airport codes that the lookup misses, repeats or leaves without a city.
WITH cells AS (
    SELECT unnest([depcity, arrcity]) AS code, 'search' AS kind FROM flight_searches
    UNION ALL SELECT unnest([dep_code, arr_code]), 'leg' FROM order_legs
    UNION ALL SELECT airportcode, if(cityname IS NULL, 'unnamed', 'named') FROM airport_info
), counted AS (
    SELECT code,
           bool_or(kind = 'named') AS named,
           count(*) FILTER (kind IN ('named', 'unnamed')) AS lookup_rows,
           count(*) FILTER (kind = 'search') AS search_uses,
           count(*) FILTER (kind = 'leg') AS leg_uses
    FROM cells
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT code,
       CASE lookup_rows WHEN 0 THEN 'missing' WHEN 1 THEN 'no_city' ELSE 'repeated' END AS problem,
       lookup_rows, search_uses, leg_uses
FROM counted
WHERE search_uses + leg_uses > 0 AND NOT (lookup_rows = 1 AND named)
