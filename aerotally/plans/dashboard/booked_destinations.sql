-- The fifteen destination cities with most recent paths.
SELECT cityname, count(*) AS num
FROM $order_paths LEFT JOIN airport_info ON airportcode = arr_code
GROUP BY ALL
ORDER BY num DESC, cityname NULLS LAST
LIMIT 15
