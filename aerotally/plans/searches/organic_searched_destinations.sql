-- The fifteen destination cities searched by most people, without the devices that had a burst.
WITH by_airport AS (
    SELECT arrcity, count(DISTINCT uid) AS people, count(*) AS searches
    FROM $scoped_searches ANTI JOIN $heavy_searchers USING (phoneid)
    GROUP BY ALL
)
SELECT coalesce(cityname, arrcity) AS cityname,
       sum(people)::BIGINT AS peoplesnum,
       sum(searches)::BIGINT AS timesnum
FROM by_airport LEFT JOIN airport_info ON airportcode = arrcity
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 15
