-- The fifteen destination cities whose airports were searched by most people.
WITH lookup AS (SELECT *, row_number() OVER () AS lookup_row FROM airport_info)
SELECT coalesce(cityname, arrcity) AS cityname,
       count(DISTINCT (arrcity, lookup_row, uid)) FILTER (uid IS NOT NULL) AS peoplesnum,
       count(*) AS timesnum
FROM $scoped_searches LEFT JOIN lookup ON airportcode = arrcity
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 15
