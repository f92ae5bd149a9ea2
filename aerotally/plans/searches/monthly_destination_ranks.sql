-- Each month's fifteen destination cities with most people, and their places a month before.
WITH named AS (
    SELECT date_trunc('month', search_day)::DATE AS search_month,
           coalesce((SELECT min(cityname) FROM airport_info WHERE airportcode = arrcity), arrcity)
               AS cityname,
           uid
    FROM $scoped_searches
    WHERE arrcity IS NOT NULL AND search_day IS NOT NULL
), cities AS (
    SELECT search_month, cityname, count(DISTINCT uid) AS peoplesnum, count(*) AS timesnum
    FROM named
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER ranking)::INTEGER AS place
    FROM cities
    WINDOW ranking AS (PARTITION BY search_month ORDER BY peoplesnum DESC, cityname)
    QUALIFY place <= 15
)
SELECT ranked.*, earlier.place AS previous_place
FROM ranked
LEFT JOIN ranked AS earlier
  ON earlier.cityname = ranked.cityname
 AND earlier.search_month = ranked.search_month - INTERVAL 1 MONTH
