-- People and searches per pair of cities.
SELECT coalesce((SELECT min(cityname) FROM airport_info WHERE airportcode = depcity), depcity)
           AS dep_city,
       coalesce((SELECT min(cityname) FROM airport_info WHERE airportcode = arrcity), arrcity)
           AS arr_city,
       count(DISTINCT uid) AS peoplesnum,
       count(*) AS timesnum
FROM $scoped_searches
GROUP BY dep_city, arr_city
