-- People and searches per day and route.
SELECT search_day, depcity, arrcity, count(DISTINCT uid) AS peoplesnum, count(*) AS timesnum
FROM $scoped_searches
WHERE search_day IS NOT NULL
GROUP BY ALL
