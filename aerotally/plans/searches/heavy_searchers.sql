-- Devices with thirty or more searches within an hour.
WITH loads AS (
    SELECT *,
           count(*) OVER (
               PARTITION BY phoneid ORDER BY epoch_us(search_time) RANGE 3599999999 PRECEDING
           ) AS last_hour
    FROM $timed_searches
)
SELECT phoneid,
       max(last_hour) AS peak_searches,
       first(search_time ORDER BY last_hour DESC, search_time) AS peak_time,
       count(*) AS searches,
       count(DISTINCT uid) AS accounts
FROM loads
GROUP BY ALL
HAVING peak_searches >= 30
