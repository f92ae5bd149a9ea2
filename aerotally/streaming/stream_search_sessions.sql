-- Each device's visits, in which repeated rows count.
WITH paused AS (
    SELECT *, search_time > lag(search_time) OVER timeline + INTERVAL 30 MINUTE AS after_pause
    FROM $scoped_searches
    WHERE phoneid IS NOT NULL AND search_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY phoneid ORDER BY search_time)
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY phoneid ORDER BY search_time) AS visit
    FROM paused
)
SELECT phoneid, min(search_time) AS session_start, max(search_time) AS session_end,
       count(*) AS searches
FROM numbered
GROUP BY phoneid, visit
