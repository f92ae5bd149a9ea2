-- Each device's visits, and whether it booked during one or within half an hour after.
WITH paused AS (
    SELECT *, search_time > lag(search_time) OVER timeline + INTERVAL 30 MINUTE AS after_pause
    FROM $timed_searches
    WINDOW timeline AS (PARTITION BY phoneid ORDER BY search_time)
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY phoneid ORDER BY search_time) AS visit
    FROM paused
), visits AS (
    SELECT phoneid, min(search_time) AS session_start, max(search_time) AS session_end,
           count(*) AS searches, count(DISTINCT arrcity) AS destinations
    FROM numbered
    GROUP BY phoneid, visit
)
SELECT *,
       EXISTS (
           FROM $international_legs
           WHERE user_id = phoneid
             AND create_time BETWEEN session_start AND session_end + INTERVAL 30 MINUTE
       ) AS booked
FROM visits
