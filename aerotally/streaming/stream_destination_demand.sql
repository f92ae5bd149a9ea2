-- Searches per destination in 24-hour windows that start every six hours.
WITH windowed AS (
    SELECT arrcity,
           time_bucket(INTERVAL 6 HOUR, search_time) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM $scoped_searches
    WHERE search_time IS NOT NULL AND arrcity IS NOT NULL
)
SELECT window_start, arrcity, count(*) AS timesnum FROM windowed GROUP BY ALL
