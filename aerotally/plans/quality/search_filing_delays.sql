-- Searches by the month under which they are filed and the days until they first arrived.
WITH arrivals AS (
    SELECT search_id, search_day, min(received_at)::DATE - search_day AS days
    FROM $scoped_searches LEFT JOIN search_receipts USING (search_id)
    WHERE search_day IS NOT NULL
    GROUP BY search_id, search_day
), delays AS (
    SELECT date_trunc('month', search_day)::DATE AS search_month,
           if(days < 0, 0, days)::INTEGER AS delay_days,
           count(*) AS searches
    FROM arrivals
    GROUP BY ALL
)
SELECT *,
       sum(searches) OVER (PARTITION BY search_month ORDER BY delay_days NULLS LAST)
           / sum(searches) OVER (PARTITION BY search_month) AS share_arrived
FROM delays
