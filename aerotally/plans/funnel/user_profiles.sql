-- Each user's searches and international purchases.
WITH favourites AS (
    SELECT phoneid AS user_id, arrcity AS top_destination
    FROM $scoped_searches
    WHERE arrcity IS NOT NULL
    GROUP BY phoneid, arrcity
    QUALIFY row_number() OVER (PARTITION BY phoneid ORDER BY count(*) DESC, arrcity) = 1
), searching AS (
    SELECT phoneid AS user_id, count(*) AS searches,
           min(search_day) AS first_search_day, max(search_day) AS last_search_day
    FROM $scoped_searches
    GROUP BY ALL
), buying AS (
    SELECT user_id, count(DISTINCT order_id) AS orders,
           sum(price)::DECIMAL(28, 2) AS spend, max(order_day) AS last_order_day
    FROM $dated_legs
    GROUP BY ALL
)
SELECT user_id, coalesce(searches, 0) AS searches, first_search_day, last_search_day,
       top_destination, coalesce(orders, 0) AS orders, spend, last_order_day
FROM searching LEFT JOIN favourites USING (user_id) FULL JOIN buying USING (user_id)
WHERE user_id IS NOT NULL
