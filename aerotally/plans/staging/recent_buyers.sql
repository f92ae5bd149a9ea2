-- Users with a recent international leg.
SELECT user_id, count(DISTINCT order_id) AS orders, max(order_day) AS last_day
FROM $recent_legs
WHERE user_id IS NOT NULL
GROUP BY ALL
