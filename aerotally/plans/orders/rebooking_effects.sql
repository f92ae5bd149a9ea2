-- Each order in the feed with its legs, fare and first departure before and after the rebooking.
WITH versions AS (
    SELECT false AS rebooked, order_id, price, dep_time, '' AS bad FROM order_legs
    UNION ALL
    SELECT true, order_id, price, dep_time, bad_cells
    FROM $leg_feed_load
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY order_id)
)
SELECT order_id,
       count(*) FILTER (NOT rebooked) AS legs_before,
       count(*) FILTER (rebooked) AS legs_after,
       (sum(price) FILTER (NOT rebooked))::DECIMAL(28, 2) AS fare_before,
       CASE WHEN bool_and(bad NOT LIKE '%price%')
            THEN sum(price) FILTER (rebooked) END::DECIMAL(28, 2) AS fare_after,
       CASE WHEN bool_and(bad NOT LIKE '%dep_time%')
            THEN min(dep_time::DATE) FILTER (rebooked) - min(dep_time::DATE) FILTER (NOT rebooked)
       END::INTEGER AS days_moved,
       sum(len(regexp_extract_all(bad, '[^,]+')))::BIGINT AS bad_cells
FROM versions
WHERE order_id IN (SELECT order_id FROM leg_feed)
GROUP BY order_id
