-- Elapsed hours of connecting orders, and summed flight hours of the others.
WITH legs AS (
    SELECT order_id, floor(epoch(dep_time)) AS departs, floor(epoch(arr_time)) AS arrives
    FROM $international_legs
)
SELECT order_id,
       CASE WHEN order_id IN (SELECT order_id FROM $connecting_passengers)
            THEN max(arrives) - min(departs)
            ELSE sum(arrives - departs) END / 3600 AS ordertime
FROM legs
GROUP BY order_id
