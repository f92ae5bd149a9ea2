-- Per month of departure and lead, the orders and those booked at least as early.
WITH bookings AS (
    SELECT min(dep_time)::DATE AS departs, min(create_time)::DATE AS booked
    FROM $international_legs
    GROUP BY order_id
), points AS (
    SELECT date_trunc('month', departs)::DATE AS dep_month,
           greatest(departs - booked, 0)::INTEGER AS lead_days,
           count(*) AS orders
    FROM bookings
    WHERE departs IS NOT NULL AND booked IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(orders) OVER (PARTITION BY dep_month ORDER BY lead_days DESC))::BIGINT AS orders_so_far,
       orders_so_far / sum(orders) OVER (PARTITION BY dep_month) AS share_so_far
FROM points
