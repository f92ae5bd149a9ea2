-- One row per international order.
SELECT order_id,
       max(user_id) AS user_id,
       count(DISTINCT [passenger_uid]) AS passengers,
       count(*) AS legs,
       order_id IN (SELECT order_id FROM $connecting_passengers) AS connecting,
       bool_or(insure_type <> 'NULL') IS TRUE AS insured,
       min(create_time) AS booked_at,
       (min(dep_time)::DATE - booked_at::DATE)::INTEGER AS lead_days,
       sum(price)::DECIMAL(28, 2) AS fare
FROM $international_legs
GROUP BY order_id
