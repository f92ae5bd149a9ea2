-- Connecting orders and all orders.
SELECT (SELECT count(DISTINCT order_id) FROM $connecting_passengers) AS cnt,
       (SELECT count(DISTINCT order_id) FROM $international_legs) AS ordernum
