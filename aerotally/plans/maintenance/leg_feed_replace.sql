-- The leg table after each order in the feed has taken its newest delivery.
SELECT * FROM order_legs WHERE order_id NOT IN (SELECT order_id FROM leg_feed)
UNION ALL
SELECT * EXCLUDE (delivery_id, bad_cells)
FROM $leg_feed_load
QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY order_id)
