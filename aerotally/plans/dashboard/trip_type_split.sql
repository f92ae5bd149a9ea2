-- One-way and round-trip orders.
WITH typed_orders AS (SELECT DISTINCT triptype, order_id FROM $international_legs)
SELECT triptype, count(*) AS cnt FROM typed_orders WHERE triptype IN ('OW', 'RT') GROUP BY ALL
