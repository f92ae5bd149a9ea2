-- International legs, with the merged headers standing in for the filed ones.
WITH merged AS $order_changes_merge
SELECT * FROM (WITH airline_orders AS (SELECT * FROM merged) SELECT * FROM $international_legs)
