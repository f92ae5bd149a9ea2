-- The order headers after the change log has been applied.
SELECT * FROM airline_orders WHERE order_id NOT IN (SELECT order_id FROM $newest_changes)
UNION ALL
SELECT order_id, user_id, triptype, orderstatue, insure_type, dt
FROM $newest_changes
WHERE op <> 'D'
