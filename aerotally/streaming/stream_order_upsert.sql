-- Every order as its newest change left it.
SELECT order_id, user_id, triptype, orderstatue, insure_type, dt, change_id, changed_at
FROM $newest_changes
WHERE op <> 'D'
