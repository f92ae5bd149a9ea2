-- Each order's newest valid change.
SELECT *
FROM order_changes
WHERE op IN ('I', 'U', 'D')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
