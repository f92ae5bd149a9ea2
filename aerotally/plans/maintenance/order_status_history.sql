-- Periods in which an order kept one status.
WITH states AS (
    SELECT DISTINCT order_id, changed_at, change_id, orderstatue,
           if(op = 'D', 'deleted', coalesce('status ' || orderstatue, 'unknown')) AS state
    FROM order_changes
    WHERE op IN ('I', 'U', 'D')
), transitions AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT order_id,
       (count(*) FILTER (state <> 'deleted') OVER in_order)::INTEGER AS period_no,
       orderstatue,
       (orderstatue IN ('5', '52', '53', '71', '73', '74', '75')) IS TRUE AS bought,
       changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to
FROM transitions
WINDOW in_order AS (PARTITION BY order_id ORDER BY changed_at, change_id)
QUALIFY state <> 'deleted'
