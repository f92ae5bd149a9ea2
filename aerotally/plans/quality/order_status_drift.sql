-- Per month, the international orders that count as bought before and after the changes.
WITH days AS (
    SELECT order_id, min(order_day) AS filed_on FROM $dated_orders GROUP BY ALL
), changed AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt >= '0001'
                THEN TRY_CAST(dt AS DATE) END AS changed_to_day
    FROM $newest_changes
), standings AS (
    SELECT date_trunc('month', coalesce(filed_on, changed_to_day))::DATE AS order_month,
           order_id IN (
               SELECT order_id FROM airline_orders
               WHERE orderstatue IN ('5', '52', '53', '71', '73', '74', '75')
           ) AS was_bought,
           order_id IN (
               SELECT order_id FROM $order_changes_merge
               WHERE orderstatue IN ('5', '52', '53', '71', '73', '74', '75')
           ) AS is_bought
    FROM days FULL JOIN changed USING (order_id)
    WHERE order_id IN (
        SELECT order_id FROM order_legs WHERE dep_country_type <> 'M' OR arr_country_type <> 'M'
    )
)
SELECT order_month,
       count(*) AS orders,
       count(*) FILTER (was_bought) AS bought_as_filed,
       count(*) FILTER (was_bought AND NOT is_bought) AS cancelled,
       count(*) FILTER (is_bought AND NOT was_bought) AS newly_bought,
       count(*) FILTER (is_bought) AS bought_now
FROM standings
GROUP BY ALL
