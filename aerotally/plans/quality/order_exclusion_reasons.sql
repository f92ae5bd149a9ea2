-- Per order, its rows in both tables and the first rule that excludes it.
WITH tagged AS (
    SELECT order_id, 'header' AS side,
           orderstatue IN ('5', '52', '53', '71', '73', '74', '75') AS passes
    FROM airline_orders
    UNION ALL
    SELECT order_id, 'leg', dep_country_type <> 'M' OR arr_country_type <> 'M' FROM order_legs
), counted AS (
    SELECT order_id,
           count(*) FILTER (side = 'header') AS header_rows,
           count(*) FILTER (side = 'leg') AS leg_rows,
           count(*) FILTER (side = 'header' AND passes) AS bought,
           count(*) FILTER (side = 'leg' AND passes) AS abroad
    FROM tagged
    GROUP BY ALL
)
SELECT order_id,
       CASE 0 WHEN header_rows THEN 'no_header'
              WHEN leg_rows THEN 'no_legs'
              WHEN bought THEN 'not_bought'
              WHEN abroad THEN 'not_international'
              ELSE 'kept' END AS outcome,
       header_rows, leg_rows, bought * abroad AS kept_rows
FROM counted
