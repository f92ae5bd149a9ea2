-- Orders, and distinct pairs of order and insurance, per year as written.
SELECT left(dt, 4) AS year,
       count(DISTINCT order_id) AS order_num,
       count(DISTINCT (order_id, insure_type)) FILTER (insure_type <> 'NULL') AS insure_num
FROM $international_legs
GROUP BY ALL
