-- Per year and insurance product, the orders that took it, alone or with others.
WITH named AS (
    SELECT order_id, substr(dt, 1, 4) AS year, insure_type,
           trim(unnest(string_split(insure_type, ',')), ' ') AS product
    FROM $international_legs
    WHERE insure_type <> 'NULL'
), sold AS (
    SELECT *, count(DISTINCT product) OVER (PARTITION BY insure_type) > 1 AS bundled
    FROM named
    WHERE upper(product) NOT IN ('', 'NULL')
)
SELECT year, product,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (bundled) AS bundled_orders
FROM sold
GROUP BY ALL
