-- Orders, buyers and revenue per month of filing.
WITH legs AS (
    SELECT *, order_id IN (SELECT order_id FROM $connecting_passengers) AS connecting
    FROM $dated_legs
)
SELECT date_trunc('month', order_day)::DATE AS order_month,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (connecting) AS connecting_orders,
       count(DISTINCT order_id) FILTER (triptype = 'RT') AS round_trips,
       count(DISTINCT order_id) FILTER (insure_type <> 'NULL') AS insured_orders,
       count(DISTINCT user_id) AS buyers,
       sum(price)::DECIMAL(28, 2) AS revenue
FROM legs
GROUP BY ALL
