-- Legs priced more than three times above or below their route's lower median.
WITH legs AS $international_legs,
routes AS (
    SELECT dep_code, arr_code, list(price ORDER BY price)[(count(*) + 1) // 2] AS route_median
    FROM legs
    WHERE price > 0
    GROUP BY dep_code, arr_code
)
SELECT order_id, passenger_uid, tripsequency, dep_code, arr_code, price, route_median
FROM legs JOIN routes USING (dep_code, arr_code)
WHERE price > 3 * route_median::DECIMAL(28, 2) OR 3 * price::DECIMAL(28, 2) < route_median
