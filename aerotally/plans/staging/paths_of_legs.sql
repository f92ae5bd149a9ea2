-- Of the rows that the enclosing statement calls legs: one end-to-end path per connecting order,
-- and one path per leg of any other.
WITH last_flights AS (
    SELECT order_id, list(last_flight) AS numbers
    FROM (
        SELECT order_id, passenger_uid, count(*) AS n_legs, max(tripsequency) AS last_flight
        FROM legs
        WHERE triptype NOT IN ('RT', 'MP')
        GROUP BY ALL
    )
    WHERE n_legs > 1
    GROUP BY ALL
)
SELECT order_id, user_id, dep_code, arr_code, create_time
FROM legs ANTI JOIN last_flights USING (order_id)
UNION ALL
SELECT order_id,
       max(user_id),
       max(dep_code) FILTER (tripsequency = 1),
       max(arr_code) FILTER (list_contains(numbers, tripsequency)),
       max(create_time)
FROM legs JOIN last_flights USING (order_id)
GROUP BY order_id
