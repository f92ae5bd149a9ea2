-- Round trips by the place and the nights of their longest time on the ground.
WITH flights AS (SELECT DISTINCT * EXCLUDE (price) FROM $flights WHERE triptype = 'RT'),
stops AS (
    SELECT *, row_number() OVER trip AS place, lead(dep_time) OVER trip AS leaves_at
    FROM flights
    WINDOW trip AS (
        PARTITION BY order_id, passenger_uid
        ORDER BY tripsequency, dep_time, arr_time, dep_code, arr_code
    )
), longest AS (
    SELECT *
    FROM stops
    WHERE leaves_at > arr_time
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, passenger_uid ORDER BY leaves_at - arr_time DESC, place
    )
)
SELECT arr_code AS destination,
       (leaves_at::DATE - arr_time::DATE)::INTEGER AS nights,
       count(*) AS stays
FROM longest
GROUP BY ALL
