-- Each trip's airports in order, whether its flights fit together, and its hours.
WITH flights AS (SELECT DISTINCT * EXCLUDE (triptype, price) FROM $flights),
ordered AS (
    SELECT *,
           row_number() OVER trip AS place,
           dep_code <> lag(arr_code) OVER trip OR dep_time < lag(arr_time) OVER trip AS misfit
    FROM flights
    WINDOW trip AS (
        PARTITION BY order_id, passenger_uid
        ORDER BY tripsequency, dep_time, arr_time, dep_code, arr_code
    )
)
SELECT order_id, passenger_uid,
       list_prepend(arg_min(dep_code, place), list(arr_code ORDER BY place)) AS airports,
       bool_or(misfit) IS TRUE AS broken,
       sum(epoch_us(arr_time) - epoch_us(dep_time)) / 3600e6 AS flying_hours,
       (epoch_us(max(arr_time)) - epoch_us(min(dep_time))) / 3600e6 AS elapsed_hours
FROM ordered
GROUP BY ALL
