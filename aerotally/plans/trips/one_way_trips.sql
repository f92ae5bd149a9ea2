-- One row per passenger of a one-way order: the two ends, the stops, the fare and the hours.
WITH flights AS (SELECT DISTINCT * FROM $flights WHERE triptype = 'OW' AND price IS NOT NULL)
SELECT first(dep_code ORDER BY tripsequency, dep_time, arr_time, dep_code) AS origin,
       last(arr_code ORDER BY tripsequency, dep_time, arr_time, dep_code, arr_code) AS destination,
       (count(*) - 1)::INTEGER AS stops,
       sum(price) AS fare,
       (epoch_us(max(arr_time)) - epoch_us(min(dep_time))) / 3600e6 AS elapsed
FROM flights
GROUP BY order_id, passenger_uid
