-- Every wait between a flight and its trip's next, which leaves from where the first has landed.
WITH flights AS (
    SELECT DISTINCT * EXCLUDE (triptype, price) FROM $flights WHERE triptype NOT IN ('RT', 'MP')
)
SELECT inbound.arr_code AS airport,
       (epoch_us(onward.dep_time) - epoch_us(inbound.arr_time)) / 60e6 AS wait,
       inbound.dep_code AS came_from,
       onward.arr_code AS flew_to
FROM flights AS inbound JOIN flights AS onward USING (order_id, passenger_uid)
WHERE onward.tripsequency = inbound.tripsequency::BIGINT + 1
  AND onward.dep_code = inbound.arr_code
  AND onward.dep_time >= inbound.arr_time
