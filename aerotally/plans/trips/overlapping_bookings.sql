-- Pairs of orders in which one passenger's flights overlap.
WITH flights AS (SELECT * FROM $flights WHERE arr_time > dep_time)
SELECT passenger_uid, one.order_id, other.order_id AS other_order_id,
       min(greatest(one.dep_time, other.dep_time)) AS overlap_start,
       bool_or(
           (one.dep_code, one.arr_code, one.dep_time, one.arr_time)
           = (other.dep_code, other.arr_code, other.dep_time, other.arr_time)
       ) AS same_flight
FROM flights one JOIN flights other USING (passenger_uid)
WHERE one.order_id < other.order_id
  AND one.dep_time < other.arr_time
  AND other.dep_time < one.arr_time
GROUP BY ALL
