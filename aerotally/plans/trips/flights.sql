-- International legs that lack none of the values which make up a flight, with their repeats.
SELECT order_id, passenger_uid, tripsequency, dep_time, arr_time, dep_code, arr_code,
       triptype, price
FROM $international_legs
WHERE COLUMNS(['passenger_uid', 'tripsequency', 'dep_time', 'arr_time', 'dep_code', 'arr_code'])
      IS NOT NULL
