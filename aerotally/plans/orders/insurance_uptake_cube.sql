-- Insurance uptake for every subset of year, trip type and arrival airport.
SELECT grouping(year, triptype, arr_code)::INTEGER AS rolled_up, year, triptype, arr_code,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (insure_type <> 'NULL') AS insured_orders,
       insured_orders / orders AS uptake
FROM (SELECT *, left(dt, 4) AS year FROM $international_legs)
GROUP BY CUBE (year, triptype, arr_code)
HAVING orders > 0
