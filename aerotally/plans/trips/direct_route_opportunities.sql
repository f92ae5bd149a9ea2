-- The pairs of different airports with one-way trips, but without any nonstop leg.
SELECT origin,
       destination,
       count(*) AS trips,
       min(stops) AS fewest_stops,
       sum(fare)::DECIMAL(28, 2) AS revenue,
       avg(elapsed) AS avg_hours,
       (SELECT count(DISTINCT phoneid) FROM $scoped_searches
        WHERE depcity = origin AND arrcity = destination) AS searchers
FROM $one_way_trips
WHERE origin <> destination
  AND NOT EXISTS (FROM order_legs WHERE dep_code = origin AND arr_code = destination)
GROUP BY origin, destination
