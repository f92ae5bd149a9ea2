-- Mean fare and hours of one-way trips per origin, destination and number of stops.
SELECT origin, destination, stops,
       count(*) AS trips, avg(fare)::DOUBLE AS avg_fare, avg(elapsed) AS avg_hours
FROM $one_way_trips
GROUP BY ALL
