-- The fifteen cities that most connecting orders leave on a later flight.
SELECT dep_city_name, count(DISTINCT order_id) AS city_num
FROM $international_legs SEMI JOIN $connecting_passengers USING (order_id)
WHERE tripsequency > 1
GROUP BY ALL
ORDER BY city_num DESC, dep_city_name NULLS LAST
LIMIT 15
