-- Passengers with several legs in an order that is neither a round trip nor a multi-city trip.
SELECT order_id, passenger_uid, count(*) AS n_legs, max(tripsequency) AS max_seq
FROM $international_legs
WHERE triptype NOT IN ('RT', 'MP')
GROUP BY ALL
HAVING n_legs > 1
