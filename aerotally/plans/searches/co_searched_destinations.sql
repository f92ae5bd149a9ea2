-- For each destination, the ten others with the most similar audience of devices.
WITH audiences AS (
    SELECT arrcity, phoneid, count(*) OVER (PARTITION BY arrcity) AS devices
    FROM $scoped_searches
    WHERE phoneid IS NOT NULL AND arrcity IN (SELECT airportcode FROM airport_info)
    GROUP BY arrcity, phoneid
), pairs AS (
    SELECT one.arrcity, other.arrcity AS other_arrcity, count(*) AS shared_devices,
           shared_devices / (one.devices + other.devices - shared_devices) AS similarity
    FROM audiences one JOIN audiences other USING (phoneid)
    WHERE one.arrcity <> other.arrcity
    GROUP BY one.arrcity, other.arrcity, one.devices, other.devices
)
SELECT arrcity,
       (row_number() OVER (PARTITION BY arrcity ORDER BY similarity DESC, other_arrcity))::INTEGER
           AS place,
       other_arrcity, shared_devices, similarity
FROM pairs
QUALIFY place <= 10
