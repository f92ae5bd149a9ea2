-- Devices without a recent purchase, by their number of searches.
SELECT count_if(searches = 1)::BIGINT AS "1times",
       count_if(searches BETWEEN 2 AND 5)::BIGINT AS "5times",
       count_if(searches BETWEEN 6 AND 10)::BIGINT AS "10times",
       count_if(searches > 10)::BIGINT AS "above10times"
FROM $searching_devices
WHERE NOT bought
