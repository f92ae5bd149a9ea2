-- Searching clusters of devices, and those with a recent purchase, by their number of devices.
WITH people AS (
    SELECT cluster_id, devices,
           bool_or(phoneid IN (SELECT user_id FROM $recent_buyers)) AS bought
    FROM $traveller_identity_clusters
    GROUP BY ALL
    HAVING bool_or(phoneid IN (SELECT phoneid FROM $scoped_searches))
)
SELECT CASE WHEN devices <= 2 THEN devices::VARCHAR
            WHEN devices <= 5 THEN '3-5'
            WHEN devices <= 20 THEN '6-20'
            ELSE 'above20' END AS devices_owned,
       count(*) AS people,
       count(*) FILTER (bought) AS buyers,
       count(*) FILTER (bought) / count(*) AS conversion
FROM people
GROUP BY ALL
