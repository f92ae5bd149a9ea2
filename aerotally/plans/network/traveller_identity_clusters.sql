-- Each device with the smallest device that a chain of shared accounts leads to.
WITH RECURSIVE seen AS (
    SELECT DISTINCT phoneid, uid FROM flight_searches WHERE phoneid IS NOT NULL
), reach (phoneid, reached) AS (
    SELECT phoneid, phoneid FROM seen
    UNION
    SELECT reach.phoneid, far.phoneid
    FROM reach JOIN seen near ON near.phoneid = reached JOIN seen far ON far.uid = near.uid
), members AS (
    SELECT phoneid, min(reached) AS cluster_id FROM reach GROUP BY ALL
), clusters AS (
    SELECT cluster_id, count(DISTINCT phoneid) AS devices, count(DISTINCT uid) AS accounts
    FROM members JOIN seen USING (phoneid)
    GROUP BY ALL
)
SELECT phoneid, cluster_id, devices, accounts FROM members JOIN clusters USING (cluster_id)
