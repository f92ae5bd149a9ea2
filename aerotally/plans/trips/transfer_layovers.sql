-- Per airport: its transfers, those under an hour, and the median wait.
SELECT airport,
       count(*) AS transfers,
       count(*) FILTER (wait < 60) AS tight_transfers,
       median(wait) AS median_minutes
FROM $transfers
GROUP BY airport
