-- Per airport, the fifteen pairs of a previous and a next airport with most transfers.
WITH flows AS (
    SELECT airport, came_from, flew_to, count(*) AS transfers, avg(wait) AS avg_minutes
    FROM $transfers
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranking)::INTEGER AS place
FROM flows
WINDOW ranking AS (PARTITION BY airport ORDER BY transfers DESC, came_from, flew_to)
QUALIFY place <= 15
