-- Recent orders by the number of searches of their route beforehand.
WITH bands (sitem, lowest) AS (
    VALUES ('Below5', 1), ('5-10', 5), ('10-20', 10), ('20-50', 20), ('Above50', 50)
)
SELECT sitem, count(*) AS stimes
FROM $prior_searches ASOF JOIN bands ON searchnum >= lowest
GROUP BY ALL
