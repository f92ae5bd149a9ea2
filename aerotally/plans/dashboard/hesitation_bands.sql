-- Recent orders by the days since their route was first searched.
WITH bands (diffdays, lowest) AS (
    VALUES ('3DAYS', 0), ('7DAYS', 4), ('15DAYS', 8), ('30DAYS', 16), ('60DAYS', 31),
           ('above60DAYS', 61)
)
SELECT diffdays, count(*) AS num
FROM $prior_searches ASOF JOIN bands ON hesitation_days >= lowest
GROUP BY ALL
