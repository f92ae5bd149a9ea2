-- Pairs of order and departure airport, by the thousands that they paid.
WITH departures AS (
    SELECT floor(sum(price) / 1000)::BIGINT AS thousands
    FROM $international_legs
    GROUP BY order_id, dep_code
)
SELECT CASE WHEN thousands IS NOT NULL THEN
           ['low1K', '1K-2k', '2K-3k', '3K-4k', 'Above4k'][1 + least(greatest(thousands, 0), 4)]
       END AS pricearea,
       count(*) AS num
FROM departures
GROUP BY ALL
