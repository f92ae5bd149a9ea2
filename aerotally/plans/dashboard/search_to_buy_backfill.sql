-- The search-to-purchase metric at each of twelve month ends.
WITH days AS (
    SELECT last_day(DATE '2024-08-01' - to_months(back::INTEGER)) AS as_of FROM range(12) t(back)
), searchers AS (
    SELECT DISTINCT as_of, phoneid FROM days JOIN $scoped_searches ON search_day <= as_of
), buyers AS (
    SELECT DISTINCT as_of, user_id AS phoneid, true AS bought
    FROM days JOIN $dated_legs ON order_day BETWEEN as_of - INTERVAL 6 MONTH AND as_of
), standings AS (
    SELECT as_of, bought IS TRUE AS bought FROM searchers LEFT JOIN buyers USING (as_of, phoneid)
)
SELECT as_of, count(*) FILTER (NOT bought) AS nobuyusers, count(*) FILTER (bought) AS buyusers
FROM days LEFT JOIN standings USING (as_of)
GROUP BY ALL
