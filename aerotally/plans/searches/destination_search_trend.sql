-- Daily searches per destination, with the moving week, the 28 days before, and spikes.
WITH daily AS (SELECT arrcity, search_day, count(*) AS searches FROM $scoped_searches GROUP BY ALL)
SELECT arrcity, today.search_day, today.searches,
       sum(past.searches) FILTER (today.search_day - past.search_day < 7)::BIGINT AS week_searches,
       (sum(past.searches) - today.searches)::BIGINT AS prior_searches,
       today.searches >= 10 AND 28 * today.searches > 3 * prior_searches AS spike
FROM daily today JOIN daily past USING (arrcity)
WHERE today.search_day - past.search_day BETWEEN 0 AND 28
GROUP BY arrcity, today.search_day, today.searches
