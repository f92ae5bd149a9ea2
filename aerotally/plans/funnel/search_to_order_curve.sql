-- The Kaplan-Meier curve from a user's first search of a route to their first order of it.
WITH legs AS $international_legs,
interests AS (
    SELECT phoneid, depcity, arrcity, min(search_day) AS first_search
    FROM $scoped_searches
    WHERE phoneid IS NOT NULL AND depcity IS NOT NULL AND arrcity IS NOT NULL
    GROUP BY ALL
    HAVING first_search <= DATE '2024-08-31'
), waits AS (
    SELECT date_trunc('month', first_search)::DATE AS search_month,
           (coalesce(min(create_time::DATE), DATE '2024-08-31') - first_search)::INTEGER AS days,
           count(order_id) > 0 AS has_order
    FROM interests
    LEFT JOIN $paths_of_legs
      ON user_id = phoneid AND dep_code = depcity AND arr_code = arrcity
     AND create_time::DATE BETWEEN first_search AND DATE '2024-08-31'
    GROUP BY phoneid, depcity, arrcity, first_search
), points AS (
    SELECT search_month,
           days,
           (SELECT count(*) FROM waits AS longer
            WHERE longer.search_month = waits.search_month
              AND longer.days >= waits.days) AS undecided,
           count(*) FILTER (has_order) AS ordered
    FROM waits
    GROUP BY search_month, days
)
SELECT *, 1 - product(1 - ordered / undecided) OVER so_far AS share_ordered
FROM points
WINDOW so_far AS (PARTITION BY search_month ORDER BY days)
