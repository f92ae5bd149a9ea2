-- Recent searches, searchers, orders and converted searchers per route.
WITH paths AS $order_paths,
looks AS (
    SELECT depcity AS dep_code, arrcity AS arr_code, phoneid,
           EXISTS (
               FROM paths
               WHERE user_id = phoneid AND paths.dep_code = depcity AND paths.arr_code = arrcity
           ) AS bought
    FROM $recent_searches
)
SELECT dep_code, arr_code,
       count(bought) AS searches,
       count(DISTINCT phoneid) AS searchers,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT phoneid) FILTER (bought) AS converted,
       converted / nullif(searchers, 0) AS conversion
FROM (FROM looks UNION ALL BY NAME FROM paths)
WHERE dep_code IS NOT NULL AND arr_code IS NOT NULL
GROUP BY dep_code, arr_code
