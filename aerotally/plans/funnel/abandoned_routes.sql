-- The route most searched lately by each device that is no recent buyer.
WITH wanted AS (
    SELECT phoneid, depcity, arrcity, count(*) AS searches, max(search_day) AS last_day
    FROM $recent_searches ANTI JOIN $recent_buyers ON phoneid = user_id
    WHERE phoneid IS NOT NULL AND depcity IS NOT NULL AND arrcity IS NOT NULL
    GROUP BY phoneid, depcity, arrcity
    QUALIFY 1 = row_number() OVER (
        PARTITION BY phoneid ORDER BY count(*) DESC, max(search_day) DESC, depcity, arrcity
    )
)
SELECT phoneid, depcity, arrcity,
       coalesce((SELECT min(cityname) FROM airport_info WHERE airportcode = arrcity), arrcity)
           AS arr_cityname,
       searches, last_day
FROM wanted
