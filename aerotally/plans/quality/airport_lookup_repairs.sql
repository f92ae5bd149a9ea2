-- For each booked code without a listed city, the city that most orders name for it.
WITH mentions AS (
    SELECT order_id, dep_code AS airportcode, trim(dep_city_name, ' ') AS cityname FROM order_legs
    UNION
    SELECT order_id, arr_code, trim(arr_city_name, ' ') FROM order_legs
), votes AS (
    SELECT airportcode, cityname, count(*) AS orders
    FROM mentions
    WHERE airportcode IS NOT NULL
      AND cityname <> ''
      AND airportcode NOT IN (SELECT airportcode FROM airport_info WHERE cityname IS NOT NULL)
    GROUP BY ALL
)
SELECT *, orders / sum(orders) OVER (PARTITION BY airportcode) AS agreement
FROM votes
QUALIFY row_number() OVER (PARTITION BY airportcode ORDER BY orders DESC, cityname) = 1
