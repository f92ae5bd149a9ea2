-- Per month of booking, the geometric mean fare, and an index chained over the routes that
-- successive months share.
WITH paid AS (
    SELECT date_trunc('month', create_time)::DATE AS booking_month,
           dense_rank() OVER (ORDER BY date_trunc('month', create_time)) AS number,
           dep_code, arr_code, ln(price) AS fare
    FROM $international_legs
    WHERE price > 0 AND dep_code IS NOT NULL AND arr_code IS NOT NULL AND create_time IS NOT NULL
), routes AS (
    SELECT number, dep_code, arr_code, count(*) AS legs, favg(fare) AS fare FROM paid GROUP BY ALL
), matches AS (
    SELECT later.number, later.fare - earlier.fare AS rise,
           later.legs * earlier.legs / (later.legs + earlier.legs) AS weight
    FROM routes AS later JOIN routes AS earlier USING (dep_code, arr_code)
    WHERE later.number = earlier.number + 1
), links AS (
    SELECT number, sum(rise * weight) / sum(weight) AS rise, count(*) AS matched
    FROM matches GROUP BY ALL
), months AS (
    SELECT booking_month, number, count(*) AS legs, exp(favg(fare)) AS typical_fare
    FROM paid GROUP BY ALL
), chained AS (
    SELECT *, exp(sum(coalesce(rise, 0)) OVER (ORDER BY number)) AS price_index
    FROM months LEFT JOIN links USING (number)
)
SELECT booking_month, legs, typical_fare, typical_fare / price_index AS route_mix_fare, price_index,
       coalesce(matched, 0) AS matched_routes
FROM chained
