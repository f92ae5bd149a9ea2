-- Every pair of a bought header and a leg of its order that starts or ends abroad.
WITH bought AS (
    SELECT * FROM airline_orders WHERE orderstatue IN ('5', '52', '53', '71', '73', '74', '75')
), abroad AS (
    SELECT * RENAME (triptype AS triptype2)
    FROM order_legs
    WHERE dep_country_type <> 'M' OR arr_country_type <> 'M'
)
SELECT user_id, order_id, passenger_uid, triptype, triptype2, tripsequency, dep_city_name,
       arr_city_name, dep_code, arr_code, dep_time, create_time, insure_type, dt, arr_time, price
FROM bought JOIN abroad USING (order_id)
