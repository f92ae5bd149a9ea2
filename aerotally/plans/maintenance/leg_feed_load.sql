-- The leg feed with typed cells, and the names of each row's malformed ones.
WITH trimmed AS (
    SELECT * EXCLUDE (tripsequency, dep_time, arr_time, create_time, price),
           nullif(nullif(trim(COLUMNS('tripsequency|_time|price'), ' '), ''), 'NULL')
    FROM leg_feed
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(tripsequency, '[0-9]{1,9}')
                THEN TRY_CAST(tripsequency AS INTEGER) END AS typed_tripsequency,
           CASE WHEN regexp_full_match(COLUMNS('.*_time'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                 AND substr(COLUMNS('.*_time'), 12, 2) < '24'
                 AND COLUMNS('.*_time') >= '0001'
                THEN TRY_CAST(COLUMNS('.*_time') AS TIMESTAMP) END AS 'typed_\0',
           CASE WHEN regexp_full_match(price, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
                THEN TRY_CAST(price AS DECIMAL(18, 2)) END AS typed_price
    FROM trimmed
)
SELECT delivery_id, order_id, passenger_uid, triptype, typed_tripsequency AS tripsequency,
       dep_city_name, arr_city_name, dep_code, arr_code, dep_country_type, arr_country_type,
       typed_dep_time AS dep_time, typed_arr_time AS arr_time, typed_create_time AS create_time,
       typed_price AS price,
       concat_ws(
           ',',
           if(typed.tripsequency IS NOT NULL AND typed_tripsequency IS NULL, 'tripsequency', NULL),
           if(typed.dep_time IS NOT NULL AND typed_dep_time IS NULL, 'dep_time', NULL),
           if(typed.arr_time IS NOT NULL AND typed_arr_time IS NULL, 'arr_time', NULL),
           if(typed.create_time IS NOT NULL AND typed_create_time IS NULL, 'create_time', NULL),
           if(typed.price IS NOT NULL AND typed_price IS NULL, 'price', NULL)
       ) AS bad_cells
FROM typed
