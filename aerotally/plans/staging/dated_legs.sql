-- International legs with the day of their header, which is null if malformed.
SELECT *,
       CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt >= '0001'
            THEN TRY_CAST(dt AS DATE) END AS order_day
FROM $international_legs
