-- Distinct pairs of order and lead time, by band.
WITH leads AS (
    SELECT DISTINCT order_id, dep_time::DATE - create_time::DATE AS days FROM $international_legs
)
SELECT count_if((days < 3) IS TRUE)::BIGINT AS "3days",
       count_if((days BETWEEN 3 AND 6) IS TRUE)::BIGINT AS "7days",
       count_if((days BETWEEN 7 AND 14) IS TRUE)::BIGINT AS "15days",
       count_if((days BETWEEN 15 AND 29) IS TRUE)::BIGINT AS "30days",
       count_if((days BETWEEN 30 AND 59) IS TRUE)::BIGINT AS "60days",
       count_if((days >= 60) IS TRUE)::BIGINT AS "above60days"
FROM leads
