-- Orders by the whole hours of their travel time.
WITH trips AS (SELECT floor(ordertime) AS whole_hours FROM $trip_hours)
SELECT count_if((whole_hours < 3) IS TRUE)::BIGINT AS "3hours",
       count_if((whole_hours BETWEEN 3 AND 4) IS TRUE)::BIGINT AS "5hours",
       count_if((whole_hours BETWEEN 5 AND 9) IS TRUE)::BIGINT AS "10hours",
       count_if((whole_hours BETWEEN 10 AND 14) IS TRUE)::BIGINT AS "15hours",
       count_if((whole_hours BETWEEN 15 AND 23) IS TRUE)::BIGINT AS "24hours",
       count_if((whole_hours >= 24) IS TRUE)::BIGINT AS "above24hours"
FROM trips
