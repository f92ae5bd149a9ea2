-- How often each device searched, and whether it is a recent buyer.
SELECT phoneid,
       count(*) AS searches,
       coalesce(phoneid IN (SELECT user_id FROM $recent_buyers), false) AS bought
FROM $scoped_searches
GROUP BY phoneid
