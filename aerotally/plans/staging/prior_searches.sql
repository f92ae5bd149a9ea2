-- Per order, the pairs of a path and a search of it by the buyer up to the booking day.
SELECT order_id,
       count(*) AS searchnum,
       min(search_day) AS first_search,
       max(create_time::DATE) AS booking_day,
       (booking_day - first_search)::INTEGER AS hesitation_days
FROM $order_paths
JOIN $scoped_searches ON user_id = phoneid AND dep_code = depcity AND arr_code = arrcity
WHERE search_day <= create_time::DATE
GROUP BY order_id
