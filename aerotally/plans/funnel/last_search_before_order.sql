-- Each order with its buyer's last search up to the moment of booking.
SELECT order_id, user_id, booked_at, search_id, depcity, arrcity, search_time
FROM $order_summary LEFT JOIN $scoped_searches ON phoneid = user_id AND search_time <= booked_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY search_time DESC, search_id DESC) = 1
