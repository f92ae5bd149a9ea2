-- The record of a refresh: the size of each source and staging table, and each stored metric.
WITH sizes (kind, item, row_count, remains) AS (
    SELECT 'source', 'airline_orders', count(*), true FROM airline_orders
    UNION ALL SELECT 'source', 'order_legs', count(*), true FROM order_legs
    UNION ALL SELECT 'source', 'flight_searches', count(*), true FROM flight_searches
    UNION ALL SELECT 'source', 'airport_info', count(*), true FROM airport_info
    UNION ALL SELECT 'staging', 'international_legs', count(*), false FROM $international_legs
    UNION ALL SELECT 'staging', 'trip_hours', count(*), true FROM $trip_hours
    UNION ALL SELECT 'staging', 'order_paths', count(*), false FROM $order_paths
)
SELECT *, NULL::VARCHAR AS payload FROM sizes
UNION ALL
SELECT 'metric', keyv, 1, true, payload
FROM $dashboard_refresh SEMI JOIN $dashboard_keys USING (keyv)
