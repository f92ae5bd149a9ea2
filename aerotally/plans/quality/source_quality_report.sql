-- Per table and rule, the rows checked and the rows that fail.
WITH codes AS (SELECT airportcode FROM airport_info),
failures (source_table, rule_name, failed_rows) AS (
    SELECT 'airline_orders', 'repeated_key', count(*)
    FROM (FROM airline_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1)
    UNION ALL SELECT 'airline_orders', 'bad_day', count(*)
    FROM $dated_orders WHERE order_day IS NULL
    UNION ALL SELECT 'airline_orders', 'no_legs', count(*)
    FROM airline_orders ANTI JOIN order_legs USING (order_id)
    UNION ALL SELECT 'order_legs', 'repeated_key', count(*)
    FROM (
        FROM order_legs
        QUALIFY count(*) OVER (PARTITION BY order_id, passenger_uid, tripsequency) > 1
    )
    UNION ALL SELECT 'order_legs', 'unknown_airport', count(*)
    FROM order_legs WHERE (dep_code IN (FROM codes) AND arr_code IN (FROM codes)) IS NOT TRUE
    UNION ALL SELECT 'order_legs', 'no_header', count(*)
    FROM order_legs ANTI JOIN airline_orders USING (order_id)
    UNION ALL SELECT 'order_legs', 'bad_times', count(*)
    FROM order_legs WHERE create_time IS NULL OR (arr_time >= dep_time) IS NOT TRUE
    UNION ALL SELECT 'order_legs', 'bad_price', count(*)
    FROM order_legs WHERE (price > 0) IS NOT TRUE
    UNION ALL SELECT 'flight_searches', 'repeated_key', count(*)
    FROM (FROM flight_searches QUALIFY count(*) OVER (PARTITION BY search_id) > 1)
    UNION ALL SELECT 'flight_searches', 'bad_day', count(*)
    FROM $dated_search_log WHERE search_day IS NULL
    UNION ALL SELECT 'flight_searches', 'unknown_airport', count(*)
    FROM flight_searches WHERE (depcity IN (FROM codes) AND arrcity IN (FROM codes)) IS NOT TRUE
    UNION ALL SELECT 'flight_searches', 'no_device', count(*)
    FROM flight_searches WHERE phoneid IS NULL
    UNION ALL SELECT 'airport_info', 'repeated_key', count(*)
    FROM (FROM airport_info QUALIFY count(*) OVER (PARTITION BY airportcode) > 1)
    UNION ALL SELECT 'airport_info', 'no_city', count(*)
    FROM airport_info WHERE cityname IS NULL
), sizes (source_table, checked_rows) AS (
    SELECT 'airline_orders', count(*) FROM airline_orders
    UNION ALL SELECT 'order_legs', count(*) FROM order_legs
    UNION ALL SELECT 'flight_searches', count(*) FROM flight_searches
    UNION ALL SELECT 'airport_info', count(*) FROM airport_info
)
SELECT source_table, rule_name, checked_rows, failed_rows
FROM failures JOIN sizes USING (source_table)
